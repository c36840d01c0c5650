"""Parse landed responses from a JSON product feed with inconsistent keys and value types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, schema_of_variant, transform, when

from shelfledger.functions import typed_literal, named
from shelfledger.functions import json_values as js
from shelfledger.functions.prices import plain_number
from shelfledger.sources.tables import Chain

# Candidate JSON keys for each field, in priority order.
FEED_KEYS = {
    "barcode": ("ean", "barcode", "gtin"),
    "name": ("name", "product_name"),
    "price": ("price", "current_price"),
    "store": ("store", "store_name"),
}

UNKNOWN_CHAIN = "Unknown"

# Enough precision that a JSON number is rounded only once, to cents.
_EXACT_PRICE_TYPE = "decimal(38,24)"


def _parse_responses(feed_pages: DataFrame, endpoint: str) -> DataFrame:
    """Filter to one endpoint and parse each successful response's JSON array into `answer`."""
    pages = feed_pages.filter(col("endpoint") == endpoint)
    body = when(col("http_status") == 200, col("body"))
    return js.with_array_elements(pages, body).withColumnRenamed("elements", "answer")


def parse_feed_items(feed_pages: DataFrame) -> DataFrame:
    """Explode each products response into one row per product, numbered by `item_no`.

    A response with no products produces one row with a null `item_no`. Failed or malformed
    responses set `error`. `brand` and `category` default to an empty string if the key is missing.
    """
    response_cols = ("response_id", "fetched_at", "chain")
    error_sql = """CASE WHEN answer IS NOT NULL THEN NULL WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status != 200 THEN concat('status ', http_status) ELSE 'no JSON array' END"""
    items = (
        _parse_responses(feed_pages, "products")
        .select(
            "*",
            *named(chain=f"coalesce(chain_name, '{UNKNOWN_CHAIN}')", error=error_sql),
        )
        .selectExpr(
            *response_cols, "error", "posexplode_outer(answer) AS (place, item)"
        )
        .withColumns(
            {
                field: js.first_non_empty_value("item", keys)
                for field, keys in FEED_KEYS.items()
            }
        )
    )

    def get_string_or_empty(key: str) -> Column:
        is_missing = js.member("item", key).isNull()
        return (
            when(is_missing, "").otherwise(js.member("item", key, "string")).alias(key)
        )

    price_type = schema_of_variant("price")
    price = when(
        price_type == "STRING", plain_number(js.try_cast_variant("price", "string"))
    ).when(price_type != "BOOLEAN", js.try_cast_variant("price", _EXACT_PRICE_TYPE))
    return items.select(
        *response_cols,
        "error",
        *named(item_no="place + 1"),
        *(
            js.try_cast_variant(field, "string").alias(field)
            for field in ("barcode", "name", "store")
        ),
        get_string_or_empty("brand"),
        get_string_or_empty("category"),
        price.alias("price"),
    )


def parse_chain_lists(feed_pages: DataFrame, chains: list[Chain]) -> DataFrame:
    """Return one row per chain in each chains response, using the fallback list on failure."""
    fallback_names = [
        chain.display_name for chain in sorted(chains) if chain.in_fallback
    ]

    def extract_chain_name(entry: Column) -> Column:
        candidates = (js.member(entry, key, "string") for key in ("name", "id"))
        return coalesce(*candidates, lit(UNKNOWN_CHAIN))

    responses = _parse_responses(feed_pages, "chains").select(
        "response_id", transform("answer", extract_chain_name).alias("names")
    )
    return (
        responses.select(
            "response_id",
            col("names").isNull().alias("is_fallback"),
            coalesce("names", typed_literal(fallback_names, "array<string>")).alias(
                "names"
            ),
        )
        .selectExpr(
            "response_id", "is_fallback", "posexplode(names) AS (place, chain_name)"
        )
        .selectExpr("response_id", "place + 1 AS entry_no", "chain_name", "is_fallback")
    )
