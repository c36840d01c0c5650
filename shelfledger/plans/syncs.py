"""Queries that sync multi-chain archives and the JSON feed into a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import archive_sync, feed_sync
from shelfledger.operators.cleaning import observations
from shelfledger.operators.products import DESCRIPTION_COLUMNS
from shelfledger.operators.reconciliation import reconcile_sources
from shelfledger.operators.rollup import PRICE_KEY, roll_up_daily_prices
from shelfledger.plans import sql_parts as sql
from shelfledger.sources.archives import read_archive_lines
from shelfledger.sources.feed import parse_chain_lists, parse_feed_items
from shelfledger.sources.tables import Tables
from shelfledger.storage.scratch import materialize
from shelfledger.storage.warehouse import Warehouse

_IS_NEW = "outcome = 'inserted' AS is_new"


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's chain folders and which of the three required files are missing.

    Prices can only be loaded from complete folders. Archives that cannot be opened are written to
    `unreadable_archives`.
    """
    archives = Tables(spark, data_dir)["master_archives"]
    return archive_sync.check_archives(archives, Warehouse.scratch(spark))


def archive_product_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return products from the archives, parsing pack sizes from their names.

    Each barcode takes its attributes from the latest archive. Incomplete folders are included.
    `is_new` flags barcodes that were not previously stored.
    """
    tables = Tables(spark, data_dir)
    synced = archive_sync.sync_products(
        tables["master_archives"], Warehouse.scratch(spark, tables)
    )
    return synced.selectExpr("barcode", *DESCRIPTION_COLUMNS, "quantity", _IS_NEW)


def archive_sync_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return archive prices at chain and city granularity.

    Each city uses the first valid price line of the latest archive, dated by the upload day.
    Products are synced first.
    """
    tables = Tables(spark, data_dir)
    synced = archive_sync.sync_by_city(
        tables["master_archives"], Warehouse.scratch(spark, tables)
    )
    return synced.select(*PRICE_KEY, "current_price", "regular_price")


def archive_sync_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return archive prices at chain and shop granularity, with a sale flag.

    Parsing is strict: barcodes are not normalized, and any price that is not a plain number fails
    its whole folder. Deduplication keeps the last line of the latest archive.
    """
    tables = Tables(spark, data_dir)
    synced = archive_sync.sync_by_shop(
        tables["master_archives"], Warehouse.scratch(spark, tables)
    )
    return synced.select(*PRICE_KEY, "current_price", "is_on_sale")


def feed_chain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chains each feed sync processes, from the feed's list or the fallback list.

    One row per response and entry. The configured fallback replaces any response that failed or is
    not a JSON array.
    """
    tables = Tables(spark, data_dir)
    return parse_chain_lists(tables["feed_pages"], tables.chains)


_WITH_ANSWERS_SQL = """WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc,
        http_status = 200 AND json_type(doc) = 'ARRAY' AS is_good
    FROM feed_pages
), elements AS (
    SELECT *, unnest(doc->'$[*]') AS e, generate_subscripts(doc->'$[*]', 1) AS place
    FROM answers WHERE is_good
)"""

FEED_CHAIN_LIST_SQL = f"""{_WITH_ANSWERS_SQL}
SELECT response_id, place::INT AS entry_no, coalesce(e->>'name', e->>'id', 'Unknown') AS chain_name,
    false AS is_fallback
FROM elements WHERE endpoint = 'chains'
UNION ALL
SELECT response_id, generate_subscripts(names, 1)::INT, unnest(names), true
FROM (SELECT *, (SELECT list(display_name ORDER BY chain) FROM chains WHERE in_fallback) AS names
    FROM answers WHERE endpoint = 'chains' AND is_good IS NOT TRUE)"""


def feed_product_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return products from the feed pages.

    Handles the feed's alternative key names and keeps the last product fetched for each barcode.
    Failed responses are logged and skipped.
    """
    tables = Tables(spark, data_dir)
    synced = feed_sync.sync_products(
        tables.spread("feed_pages"), Warehouse.scratch(spark, tables)
    )
    return synced.selectExpr("barcode", "name", "brand", "category", _IS_NEW)


def _first_non_empty_sql(*keys: str) -> str:
    return f"""[e->>k FOR k IN {list(keys)}
        IF (e->k)::VARCHAR NOT IN ('null', '""', '0', '0.0')][1]"""


_LAST_IN_FEED_SQL = "ORDER BY fetched_at DESC, response_id DESC, place DESC"

FEED_PRODUCT_SYNC_SQL = f"""{_WITH_ANSWERS_SQL}, products AS (
    SELECT *, {_first_non_empty_sql("ean", "barcode", "gtin")} AS barcode,
        {_first_non_empty_sql("name", "product_name")} AS name
    FROM elements WHERE endpoint = 'products'
)
SELECT barcode, name, if(json_exists(e, 'brand'), e->>'brand', '') AS brand,
    if(json_exists(e, 'category'), e->>'category', '') AS category,
    barcode NOT IN (SELECT barcode FROM master_products) AS is_new
FROM products WHERE barcode IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode {_LAST_IN_FEED_SQL}) = 1"""


def feed_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return positive prices from the feed pages, by chain and store name.

    Products are synced first. The feed only provides `current_price`, so existing rows keep their
    other columns.
    """
    tables = Tables(spark, data_dir)
    synced = feed_sync.sync_feed(
        tables.spread("feed_pages"), Warehouse.scratch(spark, tables)
    )
    return synced.select(*PRICE_KEY, "current_price")


FEED_PRICE_SYNC_SQL = f"""{_WITH_ANSWERS_SQL}, products AS (
    SELECT *, {_first_non_empty_sql("ean", "barcode", "gtin")} AS barcode,
        {_first_non_empty_sql("store", "store_name")} AS shop, coalesce(chain_name, 'Unknown') AS chain,
        {sql.number(sql.trim_whitespace(_first_non_empty_sql("price", "current_price")))} AS price
    FROM elements WHERE endpoint = 'products'
)
SELECT barcode, chain || ' - ' || coalesce(shop, chain) AS store, fetched_at::DATE AS price_date,
    round(price, 2)::DECIMAL(12,2) AS current_price
FROM products WHERE barcode IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY barcode, store, price_date {_LAST_IN_FEED_SQL}) = 1"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive and feed prices that conflict with, or are missing from, the chains' lists.

    One row per barcode, chain and day, with each source's range of positive prices. A backup source
    is in `conflict` if its range does not overlap that of the lists. No table is modified.
    """
    tables = Tables(spark, data_dir)
    return reconcile_sources(
        roll_up_daily_prices(observations(tables["price_rows"], "chain", "price_date")),
        archive_sync.build_city_prices(
            materialize(read_archive_lines(tables["master_archives"]))
        ),
        feed_sync.get_latest_prices(parse_feed_items(tables.spread("feed_pages"))),
    )
