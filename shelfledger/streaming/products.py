"""Maintain one product record per barcode from a stream of price list lines."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.operators.products import (
    DESCRIPTION_COLUMNS,
    LATEST_DESCRIPTION_ORDER,
    get_product_candidates,
    clean_and_truncate_texts,
)
from shelfledger.storage.table import TableSpec
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.runner import upsert_streaming_aggregate

SEEN_PRODUCTS = TableSpec(
    "seen_products",
    """barcode string, name string, brand string, category string, unit string,
    first_seen timestamp_ntz, last_seen timestamp_ntz, chain_count bigint""",
    key=("barcode",),
    bucket_by="barcode",
)


def track_products(price_rows: DataFrame, warehouse: Warehouse) -> None:
    """Update `seen_products` with each barcode's latest description and first and last seen times.

    The state is one row per barcode. The aggregates are unaffected by order or duplicates, so lines
    need no deduplication and a late-arriving older line never overwrites a newer description.
    """
    latest_description_sql = f"max_by(struct({', '.join(DESCRIPTION_COLUMNS)}), struct({', '.join(LATEST_DESCRIPTION_ORDER)}))"
    products_df = (
        get_product_candidates(price_rows)
        .groupBy("barcode")
        .agg(
            *named(
                latest=latest_description_sql,
                first_seen="min(landed_at)",
                last_seen="max(landed_at)",
                chain_count="bigint(size(collect_set(chain)))",
            )
        )
        .select("barcode", "latest.*", "first_seen", "last_seen", "chain_count")
    )
    upsert_streaming_aggregate(
        clean_and_truncate_texts(products_df), warehouse, SEEN_PRODUCTS
    )
