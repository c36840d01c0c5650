"""Sync landed JSON feed pages into the product and price tables."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.prices import AMOUNT_LIMIT, round_to_cents_sql
from shelfledger.jobs.publishing import WAS_UPSERTED
from shelfledger.jobs.run_log import Run, as_outcomes
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.products import IS_PRODUCT
from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.sources.feed import parse_feed_items
from shelfledger.storage.scratch import staging
from shelfledger.storage.warehouse import Warehouse

REPORT_TABLE = "feed_sync_report"

_ITEM_ORDER = ("fetched_at", "response_id", "item_no")


def sync_products(feed_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the feed's latest description per barcode, and return the upserted rows.

    Failed and malformed responses are logged and skipped. The row count goes to `feed_sync_report`.
    """
    with Run(warehouse, [], "feed") as run, staging(warehouse.spark) as stage:
        items = stage(parse_feed_items(feed_pages).drop("store", "price"))
        products = _upsert_products(items, warehouse)
        warehouse.save(REPORT_TABLE, _count_products(products))
        run.record(_build_response_outcomes(items))
    return products


def sync_feed(feed_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync products, then the latest positive price per barcode, store and day; return the prices.

    Upsert counts per chain are written to `feed_sync_report`; rows with a null chain hold totals.
    """
    with Run(warehouse, [], "feed") as run, staging(warehouse.spark) as stage:
        items = stage(parse_feed_items(feed_pages))
        products = _upsert_products(items, warehouse)
        prices = stage(get_latest_prices(items))
        merged = warehouse.prices.upsert(prices)
        counts_by_chain = prices.rollup("chain").agg(
            *named(upserted="'prices'", row_count="count(*)")
        )
        warehouse.save(
            REPORT_TABLE, _count_products(products).unionByName(counts_by_chain)
        )
        run.record(_build_response_outcomes(items))
    return merged.filter(WAS_UPSERTED)


def _upsert_products(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    product_rows = items.filter(IS_PRODUCT).select(
        "barcode", "name", "brand", "category", *_ITEM_ORDER
    )
    merged = warehouse.products.upsert(
        last_per_key(product_rows, ["barcode"], _ITEM_ORDER)
    )
    return merged.filter(WAS_UPSERTED)


def get_latest_prices(items: DataFrame) -> DataFrame:
    """Return the latest positive price per barcode, store and day from `parse_feed_items` rows."""
    valid_items = items.filter(
        f"barcode IS NOT NULL AND price > 0 AND price < {AMOUNT_LIMIT}"
    )
    prices = valid_items.selectExpr(
        "barcode",
        "chain",
        "concat(chain, ' - ', coalesce(store, chain)) AS store",
        "date(fetched_at) AS price_date",
        f"{round_to_cents_sql('price')} AS current_price",
        *_ITEM_ORDER,
    )
    return last_per_key(prices, PRICE_KEY, _ITEM_ORDER)


def _count_products(products: DataFrame) -> DataFrame:
    return products.agg(
        *named(upserted="'products'", chain="string(NULL)", row_count="count(*)")
    )


def _build_response_outcomes(items: DataFrame) -> DataFrame:
    responses = items.groupBy("response_id", "chain", "error").agg(
        *named(items="count(item_no)")
    )
    return as_outcomes(
        responses, file_name="concat('response ', response_id)", rows_read="items"
    )
