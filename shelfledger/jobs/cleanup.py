"""Delete expired prices and invalid products, and preserve price history through compaction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.barcodes import classify_barcode
from shelfledger.operators.days import collect_distinct_dates
from shelfledger.operators.history import (
    IS_VALID_PERIOD,
    extend_price_periods,
    price_periods,
)
from shelfledger.settings import RETENTION_DAYS
from shelfledger.storage.scratch import materialize
from shelfledger.storage.table import TableSpec
from shelfledger.storage.warehouse import Warehouse

PRICE_PERIODS = TableSpec(
    "price_periods",
    """barcode string, store string, valid_from date, valid_to date, current_price decimal(12,2),
    is_on_sale boolean, is_latest boolean""",
)


def compact_history(
    warehouse: Warehouse, stored_periods: DataFrame | None = None
) -> DataFrame:
    """Update `price_periods` from the price table and return it.

    A daily price overwrites only that date for its barcode and store, so history survives
    retention. A new table is seeded from the exported `stored_periods`; invalid periods are
    written to `invalid_periods`.
    """
    history = warehouse.table(PRICE_PERIODS)
    prices = warehouse.prices.read()
    if history.exists():
        export_defaults = named(
            compacted_at="CAST(NULL AS timestamp_ntz)", period_id="0L"
        )
        history.replace(
            extend_price_periods(history.read().select("*", *export_defaults), prices)
        )
    elif stored_periods is not None:
        warehouse.save(
            "invalid_periods", stored_periods.filter(f"NOT ({IS_VALID_PERIOD})")
        )
        history.replace(extend_price_periods(stored_periods, prices))
    else:
        history.replace(price_periods(prices))
    return history.read()


def apply_retention(
    warehouse: Warehouse, today: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Remove prices older than `retention_days`. Products are not affected.

    Expired files are deleted if this run wrote them; otherwise they become `unused_folders`.
    """
    warehouse.prices.expire(today - timedelta(days=retention_days))
    warehouse.prices.purge()


def delete_malformed_products(warehouse: Warehouse) -> DataFrame:
    """Delete products with an invalid GTIN and their prices; return one report row per product.

    Prices are deleted first, so an interruption leaves no orphaned prices and a rerun completes
    the cleanup. Only date partitions with deleted prices are rewritten.
    """
    products = warehouse.products.read().withColumn(
        "verdict", classify_barcode("barcode")
    )
    invalid_products = materialize(
        products.filter("verdict != 'valid'").select("barcode", "name", "verdict")
    )
    # Pre-aggregate before the join to limit skew: a hot barcode is reduced to one row per day.
    daily_counts = warehouse.prices.read().groupBy("barcode", "price_date").count()
    daily_deletions = materialize(
        daily_counts.join(invalid_products, "barcode", "left_semi")
    )
    if affected_dates := collect_distinct_dates(daily_deletions):
        remaining_prices = warehouse.prices.read(affected_dates).join(
            invalid_products, "barcode", "left_anti"
        )
        warehouse.prices.replace(
            remaining_prices.hint("rebalance", "price_date"), affected_dates
        )
    warehouse.products.replace(products.filter("verdict = 'valid'"))
    deletion_counts = daily_deletions.groupBy("barcode").agg(
        *named(prices_deleted="sum(count)")
    )
    return invalid_products.join(deletion_counts, "barcode", "left").fillna(
        {"prices_deleted": 0}
    )
