"""Merge already parsed price rows into the product and price tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfledger.operators.cleaning import observations, get_rejected_lines
from shelfledger.operators.days import collect_distinct_dates, build_date_filter
from shelfledger.operators.products import (
    DESCRIPTION_COLUMNS,
    get_earliest_products,
    get_latest_products,
    get_product_candidates,
)
from shelfledger.operators.rollup import roll_up_daily_prices
from shelfledger.storage.scratch import staging
from shelfledger.storage.warehouse import Warehouse


def quarantine_lines(price_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write lines that lack a valid price or product to `quarantine`, and return them."""
    return warehouse.save("quarantine", get_rejected_lines(price_rows))


def upsert_products(price_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest description per barcode. Returns the table with each row's `outcome`."""
    return warehouse.products.upsert(
        get_latest_products(get_product_candidates(price_rows))
    )


def insert_new_products(price_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first description of each unknown barcode. Returns the table with `is_new`."""
    existing = warehouse.products.read()
    new_products = get_earliest_products(get_product_candidates(price_rows)).join(
        existing, "barcode", "left_anti"
    )
    inserted = warehouse.products.append(
        new_products.select("barcode", *DESCRIPTION_COLUMNS)
    )
    return existing.withColumn("is_new", lit(False)).union(
        inserted.withColumn("is_new", lit(True))
    )


def upsert_prices(price_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert daily prices, including late arrivals. Returns the table with each row's `outcome`."""
    with staging(warehouse.spark) as stage:
        incoming = stage(
            roll_up_daily_prices(observations(price_rows, "chain", "price_date"))
        )
        affected_dates = collect_distinct_dates(incoming)
        merged = warehouse.prices.upsert(incoming, days=affected_dates)
    unaffected_prices = warehouse.prices.read().filter(
        ~build_date_filter(affected_dates)
    )
    return merged.union(unaffected_prices.withColumn("outcome", lit("kept")))
