"""Create and validate the product and price tables, including their constraints and views."""

import logging
from collections.abc import Callable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shelfledger.functions import named
from shelfledger.operators import offers
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.products import IS_PRODUCT
from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.storage.scratch import Stage, staging
from shelfledger.storage.table import TableSpec
from shelfledger.storage.warehouse import PRICES, Warehouse

log = logging.getLogger(__name__)

# Columns that loads and views depend on. Additional columns are allowed.
REQUIRED_COLUMNS = {
    "master_products": "barcode name brand category unit quantity image_url created_at updated_at",
    "store_prices": (
        "id barcode store price_date current_price regular_price sale_price is_on_sale created_at"
    ),
}

REJECTED_PRICES = TableSpec("rejected_prices", f"{PRICES.schema}, reason string")


def set_up_tables(
    products: DataFrame, prices: DataFrame, warehouse: Warehouse, today: date
) -> None:
    """Create missing tables from their exports and define the views. Existing tables are skipped.

    Products require a barcode and a name; the latest record per barcode is kept. Prices with an
    unknown barcode or a duplicate key are written to `rejected_prices` with the rejection reason.
    """
    if not warehouse.products.exists():
        latest_products = last_per_key(
            products.filter(IS_PRODUCT), ["barcode"], ["updated_at", "name"]
        )
        warehouse.products.replace(latest_products)
    if not warehouse.prices.exists():
        with staging(warehouse.spark) as stage:
            checked_prices = _with_rejection_reason(
                prices, warehouse.products.read(), stage
            )
            warehouse.table(REJECTED_PRICES).replace(
                checked_prices.filter("reason IS NOT NULL")
            )
            # Write the price table last: its existence marks the setup as complete.
            import_prices(
                checked_prices.filter("reason IS NULL").fillna({"is_on_sale": False}),
                warehouse,
            )
    define_views(warehouse, today)


def _with_rejection_reason(
    prices: DataFrame, products: DataFrame, stage: Stage
) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid prices.

    Invalid keys are computed first. They are few, so joining them back avoids shuffling full rows.
    """
    unknown_barcodes = stage(
        prices.select("barcode")
        .distinct()
        .join(products, "barcode", "left_anti")
        .withColumn("is_unknown", lit(True))
    )
    duplicate_keys = stage(
        prices.groupBy(*PRICE_KEY)
        .agg(*named(first_id="min(id)", copies="count(*)"))
        .filter("copies > 1")
    )
    reason_sql = """CASE WHEN is_unknown THEN 'unknown barcode'
        WHEN id != first_id THEN 'repeated key' END"""
    return (
        prices.join(unknown_barcodes, "barcode", "left")
        .join(duplicate_keys, list(PRICE_KEY), "left")
        .withColumn("reason", expr(reason_sql))
    )


def import_prices(prices: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the price table with a full history, in a few evenly sized files per day."""
    warehouse.prices.replace(prices.hint("rebalance", "price_date"))


def define_views(warehouse: Warehouse, today: date) -> None:
    """Register the `today_prices` and `cheapest_today` views over the current table snapshots."""
    products = warehouse.products.read()
    prices = warehouse.prices.read([today])
    offers.get_prices_for_date(products, prices, today).createOrReplaceTempView(
        "today_prices"
    )
    offers.find_cheapest_stores(prices, today).createOrReplaceTempView("cheapest_today")


def build_setup_report(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of stored, not-on-sale and rejected price rows."""
    stored_df = warehouse.prices.read().selectExpr(
        "price_date", "is_on_sale", "true AS is_stored"
    )
    rejected_df = (
        warehouse.table(REJECTED_PRICES)
        .read()
        .selectExpr("price_date", "NULL", "false")
    )
    return (
        stored_df.union(rejected_df)
        .groupBy("price_date")
        .agg(
            *named(
                stored_rows="count_if(is_stored)",
                not_on_sale="count_if(NOT is_on_sale)",
                rejected_rows="count_if(NOT is_stored)",
            )
        )
    )


def check_table_health(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Report whether each table is readable and has its required columns, without raising if not.

    `read_table` takes a table name and returns a DataFrame with the table's actual schema.
    """
    report_rows = []
    for name, required_columns in REQUIRED_COLUMNS.items():
        try:
            df = read_table(name)
            df.first()
            row_count, actual_columns = df.count(), df.columns
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            log.warning("%s cannot be read: %s", name, str(error).partition("\n")[0])
            row_count, actual_columns = "NULL", []
        missing_count = len(set(required_columns.split()) - set(actual_columns))
        report_rows.append(f"('{name}', bigint({row_count}), {missing_count})")
    return spark.sql(
        f"""SELECT table_name, row_count IS NOT NULL AS readable, row_count, missing_columns,
            missing_columns = 0 AS passed
        FROM VALUES {", ".join(report_rows)} AS reports(table_name, row_count, missing_columns)"""
    )
