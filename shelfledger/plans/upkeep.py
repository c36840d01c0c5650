"""Queries that set up, validate and clean up the stored tables, and report on load runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import audit, cleanup, table_setup
from shelfledger.jobs.run_log import update_run_ledger
from shelfledger.operators import runs
from shelfledger.operators.rollup import DAILY_PRICE_COLUMNS
from shelfledger.plans import sql_parts as sql
from shelfledger.settings import EXPORT_DAY, RETENTION_DAYS
from shelfledger.sources.tables import Tables, get_chain_names
from shelfledger.storage.warehouse import Warehouse


def price_tables_setup(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Create both tables and their views from the exports; count stored and rejected rows.

    Orphaned prices and rows with duplicate keys are quarantined in `rejected_prices`. The setup is
    idempotent.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_setup.set_up_tables(
        tables["master_products"], tables["store_prices"], warehouse, today
    )
    return table_setup.build_setup_report(warehouse)


PRICE_TABLES_SETUP_SQL = """
SELECT price_date, count(name) AS stored_rows,
    count(name) FILTER (is_on_sale IS NOT TRUE) AS not_on_sale,
    count(*) - count(name) AS rejected_rows
FROM store_prices LEFT JOIN master_products USING (barcode) GROUP BY ALL"""


def table_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the product and price tables exist, are readable and have the required columns.

    Run this before a load. A missing or corrupt table yields a row with `passed` set to false
    instead of raising an error.
    """
    tables = Tables(spark, data_dir)
    return table_setup.check_table_health(
        spark, lambda name: spark.read.parquet(tables.path(name))
    )


def _health_check_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, true AS readable,
        (SELECT count(*) FROM {table}) AS row_count,
        count(*)::INT AS missing_columns, count(*) = 0 AS passed
    FROM unnest({table_setup.REQUIRED_COLUMNS[table].split()}) required(name)
    WHERE name NOT IN (SELECT column_name FROM (DESCRIBE {table}))"""


TABLE_HEALTH_CHECK_SQL = " UNION ALL ".join(
    map(_health_check_sql, table_setup.REQUIRED_COLUMNS)
)


def price_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = EXPORT_DAY,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to a scratch copy of the price table and return the remaining rows.

    The date exactly `days` before `today` is kept. Whole days are dropped, so no row is rewritten.
    """
    warehouse = Warehouse.scratch(spark)
    table_setup.import_prices(Tables(spark, data_dir)["store_prices"], warehouse)
    cleanup.apply_retention(warehouse, today, days)
    return warehouse.prices.read().select("id", *DAILY_PRICE_COLUMNS)


PRICE_RETENTION_SQL = f"""
SELECT id, {sql.PRICE_COLUMNS} FROM store_prices WHERE price_date >= {sql.TODAY_LITERAL} - 7"""


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored and incoming rows for duplicate keys, missing names and unknown products.

    Parquet does not enforce constraints, so violations are counted, with one row per check. The
    offending keys are written to `constraint_violations`.
    """
    tables = Tables(spark, data_dir)
    products = tables["master_products"]
    prices = tables["store_prices"]
    return audit.audit_constraints(
        products, prices, tables["price_rows"], Warehouse.scratch(spark)
    )


_UNKNOWN_SQL = "count(*) FILTER (barcode NOT IN (SELECT barcode FROM master_products))"

CONSTRAINT_AUDIT_SQL = f"""{sql.WITH_LINES}
SELECT 'product_key' AS check_name, count(*) AS checked,
    count(*) - count(DISTINCT barcode) AS violations FROM master_products
UNION ALL SELECT 'product_name', count(*),
    count(*) FILTER (coalesce({sql.trim_whitespace("name")}, '') = '') FROM master_products
UNION ALL SELECT 'price_key', count(*),
    count(*) - count(DISTINCT (barcode, store, price_date)) FROM store_prices
UNION ALL SELECT 'price_product', count(*), {_UNKNOWN_SQL} FROM store_prices
UNION ALL SELECT 'incoming_key', count(*),
    count(*) - count(DISTINCT (barcode, chain, price_date)) FROM observations
UNION ALL SELECT 'incoming_name', count(*), count(*) - count(name) FROM observations
UNION ALL SELECT 'incoming_product', count(*), {_UNKNOWN_SQL} FROM observations"""


def product_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products with malformed barcodes, cascade to their prices, and report each product.

    Prices that were already orphaned are kept, regardless of their barcode.
    """
    return cleanup.delete_malformed_products(
        Warehouse.scratch(spark, Tables(spark, data_dir))
    )


PRODUCT_DELETE_CASCADE_SQL = f"""
SELECT barcode, name, {sql.verdict("barcode")} AS verdict,
    (SELECT count(*) FROM store_prices s WHERE s.barcode = p.barcode) AS prices_deleted
FROM master_products p WHERE verdict != 'valid'"""


def schedule_status(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Report the loaded stores and missing scheduled chains for each day through `today`.

    Days with no prices are included. `missing` is sorted in daily run order.
    """
    tables = Tables(spark, data_dir)
    return runs.compute_schedule_status(
        tables["store_prices"], get_chain_names(tables.scheduled_chains), today
    )


SCHEDULE_STATUS_SQL = f"""WITH days AS (
    SELECT unnest(generate_series(
        least(min(price_date), {sql.TODAY_LITERAL}), {sql.TODAY_LITERAL}, INTERVAL 1 DAY))::DATE AS price_date
    FROM store_prices
), loaded AS (
    SELECT price_date, list_sort(list_distinct(list(store))) AS done,
        (SELECT list(chain ORDER BY run_order) FROM chains WHERE loader IS NOT NULL) AS scheduled
    FROM days LEFT JOIN store_prices USING (price_date) GROUP BY price_date
)
SELECT price_date, done, [c FOR c IN scheduled IF NOT list_contains(done, c)] AS missing,
    len(missing) = 0 AS all_complete
FROM loaded"""


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run ledger, with one row per load run that is finalized when the run ends.

    A run with no finish event stays 'started' and has null totals. A finished run is 'partial' if
    it had any errors and 'done' otherwise.
    """
    return update_run_ledger(
        Warehouse.scratch(spark), Tables(spark, data_dir)["run_events"]
    )


RUN_LEDGER_SQL = """WITH events AS (SELECT DISTINCT * FROM run_events), starts AS (
    SELECT run_id, event_at AS run_at, stores, notes FROM events WHERE kind = 'started'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) = 1
), ends AS (
    SELECT run_id, max(event_at) FILTER (kind = 'finished') AS ended_at,
        count(*) FILTER (kind = 'file_ok') AS files,
        coalesce(sum(rows_read) FILTER (kind = 'file_ok'), 0)::BIGINT AS rows_read,
        count(*) FILTER (kind IN ('file_error', 'chain_error')) AS errors
    FROM events GROUP BY run_id HAVING ended_at IS NOT NULL
)
SELECT starts.*,
    CASE WHEN errors = 0 THEN 'done' WHEN errors > 0 THEN 'partial' ELSE 'started' END AS status,
    files, rows_read, errors, date_sub('second', run_at, ended_at) AS duration_s
FROM starts LEFT JOIN ends USING (run_id)"""


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 load runs, newest first.

    Unfinished runs are included because they are the ones that need investigation.
    """
    return runs.get_latest_runs(
        runs.build_run_ledger(Tables(spark, data_dir)["run_events"]).drop("rows_read")
    )


SCHEDULE_HISTORY_SQL = f"""
SELECT (row_number() OVER (ORDER BY run_at DESC, run_id DESC))::INT AS recency,
    * EXCLUDE (rows_read)
FROM ({RUN_LEDGER_SQL}) QUALIFY recency <= 20"""
