"""Streaming queries that process all available input and return the sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import daily, run_log
from shelfledger.operators.rollup import DAILY_PRICE_COLUMNS
from shelfledger.plans import sql_parts as sql
from shelfledger.plans.merges import PRODUCT_MASTER_BUILD_SQL, UPSERT_PRICES_SQL
from shelfledger.settings import EXPORT_DAY
from shelfledger.sources.tables import Tables
from shelfledger.storage.table import NUM_BUCKETS
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming import files, monitors, prices, products


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed file once and return the resulting daily prices.

    The price date comes from the file name, falling back to the landing date. A newer download of a
    URL replaces the previous one and retracts all of its prices, even if the new one fails to load.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files.ingest_files(tables.stream("price_files"), warehouse, tables.xml_chains)
    return warehouse.prices.read().select(*DAILY_PRICE_COLUMNS)


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed price rows and return the updated price history.

    The result matches `upsert_prices` regardless of micro-batch boundaries: late rows are never
    dropped, and duplicates are counted once.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, tables, store_buckets=NUM_BUCKETS)
    prices.upsert_prices(tables.stream("price_rows"), warehouse)
    return warehouse.prices.read().select(*DAILY_PRICE_COLUMNS)


STREAM_PRICE_UPSERT_SQL = f"SELECT * EXCLUDE (outcome) FROM ({UPSERT_PRICES_SQL})"


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices finalized after a two-day grace period for late data.

    Intended for consumers who need figures to be immutable once published. Days that are still open
    produce no rows, and rows arriving after the cutoff are stored separately.
    """
    warehouse = Warehouse.scratch(spark)
    prices.close_days(Tables(spark, data_dir).stream("price_rows"), warehouse)
    return warehouse.table(prices.CLOSED_DAYS).read().select(*DAILY_PRICE_COLUMNS)


_TIMELY_AND_CLOSED_SQL = """observations WHERE landed_at::DATE <= price_date + 2
    AND price_date + 2 < (SELECT max(landed_at)::DATE FROM price_rows)"""

STREAM_DAILY_CLOSE_SQL = f"{sql.WITH_LINES} {sql.rollup(_TIMELY_AND_CLOSED_SQL)}"


def stream_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one product record per streamed barcode, with first and last seen timestamps.

    Descriptions match `product_master_build` regardless of the order in which rows arrive.
    """
    warehouse = Warehouse.scratch(spark)
    products.track_products(Tables(spark, data_dir).stream("price_rows"), warehouse)
    return warehouse.table(products.SEEN_PRODUCTS).read()


STREAM_PRODUCT_MASTER_SQL = f"""
SELECT * EXCLUDE (chain, file_id, line_no) FROM ({PRODUCT_MASTER_BUILD_SQL}) JOIN (
    {sql.WITH_LINES}
    SELECT barcode, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
        count(DISTINCT chain) AS chain_count
    FROM lines WHERE name IS NOT NULL GROUP BY barcode) USING (barcode)"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the live status of each load run from its events.

    A run is `running` until its `finished` event arrives, and shows its most recently processed
    file. Handles duplicate and out-of-order events.
    """
    warehouse = Warehouse.scratch(spark)
    monitors.track_runs(Tables(spark, data_dir).stream("run_events"), warehouse)
    return warehouse.table(monitors.RUN_STATUS).read()


STREAM_RUN_PROGRESS_SQL = """
SELECT run_id, count(*) FILTER (kind = 'finished') = 0 AS running,
    count(*) FILTER (kind = 'file_ok') AS processed,
    coalesce(sum(rows_read) FILTER (kind = 'file_ok'), 0)::BIGINT AS rows_read,
    count(*) FILTER (kind IN ('file_error', 'chain_error')) AS errors,
    last(chain ORDER BY event_at, event_id) FILTER (is_file) AS current_chain,
    last(file_name ORDER BY event_at, event_id) FILTER (is_file) AS current_file,
    max(event_at) AS last_event_at
FROM (SELECT DISTINCT *, kind IN ('file_ok', 'file_error') AS is_file FROM run_events)
GROUP BY run_id"""


def daily_run_progress(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Run the daily job and derive each pending chain's status from the run's event stream.

    `lists_loaded` counts files and archive members that produced a price, and `rows_read` counts
    their rows. `errors` counts failed and missing lists, and sites or chains with nothing to load.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, tables)
    if daily.daily_run(tables, warehouse, today):
        monitors.track_chains(
            run_log.read_run_events(warehouse, as_stream=True), warehouse
        )
    return monitors.get_latest_chain_status(warehouse)


def stream_hourly_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate landed files by chain and hour to reveal delivery gaps.

    Each file is counted in the hour it landed, regardless of processing order.
    """
    warehouse = Warehouse.scratch(spark)
    monitors.count_landings(Tables(spark, data_dir).stream("price_files"), warehouse)
    return warehouse.table(monitors.HOURLY_LANDINGS).read().drop("landing_date")


STREAM_HOURLY_LANDINGS_SQL = """
SELECT date_trunc('hour', landed_at) AS hour_start, chain, count(*) AS files,
    count(*) - count(url) AS uploads, count(*) FILTER (octet_length(content) = 0) AS empty_files,
    sum(octet_length(content))::BIGINT AS size_bytes
FROM price_files GROUP BY ALL"""


def stream_record_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a price sets a new record low for its product and store.

    Each alert includes the previous low and the date it first occurred. The first price in a series
    does not trigger an alert.
    """
    warehouse = Warehouse.scratch(spark)
    monitors.alert_record_lows(
        Tables(spark, data_dir).stream("store_prices"), warehouse
    )
    return warehouse.table(monitors.LOW_ALERTS).read()


STREAM_RECORD_LOW_ALERTS_SQL = """
SELECT barcode, store, now.price_date, now.current_price, min(past.current_price) AS previous_low,
    first(past.price_date ORDER BY past.current_price, past.price_date) AS previous_low_date
FROM store_prices now JOIN store_prices past USING (barcode, store)
WHERE past.price_date < now.price_date AND past.current_price > 0 AND now.current_price > 0
GROUP BY barcode, store, now.price_date, now.current_price
HAVING now.current_price < previous_low"""


def stream_scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count barcode scans that match the product and price tables, by hour and category.

    A scan is `known` if it matches a product, and `priced` if any store has a price for it on the
    scan date. A falling match rate suggests a missed load.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    monitors.track_scan_coverage(
        tables.stream("app_lookups"),
        tables["master_products"],
        tables["store_prices"],
        warehouse,
    )
    return warehouse.table(monitors.SCAN_COVERAGE).read().drop("price_date")


STREAM_SCAN_COVERAGE_SQL = f"""{sql.WITH_SCANS}, offered AS (
    SELECT DISTINCT barcode, price_date, true AS has_offer
    FROM store_prices WHERE current_price IS NOT NULL
)
SELECT date_trunc('hour', asked_at) AS hour_start, coalesce(category, '') AS category,
    count(*) AS scans, count(name) AS known, count(has_offer) AS priced
FROM scans LEFT JOIN master_products USING (barcode) LEFT JOIN offered USING (barcode, price_date)
GROUP BY 1, 2"""
