"""Streaming monitors for run progress, file arrivals, record-low prices and scan coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from shelfledger.functions import named
from shelfledger.operators import runs
from shelfledger.operators.days import collect_distinct_dates, build_date_filter
from shelfledger.operators.history import SERIES_KEY
from shelfledger.operators.picking import first_per_key, last_per_key
from shelfledger.operators.rollup import PRICE_KEY, PRODUCT_DAY_KEY
from shelfledger.operators.scans import get_scans_with_duplicates
from shelfledger.storage.scratch import Stage
from shelfledger.storage.table import MicroBatch, TableSpec
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.runner import upsert_streaming_aggregate, run_available_now

RUN_STATUS = TableSpec(
    "run_status",
    """run_id bigint, running boolean, processed bigint, rows_read bigint, errors bigint,
    current_chain string, current_file string, last_event_at timestamp_ntz""",
    key=("run_id",),
    bucket_by="run_id",
)

CHAIN_STATUS = TableSpec(
    "chain_status",
    """run_id bigint, chain string, was_pending boolean, running boolean, lists_loaded bigint,
    rows_read bigint, errors bigint""",
    key=("run_id", "chain"),
    bucket_by="run_id",
)

HOURLY_LANDINGS = TableSpec(
    "hourly_landings",
    """hour_start timestamp_ntz, chain string, files bigint, uploads bigint, empty_files bigint,
    size_bytes bigint, landing_date date""",
    key=("hour_start", "chain"),
    day_column="landing_date",
)

_PRICE_SCHEMA = (
    "barcode string, store string, price_date date, current_price decimal(12,2)"
)
RECORD_LOWS = TableSpec(
    "record_lows", _PRICE_SCHEMA, key=SERIES_KEY, bucket_by="barcode"
)
LOW_ALERTS = TableSpec(
    "record_low_alerts",
    f"{_PRICE_SCHEMA}, previous_low decimal(12,2), previous_low_date date",
    PRICE_KEY,
)

SCAN_COVERAGE = TableSpec(
    "scan_coverage",
    """hour_start timestamp_ntz, category string, scans bigint, known bigint, priced bigint,
    price_date date""",
    key=("hour_start", "category"),
    day_column="price_date",
)

# Convert local timestamps with arithmetic on this epoch instead of casting, so the session time
# zone cannot shift or skip an hour.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _epoch_seconds_sql(local_time: str) -> str:
    return f"bigint({local_time} - {_EPOCH})"


def _hour_start_sql(epoch_seconds: str) -> str:
    return f"{_EPOCH} + INTERVAL 1 HOUR * ({epoch_seconds} div 3600)"


def track_runs(run_events: DataFrame, warehouse: Warehouse) -> None:
    """Update `run_status` with each run's file, row and error counts and its current file."""
    status_df = runs.progress(run_events.dropDuplicates(["event_id"]))
    upsert_streaming_aggregate(status_df, warehouse, RUN_STATUS)


def track_chains(run_events: DataFrame, warehouse: Warehouse) -> None:
    """Update `chain_status` with price list, row and error counts per run and chain."""
    table = warehouse.table(CHAIN_STATUS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        updates_df = stage(runs.extract_chain_updates(batch_df))
        existing_df = table.read_matching(updates_df, ["run_id"])
        table.upsert(
            runs.aggregate_chain_progress(updates_df.unionByName(existing_df)),
            batch=batch,
        )

    run_available_now(
        run_events.dropDuplicates(["event_id"]),
        warehouse,
        CHAIN_STATUS.name,
        process_batch,
    )


def get_latest_chain_status(warehouse: Warehouse) -> DataFrame:
    """Return each chain's status from the latest run that was scheduled to load it."""
    status_df = warehouse.table(CHAIN_STATUS).read().filter("was_pending")
    return last_per_key(status_df, ["chain"], ["run_id"]).drop("run_id", "was_pending")


def count_landings(files: DataFrame, warehouse: Warehouse) -> None:
    """Update `hourly_landings` with file counts and sizes per chain and hour.

    Files are counted in their `landed_at` hour no matter how late they arrive. No watermark is
    needed because the state is only one row per chain and hour.
    """
    hour_start = _hour_start_sql(_epoch_seconds_sql("landed_at"))
    hourly_df = files.groupBy(*named(hour_start=hour_start), "chain").agg(
        *named(
            files="count(*)",
            uploads="count_if(url IS NULL)",
            empty_files="count_if(length(content) = 0)",
            size_bytes="sum(length(content))",
        )
    )
    landings_df = hourly_df.withColumn("landing_date", to_date("hour_start"))
    upsert_streaming_aggregate(landings_df, warehouse, HOURLY_LANDINGS)


def alert_record_lows(prices: DataFrame, warehouse: Warehouse) -> None:
    """Append to `record_low_alerts` when a price is below the prior low for its barcode and store.

    Prices must arrive in date order. The state holds only the lowest-priced row of each series,
    which is unioned with each batch to seed a running minimum.
    """
    lows_table = warehouse.table(RECORD_LOWS)
    alerts_table = warehouse.table(LOW_ALERTS)
    previous_low_sql = """min(struct(current_price, price_date)) OVER (PARTITION BY barcode, store
        ORDER BY price_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        combined_df = batch_df.unionByName(
            lows_table.read_matching(batch_df, SERIES_KEY), allowMissingColumns=True
        )
        alerts_df = (
            combined_df.withColumn("low", expr(previous_low_sql))
            .filter("is_new AND current_price < low.current_price")
            .withColumn("previous_low", col("low.current_price"))
            .withColumn("previous_low_date", col("low.price_date"))
        )
        # Commit alerts first, so a replay still sees the lows from before this batch.
        alerts_table.append(alerts_df, batch)
        lowest_df = first_per_key(
            combined_df, SERIES_KEY, ["current_price", "price_date"]
        )
        lows_table.upsert(stage(lowest_df.filter("is_new")), batch=batch)

    valid_prices_df = prices.filter("current_price > 0")
    stream_df = valid_prices_df.selectExpr(
        *PRICE_KEY, "current_price", "true AS is_new"
    )
    run_available_now(stream_df, warehouse, RECORD_LOWS.name, process_batch)


def track_scan_coverage(
    lookups: DataFrame, products: DataFrame, prices: DataFrame, warehouse: Warehouse
) -> None:
    """Update `scan_coverage` with total, known and priced scan counts per hour and category."""
    table = warehouse.table(SCAN_COVERAGE)

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        scans_df = stage(batch_df)
        days = collect_distinct_dates(scans_df)
        hourly_df = (
            _aggregate_scan_counts(scans_df, products, prices, days)
            .unionByName(table.read(days))
            .groupBy("hour_start", "category", "price_date")
            .agg(*named(scans="sum(scans)", known="sum(known)", priced="sum(priced)"))
        )
        table.replace(hourly_df, days, batch)

    distinct_scans_df = get_scans_with_duplicates(lookups).dropDuplicates(["lookup_id"])
    run_available_now(distinct_scans_df, warehouse, SCAN_COVERAGE.name, process_batch)


def _aggregate_scan_counts(
    scans: DataFrame, products: DataFrame, prices: DataFrame, days: list[date]
) -> DataFrame:
    """Count scans per hour and barcode before joining, to reduce skew from popular barcodes."""
    hour_start = _hour_start_sql(_epoch_seconds_sql("asked_at"))
    priced_products_df = (
        prices.filter(build_date_filter(days))
        .filter("current_price IS NOT NULL")
        .selectExpr(*PRODUCT_DAY_KEY, "true AS is_priced")
        .distinct()
    )
    return (
        scans.groupBy(*named(hour_start=hour_start), *PRODUCT_DAY_KEY)
        .count()
        .join(priced_products_df, PRODUCT_DAY_KEY, "left")
        .join(
            products.selectExpr("barcode", "category", "true AS is_known"),
            "barcode",
            "left",
        )
        .selectExpr(
            "hour_start",
            "price_date",
            "coalesce(category, '') AS category",
            "count AS scans",
            "if(is_known, count, 0) AS known",
            "if(is_priced, count, 0) AS priced",
        )
    )
