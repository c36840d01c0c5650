"""Aggregate daily prices from a stream of price list lines.

State grows with the number of lines, so these streams keep it in date-partitioned tables instead of
the state store. Each batch reads only the days it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfledger.functions import named
from shelfledger.operators.cleaning import (
    LINE_BIT,
    LINE_BLOCK,
    LINE_KEY,
    observations,
    get_observations_with_duplicates,
)
from shelfledger.operators.days import collect_distinct_dates
from shelfledger.operators.rollup import (
    PRICE_KEY,
    TOTALS_SCHEMA,
    merge_partial_totals,
    roll_up_daily_prices,
    prices_from_totals,
    totals,
)
from shelfledger.settings import GRACE_DAYS
from shelfledger.storage.scratch import Stage
from shelfledger.storage.table import MicroBatch, TableSpec
from shelfledger.storage.warehouse import PRICES, Warehouse
from shelfledger.streaming.runner import run_available_now

_LINEAGE_COLUMNS = (*LINE_KEY, "chain", "price_date")
_PUBLISHED_COLUMNS = ("barcode", "regular_price", "sale_price")

_OBSERVATION_SCHEMA = """file_id bigint, line_no int, chain string, price_date date, barcode string,
    regular_price decimal(18,4), sale_price decimal(18,4), current_price decimal(18,4),
    is_on_sale boolean"""

SEEN_LINES = TableSpec(
    "seen_lines",
    "file_id bigint, block int, bits bigint, price_date date",
    day_column="price_date",
)
PRICE_TOTALS = TableSpec(
    "price_totals", TOTALS_SCHEMA, PRICE_KEY, "price_date", bucket_by="store"
)

OPEN_DAYS = TableSpec("open_days", _OBSERVATION_SCHEMA, day_column="price_date")
CLOSED_DAYS = TableSpec(
    "closed_days", PRICES.schema, PRICE_KEY, "price_date", PRICES.defaults
)
LATE_OBSERVATIONS = TableSpec(
    "late_observations",
    f"{_OBSERVATION_SCHEMA}, landed_at timestamp_ntz",
    LINE_KEY,
    "price_date",
)


def upsert_prices(price_rows: DataFrame, warehouse: Warehouse) -> None:
    """Upsert prices from incoming lines, handling late arrivals and duplicates.

    Each batch appends unrounded partial totals for its new lines. Affected prices are recomputed
    from the stored totals, so they reflect all batches rather than just the latest.
    """
    seen_lines = warehouse.table(SEEN_LINES)
    price_totals = warehouse.table(PRICE_TOTALS)
    is_duplicate = f"line.file_id = seen.file_id AND {LINE_BLOCK} = block AND ({LINE_BIT} & bits) != 0"

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        days = collect_distinct_dates(batch_df)
        lines_df = observations(batch_df, *_LINEAGE_COLUMNS).alias("line")
        new_lines_df = stage(
            lines_df.join(
                seen_lines.read(days).alias("seen"), expr(is_duplicate), "left_anti"
            )
        )
        price_totals.append(totals(new_lines_df), batch)
        partial_totals_df = price_totals.read_matching(
            new_lines_df.withColumnRenamed("chain", "store"), PRICE_KEY
        )
        warehouse.prices.upsert(
            stage(prices_from_totals(merge_partial_totals(partial_totals_df))),
            batch=batch,
        )
        # Mark lines as seen last, so a replay does not drop this batch's lines as duplicates.
        lines_by_block = new_lines_df.groupBy(
            "file_id", "price_date", *named(block=LINE_BLOCK)
        )
        seen_lines.append(lines_by_block.agg(*named(bits=f"bit_or({LINE_BIT})")), batch)

    run_available_now(
        price_rows.select(*_LINEAGE_COLUMNS, *_PUBLISHED_COLUMNS),
        warehouse,
        "price_upsert",
        process_batch,
    )


def close_days(
    price_rows: DataFrame, warehouse: Warehouse, grace_days: int = GRACE_DAYS
) -> None:
    """Publish each day to `closed_days` once, when a row lands more than `grace_days` after it.

    Lines must arrive in `landed_at` order. The cutoff advances by landing date while rows are
    grouped by price date. A Spark watermark cannot separate the two, so a price list that lands
    early would close days prematurely. Late-arriving observations go to `late_observations`.
    """
    open_table, late_table, closed_table = map(
        warehouse.table, (OPEN_DAYS, LATE_OBSERVATIONS, CLOSED_DAYS)
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        max_landing_date, days = batch_df.selectExpr(
            "date(max(landed_at))", "collect_set(price_date)"
        ).first()
        if max_landing_date is None:
            return
        is_late = expr(f"datediff(landed_at, price_date) > {grace_days}")
        if published_days := closed_table.written_days():
            is_late |= col("price_date") <= published_days[-1]
        late_df = observations(batch_df.filter(is_late), *_LINEAGE_COLUMNS, "landed_at")
        late_table.append(
            late_df.join(late_table.read(days), list(LINE_KEY), "left_anti"), batch
        )

        first_open_day = max_landing_date - timedelta(days=grace_days)
        on_time_df = batch_df.filter(~is_late)
        is_open = col("price_date") >= first_open_day
        open_table.append(
            get_observations_with_duplicates(
                on_time_df.filter(is_open), *_LINEAGE_COLUMNS
            ),
            batch,
        )
        days_to_close = [
            day for day in (*days, *open_table.written_days()) if day < first_open_day
        ]
        if days_to_close:
            unbuffered_df = get_observations_with_duplicates(
                on_time_df.filter(~is_open), *_LINEAGE_COLUMNS
            )
            lines_df = (
                open_table.read(days_to_close).unionByName(unbuffered_df).distinct()
            )
            closed_table.append(roll_up_daily_prices(lines_df), batch)
            open_table.expire(first_open_day)

    stream_df = price_rows.select(*_LINEAGE_COLUMNS, *_PUBLISHED_COLUMNS, "landed_at")
    run_available_now(stream_df, warehouse, "daily_close", process_batch)
