"""Derive the history and status of load runs from their events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
)

from shelfledger.functions import typed_literal, named
from shelfledger.operators.days import build_date_filter

HISTORY_LENGTH = 20

RUN_AGGREGATES = {
    "files": "count_if(kind = 'file_ok')",
    "rows_read": "coalesce(sum(if(kind = 'file_ok', rows_read, 0)), 0)",
    "errors": "count_if(kind IN ('file_error', 'chain_error'))",
}


def build_run_ledger(events: DataFrame) -> DataFrame:
    """Return one row per started run with its status, plus totals and duration once finished."""
    first_start = (
        "min(struct(event_at, event_id, stores, notes)) FILTER (WHERE kind = 'started')"
    )
    last_end = "max(event_at) FILTER (WHERE kind = 'finished')"
    runs = (
        events.select(
            "event_id", "run_id", "kind", "event_at", "stores", "notes", "rows_read"
        )
        .distinct()
        .groupBy("run_id")
        .agg(*named(start=first_start, ended_at=last_end, **RUN_AGGREGATES))
        .filter("start IS NOT NULL")
    )
    return runs.select(
        "run_id",
        *named(
            run_at="start.event_at",
            stores="start.stores",
            notes="start.notes",
            status="if(ended_at IS NULL, 'started', if(errors = 0, 'done', 'partial'))",
            **{
                metric: f"if(ended_at IS NULL, NULL, {metric})"
                for metric in RUN_AGGREGATES
            },
            duration_s="bigint(ended_at - start.event_at)",
        ),
    )


def get_latest_runs(ledger: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest ledger entries with a `recency` rank, where 1 is the most recent."""
    latest_runs = ledger.orderBy(desc("run_at"), desc("run_id")).limit(limit)
    sorted_runs = (
        "sort_array(collect_list(struct(run_at, run_id, struct(*) AS entry)), false)"
    )
    return latest_runs.selectExpr(
        f"posexplode({sorted_runs}) AS (place, run)"
    ).selectExpr("place + 1 AS recency", "run.entry.*")


def progress(distinct_events: DataFrame) -> DataFrame:
    """Return the current status of each run. Supports both streaming and batch DataFrames."""
    latest_file_event = """max(struct(event_at, event_id, chain, file_name))
        FILTER (WHERE kind IN ('file_ok', 'file_error'))"""
    return distinct_events.groupBy("run_id").agg(
        *named(
            running="NOT bool_or(kind = 'finished')",
            processed=RUN_AGGREGATES["files"],
            rows_read=RUN_AGGREGATES["rows_read"],
            errors=RUN_AGGREGATES["errors"],
            current_chain=f"({latest_file_event}).chain",
            current_file=f"({latest_file_event}).file_name",
            last_event_at="max(event_at)",
        )
    )


def extract_chain_updates(distinct_events: DataFrame) -> DataFrame:
    """Map events to updates for `aggregate_chain_progress`. Run-level events get an empty chain."""
    return distinct_events.selectExpr(
        "*", "explode_outer(if(kind = 'started', stores, array(chain))) AS subject"
    ).selectExpr(
        "run_id",
        "coalesce(subject, '') AS chain",
        "kind = 'started' AND subject IS NOT NULL AS was_pending",
        "kind != 'finished' AS running",
        "if(kind = 'file_ok' AND rows_read > 0, 1L, 0L) AS lists_loaded",
        "if(kind = 'file_ok', coalesce(rows_read, 0), 0) AS rows_read",
        "bigint(kind IN ('file_error', 'chain_error')) AS errors",
    )


def aggregate_chain_progress(updates: DataFrame) -> DataFrame:
    """Aggregate updates into one status row per run and chain.

    Accepts rows from `extract_chain_updates` as well as this function's previous output.
    """
    sums = {name: f"sum({name})" for name in ("lists_loaded", "rows_read", "errors")}
    return (
        updates.groupBy("run_id", "chain")
        .agg(
            *named(
                was_pending="bool_or(was_pending)", running="bool_and(running)", **sums
            )
        )
        .withColumn("running", expr("bool_and(running) OVER (PARTITION BY run_id)"))
    )


def get_loaded_chains(
    prices: DataFrame, chains: list[str], price_date: date
) -> set[str]:
    """Return the subset of `chains` that have a chain-level price row on the given date."""
    loaded = prices.filter(build_date_filter([price_date]) & col("store").isin(chains))
    return {store for (store,) in loaded.select("store").distinct().collect()}


def compute_schedule_status(
    prices: DataFrame, scheduled_chains: list[str], today: date
) -> DataFrame:
    """Return the loaded stores and missing scheduled chains for each day through `today`."""
    loaded = (
        prices.filter(col("price_date") <= today)
        .select("price_date", "store")
        .distinct()
    )
    date_spine = loaded.agg(
        coalesce(F.min("price_date"), lit(today)).alias("first")
    ).select(explode(sequence("first", lit(today))).alias("price_date"))
    return (
        loaded.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("price_date")
        .agg(*named(done="sort_array(collect_list(store))"))
        .withColumn(
            "missing",
            array_except(typed_literal(scheduled_chains, "array<string>"), "done"),
        )
        .withColumn("all_complete", size("missing") == 0)
    )
