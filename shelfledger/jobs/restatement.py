"""Restate daily prices when a shop sends a corrected price list."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.prices import mean_cents_sql
from shelfledger.operators.cleaning import observations
from shelfledger.operators.days import collect_distinct_dates
from shelfledger.operators.rollup import (
    PRICE_KEY,
    merge_partial_totals,
    roll_up_daily_prices,
    prices_from_totals,
    totals,
)
from shelfledger.storage.scratch import Stage, materialize, staging
from shelfledger.storage.warehouse import Warehouse

PRICE_LIST_KEY = ["chain", "file_name", "price_date"]


def load_earliest_versions(price_rows: DataFrame, warehouse: Warehouse) -> None:
    """Upsert prices from the earliest version of each price list, ignoring corrections."""
    with staging(warehouse.spark) as stage:
        versioned_rows = price_rows.join(
            stage(_find_corrected_lists(price_rows)), PRICE_LIST_KEY, "left"
        )
        earliest_rows = versioned_rows.filter("earliest IS NULL OR file_id = earliest")
        prices = roll_up_daily_prices(
            observations(earliest_rows, "chain", "price_date")
        )
        warehouse.prices.upsert(prices, days=collect_distinct_dates(price_rows))


def restate_corrected_lists(price_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Restate prices for chains and dates with a corrected list, using only the latest versions.

    Prices that appear only in a superseded version are deleted. Returns the keys whose price or
    observation count differs from the earliest versions.
    """
    with staging(warehouse.spark) as stage:
        partial_totals = materialize(_aggregate_by_version(price_rows, stage))
    restated = prices_from_totals(merge_partial_totals(partial_totals.filter("in_new")))
    superseded = partial_totals.filter("NOT in_new")
    warehouse.prices.upsert(
        restated, days=collect_distinct_dates(partial_totals), withdrawn=superseded
    )
    return _diff_versions(partial_totals)


def _find_corrected_lists(price_rows: DataFrame) -> DataFrame:
    """Return price lists with multiple versions, with their `earliest` and `latest` file IDs."""
    file_versions = price_rows.select(
        *PRICE_LIST_KEY, "landed_at", "file_id"
    ).distinct()
    return (
        file_versions.groupBy(*PRICE_LIST_KEY)
        .agg(
            *named(
                earliest="min_by(file_id, struct(landed_at, file_id))",
                latest="max_by(file_id, struct(landed_at, file_id))",
                was_resent="min(file_id) < max(file_id)",
            )
        )
        .filter("was_resent")
        .drop("was_resent")
    )


def _aggregate_by_version(price_rows: DataFrame, stage: Stage) -> DataFrame:
    """Compute partial totals for affected chains and dates, split by `in_old` and `in_new`."""
    corrected_lists = stage(_find_corrected_lists(price_rows))
    affected_chain_dates = stage(
        corrected_lists.select("chain", "price_date").distinct()
    )
    flagged_rows = (
        price_rows.join(affected_chain_dates, ["chain", "price_date"], "left_semi")
        .join(corrected_lists, PRICE_LIST_KEY, "left")
        .selectExpr(
            "*",
            "earliest IS NULL OR file_id = earliest AS in_old",
            "latest IS NULL OR file_id = latest AS in_new",
        )
    )
    lines = observations(flagged_rows, "chain", "price_date", "in_old", "in_new")
    return totals(lines, also_by=["in_old", "in_new"])


def _diff_versions(partial_totals: DataFrame) -> DataFrame:
    """Return the keys whose price or observation count differs between the old and new versions."""
    sum_exprs = named(
        old_total="sum(if(in_old, total, 0))",
        new_total="sum(if(in_new, total, 0))",
        old_count="sum(if(in_old, observations, 0))",
        new_count="sum(if(in_new, observations, 0))",
    )
    price_exprs = named(
        old_price=mean_cents_sql("old_total", "old_count"),
        new_price=mean_cents_sql("new_total", "new_count"),
    )
    return (
        partial_totals.groupBy(*PRICE_KEY)
        .agg(*sum_exprs)
        .filter("old_count != new_count OR old_total != new_total")
        .select(*PRICE_KEY, *price_exprs, "old_count", "new_count")
        .filter("old_count != new_count OR old_price != new_price")
    )
