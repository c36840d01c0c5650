"""Price history and time series transformations.

A series is the price history of one barcode at one store. It has at most one row per day, so its
window partition is bounded by the number of days, regardless of barcode or store skew. Store-level
windows only run on rows that are pre-aggregated by day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from shelfledger.functions import named
from shelfledger.functions.prices import mean_cents_sql
from shelfledger.operators.cleaning import (
    observations,
    get_observations_with_duplicates,
)
from shelfledger.operators.picking import first_per_key
from shelfledger.operators.rollup import PRICE_KEY

SERIES_KEY = ("barcode", "store")
SERIES_WINDOW = "OVER (PARTITION BY barcode, store ORDER BY price_date)"

CLAIM_LOOKBACK_DAYS = 30

IS_VALID_PERIOD = "current_price IS NOT NULL AND valid_from <= valid_to"


def _select_price_series(
    prices: DataFrame, condition: str = "current_price > 0"
) -> DataFrame:
    return prices.filter(condition).selectExpr(
        *PRICE_KEY, "current_price", "coalesce(is_on_sale, false) AS is_on_sale"
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Return each positive price that differs from the previous one in its series."""
    with_previous = _select_price_series(prices).select(
        *PRICE_KEY,
        *named(
            previous_date=f"lag(price_date) {SERIES_WINDOW}",
            previous_price=f"lag(current_price) {SERIES_WINDOW}",
            current_price="current_price",
            sale_switched=f"is_on_sale != lag(is_on_sale) {SERIES_WINDOW}",
        ),
    )
    return with_previous.filter("current_price != previous_price").selectExpr(
        "* EXCEPT (sale_switched)",
        "CAST(current_price - previous_price AS decimal(12,2)) AS change_amount",
        "double(current_price - previous_price) / double(previous_price) AS change_share",
        "sale_switched",
    )


def _daily_prices_to_periods(prices: DataFrame) -> DataFrame:
    return _select_price_series(prices, "current_price IS NOT NULL").selectExpr(
        "* EXCEPT (price_date)", "price_date AS valid_from", "price_date AS valid_to"
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods in a series that have the same price and sale flag."""
    window = "OVER (PARTITION BY barcode, store ORDER BY valid_from)"
    is_continuation = f"""datediff(valid_from, lag(valid_to) {window}) = 1
        AND current_price = lag(current_price) {window} AND is_on_sale = lag(is_on_sale) {window}"""
    flags = named(
        starts=f"if({is_continuation}, 0, 1)",
        is_last=f"lead(valid_from) {window} IS NULL",
    )
    bounds = named(valid_from="min(valid_from)", valid_to="max(valid_to)")
    return (
        periods.select("*", *flags)
        .withColumn("period", expr(f"sum(starts) {window}"))
        .groupBy(*SERIES_KEY, "period", "current_price", "is_on_sale")
        .agg(*bounds, *named(is_latest="bool_or(is_last)"))
        .select(
            *SERIES_KEY,
            "valid_from",
            "valid_to",
            "current_price",
            "is_on_sale",
            "is_latest",
        )
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Losslessly compact consecutive days with the same price and sale flag into periods."""
    return _merge_adjacent_periods(_daily_prices_to_periods(prices))


def _resolve_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Split overlapping periods so that each day gets the price with the highest `precedence`.

    Uses gaps-and-islands instead of exploding periods into days: overlapping periods form an
    island, which is split at their boundaries. Island size is bounded by the number of days and
    compactions.
    """
    window_spec = "PARTITION BY barcode, store ORDER BY valid_from, precedence"
    max_previous_end = f"max(valid_to) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    period_struct = """struct(precedence, current_price, is_on_sale,
        unix_date(valid_from) AS first, unix_date(valid_to) + 1 AS beyond)"""
    intervals = """transform(slice(cuts, 2, size(cuts) - 1), (beyond, at) -> struct(
        cuts[at] AS first, beyond AS beyond,
        array_max(filter(members, one -> one.first < beyond AND beyond <= one.beyond)) AS best))"""
    return (
        periods.selectExpr(
            "*", f"if(valid_from <= {max_previous_end}, 0, 1) AS starts_island"
        )
        .selectExpr("*", f"sum(starts_island) OVER ({window_spec}) AS island")
        .groupBy(*SERIES_KEY, "island")
        .agg(*named(members=f"collect_list({period_struct})"))
        .withColumn(
            "cuts", expr("sort_array(array_union(members.first, members.beyond))")
        )
        .selectExpr(*SERIES_KEY, f"inline({intervals})")
        .selectExpr(
            *SERIES_KEY,
            "date_from_unix_date(first) AS valid_from",
            "date_from_unix_date(beyond - 1) AS valid_to",
            "best.current_price",
            "coalesce(best.is_on_sale, false) AS is_on_sale",
        )
    )


def build_price_intervals(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Combine compacted periods and daily prices into non-overlapping price intervals.

    Where valid periods overlap, the highest `compacted_at`, then `period_id`, takes precedence. A
    daily price overrides them for that day only; missing rows and null prices override nothing.
    """
    compacted = periods.filter(IS_VALID_PERIOD).selectExpr(
        *SERIES_KEY,
        "valid_from",
        "valid_to",
        "current_price",
        "is_on_sale",
        "struct(false AS is_daily, compacted_at, period_id) AS precedence",
    )
    non_null_prices = prices.filter("current_price IS NOT NULL")
    daily_prices = non_null_prices.select(
        *PRICE_KEY, "id", "current_price", "is_on_sale"
    )
    daily_periods = first_per_key(daily_prices, PRICE_KEY, ["id"]).selectExpr(
        *SERIES_KEY,
        "price_date AS valid_from",
        "price_date AS valid_to",
        "current_price",
        "is_on_sale",
        "struct(true AS is_daily, NULL AS compacted_at, NULL AS period_id) AS precedence",
    )
    return _resolve_overlapping_periods(compacted.union(daily_periods))


def extend_price_periods(periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Apply daily prices to compacted periods and merge the intervals as in `price_periods`."""
    return _merge_adjacent_periods(build_price_intervals(periods, prices))


def aggregate_monthly_prices(intervals: DataFrame) -> DataFrame:
    """Aggregate positive prices by series and calendar month, weighting each day equally."""
    months = (
        "sequence(trunc(valid_from, 'MM'), trunc(valid_to, 'MM'), INTERVAL 1 MONTH)"
    )
    overlap_days = "datediff(least(valid_to, last_day(month_start)), greatest(valid_from, month_start)) + 1"
    window = "OVER (PARTITION BY barcode, store ORDER BY month_start)"
    is_consecutive = f"add_months(lag(month_start) {window}, 1) = month_start"
    return (
        intervals.filter("current_price > 0")
        .withColumn("month_start", explode(expr(months)))
        .withColumn("days", expr(overlap_days))
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            *named(
                priced_days="sum(days)",
                sale_days="sum(if(is_on_sale, days, 0))",
                low_price="min(current_price)",
                high_price="max(current_price)",
                mean_price=mean_cents_sql("sum(current_price * days)", "sum(days)"),
                closing_price="max_by(current_price, valid_from)",
            )
        )
        .withColumn(
            "mean_before", expr(f"if({is_consecutive}, lag(mean_price) {window}, NULL)")
        )
        .withColumn("price_ratio", expr("double(mean_price) / double(mean_before)"))
        .drop("mean_before")
    )


def sale_episodes(prices: DataFrame) -> DataFrame:
    """Summarize each run of sale prices in a series, with the prices just before and after it."""
    with_adjacent_prices = _select_price_series(prices).select(
        "*",
        *named(
            episode=f"count_if(NOT is_on_sale) {SERIES_WINDOW}",
            before=f"lag(current_price) {SERIES_WINDOW}",
            after=f"lead(current_price) {SERIES_WINDOW}",
        ),
    )
    return (
        with_adjacent_prices.filter("is_on_sale")
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            *named(
                first_day="min(price_date)",
                last_day="max(price_date)",
                days_seen="count(*)",
                lowest_price="min(current_price)",
                price_before="min_by(before, price_date)",
                price_after="max_by(after, price_date)",
            )
        )
        .withColumn("paid_share", expr("double(lowest_price) / double(price_before)"))
        .drop("episode")
    )


def check_lowest_price_claims(price_rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Validate the 30-day lowest price that chains claim during a sale against price history."""
    claims = (
        get_observations_with_duplicates(
            price_rows.filter(
                "sale_price IS NOT NULL AND lowest_30d_price IS NOT NULL"
            ),
            "chain AS store",
            "price_date",
            "lowest_30d_price",
        )
        .filter("is_on_sale AND lowest_30d_price > 0")
        .groupBy(*PRICE_KEY)
        .agg(*named(claimed_price="min(lowest_30d_price)"))
    )
    min_date, max_date = price_rows.selectExpr(
        "min(price_date)", "max(price_date)"
    ).first()
    lookback_start = min_date and min_date - timedelta(days=CLAIM_LOOKBACK_DAYS)
    recent_prices = prices.filter(col("price_date").between(lookback_start, max_date))
    join_condition = f"""claim.barcode = past.barcode AND claim.store = past.store
        AND datediff(claim.price_date, past.price_date) BETWEEN 1 AND {CLAIM_LOOKBACK_DAYS}"""
    verdict = """CASE WHEN history_days = 0 THEN 'no_history'
        WHEN claimed_price > observed_price THEN 'overstated' ELSE 'consistent' END"""
    return (
        claims.alias("claim")
        .join(
            _select_price_series(recent_prices).alias("past"),
            expr(join_condition),
            "left",
        )
        .groupBy("claim.barcode", "claim.store", "claim.price_date", "claimed_price")
        .agg(
            *named(
                observed_price="min(current_price)", history_days="count(current_price)"
            )
        )
        .withColumn("verdict", expr(verdict))
    )


def compute_anchor_price_drift(price_rows: DataFrame) -> DataFrame:
    """Compare regular prices with published anchor prices by chain, category and day."""
    rows_with_anchor = price_rows.filter("anchor_price IS NOT NULL")
    return (
        observations(
            rows_with_anchor, "chain", "price_date", "category", "anchor_price"
        )
        .filter("regular_price > 0 AND anchor_price > 0")
        .groupBy(
            "chain", *named(category="coalesce(lower(category), '')"), "price_date"
        )
        .agg(
            *named(
                observations="count(*)",
                above="count_if(regular_price > anchor_price)",
                same="count_if(regular_price = anchor_price)",
                below="count_if(regular_price < anchor_price)",
                price_ratio="exp(avg(ln(double(regular_price) / double(anchor_price))))",
            )
        )
    )


def _previous_date_sql(partition_by: str) -> str:
    """Return SQL for the latest earlier date present in the window partition."""
    preceding_frame = (
        "ORDER BY price_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"max(price_date) OVER (PARTITION BY {partition_by} {preceding_frame})"


def chained_price_index(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute a chained price index per store and category.

    Each day-to-day link uses only the products priced on both days.
    """
    log_changes = _select_price_series(prices).select(
        *PRICE_KEY,
        *named(
            last_seen=f"lag(price_date) {SERIES_WINDOW}",
            log_step=f"ln(double(current_price) / double(lag(current_price) {SERIES_WINDOW}))",
        ),
    )
    daily_log_changes = (
        log_changes.join(products, "barcode", "left")
        .groupBy(
            "store",
            *named(category="coalesce(category, '')"),
            "price_date",
            "last_seen",
        )
        .agg(*named(barcodes="count(*)", log_steps="sum(log_step)"))
        .withColumn(
            "linked", expr(f"last_seen = {_previous_date_sql('store, category')}")
        )
    )
    links = daily_log_changes.groupBy("store", "category", "price_date").agg(
        *named(
            matched="sum(if(linked, barcodes, 0))",
            log_link="sum(if(linked, log_steps / barcodes, 0))",
        )
    )
    index = "100 * exp(sum(log_link) OVER (PARTITION BY store, category ORDER BY price_date))"
    return links.withColumn("price_index", expr(index)).drop("log_link")


def compute_assortment_changes(prices: DataFrame) -> DataFrame:
    """Count listed, added, relisted and dropped barcodes per store and loaded day."""
    counts_by_last_seen = (
        prices.select(*PRICE_KEY)
        .withColumn("last_seen", expr(f"lag(price_date) {SERIES_WINDOW}"))
        .filter("last_seen IS DISTINCT FROM price_date")
        .groupBy("store", "price_date", "last_seen")
        .agg(*named(barcodes="count(*)"))
        .withColumn("day_before", expr(_previous_date_sql("store")))
    )
    daily_counts = counts_by_last_seen.groupBy("store", "price_date").agg(
        *named(
            listed="sum(barcodes)",
            added="sum(if(last_seen IS NULL, barcodes, 0))",
            returned="sum(if(last_seen < day_before, barcodes, 0))",
        )
    )
    previous_listed = "lag(listed, 1, 0) OVER (PARTITION BY store ORDER BY price_date)"
    return daily_counts.withColumn(
        "dropped", expr(f"{previous_listed} + added + returned - listed")
    )
