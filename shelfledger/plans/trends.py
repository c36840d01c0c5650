"""Queries that compare prices across stores and track them over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.cleanup import apply_retention, compact_history
from shelfledger.jobs.learning import forecast_sales
from shelfledger.jobs.table_setup import import_prices
from shelfledger.models import price_levels, price_zones
from shelfledger.operators import comparison, history
from shelfledger.plans import sql_parts as sql
from shelfledger.settings import EXPORT_DAY
from shelfledger.sources.tables import Tables, get_chain_names
from shelfledger.storage.warehouse import Warehouse

_SERIES_SQL = "WINDOW series AS (PARTITION BY barcode, store ORDER BY price_date)"


def cross_store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily price range, median and potential saving across stores.

    Requires positive prices from at least two stores. `saving_share` is the price spread as a
    fraction of the highest price.
    """
    tables = Tables(spark, data_dir)
    return comparison.compare_across_stores(
        tables["master_products"], tables["store_prices"]
    )


CROSS_STORE_COMPARISON_SQL = """
SELECT barcode, price_date, name, count(*) AS store_count, count(*) FILTER (is_on_sale) AS on_sale,
    min(current_price) AS low_price, max(current_price) AS high_price,
    (high_price - low_price)::DECIMAL(12,2) AS spread,
    median(current_price::DECIMAL(18,4)) AS median_price,
    spread::DOUBLE / high_price AS saving_share
FROM store_prices LEFT JOIN master_products USING (barcode)
WHERE current_price > 0 GROUP BY barcode, price_date, name HAVING count(*) >= 2"""


def chain_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of chains per day by assortment overlap and prices of shared products.

    Only chain-wide prices are included. `price_ratio` is the geometric mean of the first chain's
    price divided by the second's, so a value below 1 means the first is cheaper.
    """
    tables = Tables(spark, data_dir)
    return comparison.compare_chain_pairs(
        tables["store_prices"], get_chain_names(tables.chains)
    )


CHAIN_PAIR_COMPARISON_SQL = """WITH offers AS (
    SELECT barcode, store, price_date, current_price AS price,
        count(*) OVER (PARTITION BY store, price_date) AS listed
    FROM store_prices WHERE current_price > 0 AND store IN (SELECT chain FROM chains)
)
SELECT price_date, a.store AS chain_a, b.store AS chain_b, count(*) AS shared,
    count(*) / (a.listed + b.listed - count(*)) AS overlap,
    count(*) FILTER (a.price < b.price) AS a_cheaper,
    count(*) FILTER (b.price < a.price) AS b_cheaper,
    exp(avg(ln(a.price::DOUBLE / b.price))) AS price_ratio
FROM offers a JOIN offers b USING (barcode, price_date) WHERE a.store < b.store
GROUP BY price_date, a.store, b.store, a.listed, b.listed"""


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's daily price level, controlling for product mix.

    A simple mean would overstate the level of stores that sell expensive products. A `price_level`
    of 1.05 means 5% above what the same products cost elsewhere.
    """
    return price_levels.store_price_levels(Tables(spark, data_dir)["store_prices"])


def _fit_iteration_sql(number: int) -> str:
    return f"""fit{number} AS (
    SELECT barcode, store, price_date, y,
        avg(y - own) OVER (PARTITION BY store, price_date) AS effect
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY barcode, price_date) AS own
        FROM fit{number - 1}))"""


STORE_PRICE_LEVELS_SQL = f"""WITH fit0 AS (
    SELECT barcode, store, price_date, ln(current_price) AS y, 0 AS effect
    FROM store_prices WHERE current_price > 0
    QUALIFY count(*) OVER (PARTITION BY barcode, price_date) >= 2
), {", ".join(map(_fit_iteration_sql, range(1, 11)))}
SELECT price_date, store, count(*) AS products, exp(min(effect)) AS price_level
FROM fit10 GROUP BY ALL"""


def shop_price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's premium over its chain's median prices and assign it a price zone.

    Chains do not publish their zones, so each chain's shops are clustered by premium into at most
    three zones, numbered from the cheapest.
    """
    return price_zones.assign_price_zones(
        price_zones.compute_shop_premiums(Tables(spark, data_dir)["price_rows"])
    )


SHOP_PREMIUMS_SQL = f"""{sql.WITH_LINES}, ratios AS (
    SELECT chain, shop_id, if(count(DISTINCT shop_id) OVER article >= 3,
        regular_price::DOUBLE / median(regular_price::DOUBLE) OVER article, NULL) AS ratio
    FROM observations WHERE shop_id IS NOT NULL AND regular_price > 0 AND barcode != '2000000000008'
    WINDOW article AS (PARTITION BY chain, barcode, price_date)
)
SELECT chain, shop_id, coalesce(median(ratio), 1) AS premium FROM ratios GROUP BY ALL"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change and its size, per product and store.

    Each price is compared with the previous positive price, regardless of date gaps.
    `sale_switched` distinguishes promotions from permanent changes.
    """
    return history.price_changes(Tables(spark, data_dir)["store_prices"])


PRICE_CHANGES_SQL = f"""
SELECT barcode, store, price_date, lag(price_date) OVER series AS previous_date,
    lag(current_price) OVER series AS previous_price, current_price,
    (current_price - previous_price)::DECIMAL(12,2) AS change_amount,
    change_amount::DOUBLE / previous_price AS change_share,
    (is_on_sale IS TRUE) != (lag(is_on_sale) OVER series IS TRUE) AS sale_switched
FROM store_prices WHERE current_price > 0 {_SERIES_SQL} QUALIFY current_price != previous_price"""


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into constant-price periods that persist after daily rows expire.

    A period ends when the price or the sale flag changes, or a day has no price. Both bounds are
    inclusive.
    """
    return compact_history(Warehouse.scratch(spark, Tables(spark, data_dir)))


def _periods_sql(source_sql: str) -> str:
    return f"""
SELECT barcode, store, min(price_date) AS valid_from, max(price_date) AS valid_to, current_price,
    on_sale AS is_on_sale, valid_to = max(valid_to) OVER (PARTITION BY barcode, store) AS is_latest
FROM (
    SELECT barcode, store, price_date, current_price, is_on_sale IS TRUE AS on_sale,
        price_date - (row_number() OVER (
            PARTITION BY barcode, store, current_price, on_sale ORDER BY price_date))::INT AS island
    FROM {source_sql})
GROUP BY barcode, store, current_price, on_sale, island"""


PRICE_PERIODS_SQL = _periods_sql("store_prices WHERE current_price IS NOT NULL")


def price_period_extension(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Extend the stored periods with the daily prices before deleting expired days.

    Where stored periods overlap, the later compaction takes precedence, and a daily price overrides
    both for its date. The operation is idempotent and preserves every day that has a price.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_prices(tables["store_prices"], warehouse)
    periods = compact_history(warehouse, tables["stored_periods"])
    apply_retention(warehouse, today)
    return periods


_WITH_PRICED_DAYS_SQL = """WITH priced_days AS (
    SELECT * FROM (
        SELECT *, valid_from + unnest(range(valid_to - valid_from + 1))::INT AS price_date
        FROM stored_periods UNION ALL BY NAME SELECT * FROM store_prices)
    WHERE current_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode, store, price_date
        ORDER BY id NULLS LAST, compacted_at DESC, period_id DESC) = 1)"""

PRICE_PERIOD_EXTENSION_SQL = f"{_WITH_PRICED_DAYS_SQL} {_periods_sql('priced_days')}"


def monthly_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored periods and daily prices by product, store and month.

    Only positive prices are included. `price_ratio` is the month's mean divided by the previous
    calendar month's, and is null after a gap.
    """
    tables = Tables(spark, data_dir)
    intervals = history.build_price_intervals(
        tables["stored_periods"], tables["store_prices"]
    )
    return history.aggregate_monthly_prices(intervals)


MONTHLY_PRICE_HISTORY_SQL = f"""{_WITH_PRICED_DAYS_SQL}, months AS (
    SELECT barcode, store, date_trunc('month', price_date)::DATE AS month_start,
        count(*) AS priced_days, count(*) FILTER (is_on_sale) AS sale_days,
        min(current_price) AS low_price, max(current_price) AS high_price,
        (((200 * sum(current_price))::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12,2)
            AS mean_price,
        arg_max(current_price, price_date) AS closing_price
    FROM priced_days WHERE current_price > 0 GROUP BY 1, 2, 3)
SELECT now.*, now.mean_price::DOUBLE / past.mean_price::DOUBLE AS price_ratio
FROM months now LEFT JOIN months past ON now.barcode = past.barcode AND now.store = past.store
    AND now.month_start = past.month_start + INTERVAL 1 MONTH"""


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion per product and store, with its actual discount from the prior price.

    A promotion ends on a day at the regular price; missing days do not end it. A `paid_share` of 1
    or more means there was no actual discount.
    """
    return history.sale_episodes(Tables(spark, data_dir)["store_prices"])


SALE_EPISODES_SQL = f"""WITH days AS (
    SELECT *, lag(current_price) OVER series AS earlier, lead(current_price) OVER series AS later,
        is_on_sale AND lag(is_on_sale) OVER series IS NOT TRUE AS begins
    FROM store_prices WHERE current_price > 0 {_SERIES_SQL}
), sales AS (
    SELECT *, max(if(begins, price_date, NULL)) OVER series AS first_day
    FROM days WHERE is_on_sale {_SERIES_SQL}
)
SELECT barcode, store, first_day, max(price_date) AS last_day, count(*) AS days_seen,
    min(current_price) AS lowest_price, first(earlier ORDER BY price_date) AS price_before,
    last(later ORDER BY price_date) AS price_after,
    lowest_price::DOUBLE / price_before AS paid_share
FROM sales GROUP BY barcode, store, first_day"""


def sale_forecast(
    spark: SparkSession,
    data_dir: str,
    last_training_day: date = EXPORT_DAY - timedelta(days=7),
) -> DataFrame:
    """Forecast the day-ahead sale probability for each price row after the training period.

    Helps shoppers decide whether to wait. Each forecast uses only earlier days, and its error is
    written alongside that of a constant baseline.
    """
    prices = Tables(spark, data_dir)["store_prices"]
    return forecast_sales(prices, Warehouse.scratch(spark), last_training_day)


def lowest_30d_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the 30-day lowest prices that chains claim during sales against the price history.

    A claim is overstated if the chain itself sold the product for less in that window, which makes
    the discount look larger than it is.
    """
    tables = Tables(spark, data_dir)
    return history.check_lowest_price_claims(
        tables["price_rows"], tables["store_prices"]
    )


LOWEST_30D_CHECK_SQL = f"""{sql.WITH_LINES}, claims AS (
    SELECT barcode, chain AS store, price_date, min(lowest_30d_price) AS claimed_price
    FROM observations WHERE is_on_sale AND lowest_30d_price > 0 GROUP BY ALL
)
SELECT c.*, min(current_price) AS observed_price, count(id) AS history_days,
    CASE WHEN history_days = 0 THEN 'no_history'
        WHEN claimed_price > observed_price THEN 'overstated' ELSE 'consistent' END AS verdict
FROM claims c LEFT JOIN store_prices h ON h.barcode = c.barcode AND h.store = c.store
    AND current_price > 0 AND h.price_date BETWEEN c.price_date - 30 AND c.price_date - 1
GROUP BY c.barcode, c.store, c.price_date, claimed_price"""


def anchor_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of regular prices from anchor prices, by chain, category and day.

    An anchor price is the price on a fixed reference date, which chains must publish. `price_ratio`
    is the geometric mean of regular price divided by anchor price.
    """
    return history.compute_anchor_price_drift(Tables(spark, data_dir)["price_rows"])


ANCHOR_PRICE_DRIFT_SQL = f"""{sql.WITH_LINES}
SELECT chain, coalesce(lower(category), '') AS category, price_date, count(*) AS observations,
    count(*) FILTER (regular_price > anchor_price) AS above,
    count(*) FILTER (regular_price = anchor_price) AS same,
    count(*) FILTER (regular_price < anchor_price) AS below,
    exp(avg(ln(regular_price::DOUBLE / anchor_price))) AS price_ratio
FROM observations WHERE regular_price > 0 AND anchor_price > 0 GROUP BY 1, 2, 3"""


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index for each store and category.

    The index starts at 100 and each link uses only products priced on both days, so assortment
    changes are not mistaken for inflation.
    """
    tables = Tables(spark, data_dir)
    return history.chained_price_index(
        tables["master_products"], tables["store_prices"]
    )


CHAINED_PRICE_INDEX_SQL = """WITH offers AS (
    SELECT barcode, store, coalesce(category, '') AS category, price_date, current_price
    FROM store_prices LEFT JOIN master_products USING (barcode) WHERE current_price > 0
), days AS (
    SELECT *, lag(price_date) OVER (PARTITION BY store, category ORDER BY price_date) AS day_before
    FROM (SELECT DISTINCT store, category, price_date FROM offers)
), links AS (
    SELECT d.store, d.category, d.price_date, count(b.barcode) AS matched,
        coalesce(exp(avg(ln(o.current_price::DOUBLE / b.current_price))), 1) AS link
    FROM days d JOIN offers o USING (store, category, price_date)
    LEFT JOIN offers b ON b.barcode = o.barcode AND b.store = d.store AND b.price_date = day_before
    GROUP BY ALL
)
SELECT store, category, price_date, matched,
    100 * product(link) OVER (PARTITION BY store, category ORDER BY price_date) AS price_index
FROM links"""


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, added, relisted and dropped products per store and day.

    Each day is compared with the store's previous loaded day. A large drop usually indicates a
    partial load.
    """
    return history.compute_assortment_changes(Tables(spark, data_dir)["store_prices"])


ASSORTMENT_CHANGES_SQL = """WITH days AS (
    SELECT store, price_date, list(DISTINCT barcode) AS now,
        coalesce(lag(now) OVER (PARTITION BY store ORDER BY price_date), []) AS before,
        coalesce(flatten(list(now) OVER (PARTITION BY store ORDER BY price_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM store_prices GROUP BY store, price_date
)
SELECT store, price_date, len(now) AS listed, listed - len(list_intersect(now, ever)) AS added,
    listed - added - len(list_intersect(now, before)) AS returned,
    len(before) - len(list_intersect(now, before)) AS dropped
FROM days"""
