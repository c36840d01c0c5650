"""Queries for the shopping app: prices, cheapest stores, scans and baskets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import offers, scans
from shelfledger.plans import sql_parts as sql
from shelfledger.plans.merges import DAILY_PRICE_ROLLUP_SQL, daily_price_rollup
from shelfledger.settings import EXPORT_DAY
from shelfledger.sources.tables import Tables


def today_prices(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Return today's price for each product and store, with product details.

    Used by the barcode scanner. Does not fall back to earlier dates; see `latest_prices` for that.
    """
    tables = Tables(spark, data_dir)
    return offers.get_prices_for_date(
        tables["master_products"], tables["store_prices"], today
    )


TODAY_PRICES_SQL = f"""
SELECT barcode, name, brand, image_url, category, store, current_price, regular_price, sale_price,
    is_on_sale
FROM store_prices JOIN master_products USING (barcode) WHERE price_date = {sql.TODAY_LITERAL}"""


def cheapest_today(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Find today's cheapest store for each barcode.

    All non-null prices are considered, including zero. Ties go to the first store by name.
    """
    return offers.find_cheapest_stores(Tables(spark, data_dir)["store_prices"], today)


CHEAPEST_TODAY_SQL = f"""
SELECT barcode, first(store ORDER BY current_price, store) AS store,
    min(current_price) AS current_price
FROM store_prices WHERE price_date = {sql.TODAY_LITERAL} GROUP BY barcode HAVING count(current_price) > 0"""


def latest_prices(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Return the latest known price for each product and store, regardless of age.

    Covers stores that do not publish daily. `age_days` measures staleness. Null prices are skipped,
    so they do not mask an earlier price.
    """
    tables = Tables(spark, data_dir)
    return offers.latest_prices(
        tables["master_products"], tables["store_prices"], today
    )


LATEST_PRICES_SQL = f"""
SELECT barcode, store, name, price_date, ({sql.TODAY_LITERAL} - price_date)::INT AS age_days, current_price,
    regular_price, sale_price, is_on_sale
FROM store_prices LEFT JOIN master_products USING (barcode)
WHERE price_date <= {sql.TODAY_LITERAL} AND current_price IS NOT NULL
QUALIFY price_date = max(price_date) OVER (PARTITION BY barcode, store)"""


def cheapest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest chain for each product and day from the raw price rows.

    Chains are compared on their aggregated daily price. `tied_stores` counts the chains at the
    lowest price, and `next_price` is the next higher price.
    """
    return offers.find_cheapest_chains(daily_price_rollup(spark, data_dir))


CHEAPEST_BY_DAY_SQL = f"""WITH prices AS (
    SELECT *, min(current_price) OVER (PARTITION BY barcode, price_date) AS lowest
    FROM ({DAILY_PRICE_ROLLUP_SQL})
)
SELECT barcode, price_date, min(store) FILTER (prices.current_price = lowest) AS store,
    lowest AS current_price, count(*) AS store_count,
    count(*) FILTER (prices.current_price = lowest) AS tied_stores,
    min(prices.current_price) FILTER (prices.current_price > lowest) AS next_price
FROM prices GROUP BY barcode, price_date, lowest"""


def scan_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each barcode scan with its product and the lowest price on the scan date.

    Unmatched scans are retained: `name` is null for an unknown barcode, and `offers` is 0 if no
    store has a price for that date.
    """
    tables = Tables(spark, data_dir)
    return scans.enrich_scans(
        tables["app_lookups"], tables["master_products"], tables["store_prices"]
    )


SCAN_PRICE_LOOKUP_SQL = f"""{sql.WITH_SCANS}
SELECT lookup_id, barcode, name, count(store) AS offers, min(current_price) AS best_price,
    max(current_price) AS worst_price, first(store ORDER BY current_price, store) AS best_store
FROM scans LEFT JOIN master_products USING (barcode)
LEFT JOIN (FROM store_prices WHERE current_price IS NOT NULL) USING (barcode, price_date)
GROUP BY ALL"""


def basket_cheapest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best store for each shopping visit's basket.

    Stores are ranked by product coverage, then by lowest total. `split_total` is the cost of buying
    each product at its cheapest store. Prices are from the date of the visit's first scan.
    """
    tables = Tables(spark, data_dir)
    return scans.find_cheapest_baskets(tables["app_lookups"], tables["store_prices"])


BASKET_CHEAPEST_STORE_SQL = f"""{sql.WITH_SCANS}, items AS (
    SELECT DISTINCT visit_id, barcode, min(price_date) OVER (PARTITION BY visit_id) AS price_date
    FROM scans WHERE visit_id IS NOT NULL
), priced AS (
    SELECT * FROM items JOIN store_prices USING (barcode, price_date) WHERE current_price > 0
), best AS (
    SELECT visit_id, store, count(*) AS covered, sum(current_price) AS total
    FROM priced GROUP BY visit_id, store
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY covered DESC, total, store) = 1
), split AS (
    SELECT visit_id, sum(lowest) AS split_total
    FROM (SELECT visit_id, min(current_price) AS lowest FROM priced GROUP BY visit_id, barcode)
    GROUP BY visit_id
)
SELECT visit_id, price_date, basket_size, coalesce(covered, 0) AS covered, store,
    total::DECIMAL(18,2) AS total, split_total::DECIMAL(18,2) AS split_total
FROM (SELECT visit_id, price_date, count(*) AS basket_size FROM items GROUP BY ALL)
LEFT JOIN best USING (visit_id) LEFT JOIN split USING (visit_id)"""


def unit_price_ranking(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Return today's ten cheapest offers per kilogram, litre or piece in each category.

    Unit prices make different pack sizes comparable. Ties share a rank and are all included, so a
    category can have more than ten offers.
    """
    tables = Tables(spark, data_dir)
    return offers.rank_unit_prices(
        tables["master_products"], tables["store_prices"], today
    )


UNIT_PRICE_RANKING_SQL = f"""WITH offers AS (
    SELECT category, lower({sql.trim_whitespace("unit")}) AS unit, barcode, store, current_price,
        (quantity * 10000)::HUGEINT AS parts,
        (((current_price * 100)::HUGEINT * 2000000 + parts) // (2 * parts))::DECIMAL(18,0) * 0.0001
            AS unit_price
    FROM store_prices JOIN master_products USING (barcode)
    WHERE price_date = {sql.TODAY_LITERAL} AND current_price > 0 AND quantity > 0 AND category != ''
)
SELECT category, unit,
    (rank() OVER (PARTITION BY category, unit ORDER BY unit_price))::INT AS price_rank,
    barcode, store, current_price, unit_price
FROM offers WHERE unit IN ('kg', 'l', 'kom') QUALIFY price_rank <= 10"""
