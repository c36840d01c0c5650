"""Price lookups and cheapest-offer queries. Ties are broken by store name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower

from shelfledger.functions import named
from shelfledger.functions.prices import AMOUNT
from shelfledger.functions.text import trim_whitespace
from shelfledger.operators.days import build_date_filter
from shelfledger.operators.picking import first_per_key
from shelfledger.operators.rollup import PRODUCT_DAY_KEY

OFFER_PRICE_COLUMNS = ("current_price", "regular_price", "sale_price", "is_on_sale")

# Units supported for unit price comparison.
BASE_UNITS = ("kg", "l", "kom")


def get_prices_for_date(
    products: DataFrame, prices: DataFrame, price_date: date
) -> DataFrame:
    """Return each product's price at each store on the given date, with product details."""
    return products.join(
        prices.filter(build_date_filter([price_date])), "barcode"
    ).select(
        "barcode",
        "name",
        "brand",
        "image_url",
        "category",
        "store",
        *OFFER_PRICE_COLUMNS,
    )


def find_cheapest_stores(prices: DataFrame, price_date: date) -> DataFrame:
    """Return the store with the lowest price for each barcode on the given date."""
    offers = prices.filter(build_date_filter([price_date])).filter(
        "current_price IS NOT NULL"
    )
    return first_per_key(
        offers.select("barcode", "store", "current_price"),
        ["barcode"],
        ["current_price", "store"],
    )


def latest_prices(
    products: DataFrame, prices: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the latest price per barcode and store as of the given date, regardless of age."""
    # A separate max_by per column allows a hash aggregate, which avoids sorting the history.
    latest_aggregates = {
        name: f"max_by({name}, price_date)" for name in OFFER_PRICE_COLUMNS
    }
    latest = (
        prices.filter(
            f"price_date <= DATE '{as_of_date}' AND current_price IS NOT NULL"
        )
        .groupBy("barcode", "store")
        .agg(*named(price_date="max(price_date)", **latest_aggregates))
    )
    age = f"datediff(DATE '{as_of_date}', price_date) AS age_days"
    return latest.join(products, "barcode", "left").selectExpr(
        "barcode", "store", "name", "price_date", age, *OFFER_PRICE_COLUMNS
    )


def find_cheapest_chains(chain_prices: DataFrame) -> DataFrame:
    """Return the cheapest chain, tie count and next-lowest price for each barcode and day.

    Prices are rolled up to one row per chain, so window partitions are bounded by the chain count.
    """
    window = "OVER (PARTITION BY barcode, price_date)"
    return (
        chain_prices.withColumn("lowest", expr(f"min(current_price) {window}"))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            *named(
                store="min(store) FILTER (WHERE current_price = lowest)",
                current_price="min(current_price)",
                store_count="count(*)",
                tied_stores="count_if(current_price = lowest)",
                next_price="min(current_price) FILTER (WHERE current_price > lowest)",
            )
        )
    )


def rank_unit_prices(
    products: DataFrame, prices: DataFrame, price_date: date, top_n: int = 10
) -> DataFrame:
    """Rank the day's cheapest offers per kg, litre or piece in each category; ties share a rank."""
    comparable_products = (
        products.select(
            "barcode",
            "category",
            "quantity",
            lower(trim_whitespace("unit")).alias("unit"),
        )
        .filter("quantity > 0 AND category != ''")
        .filter(col("unit").isin(*BASE_UNITS))
    )
    offers = prices.filter(build_date_filter([price_date])).filter("current_price > 0")
    # Spark applies the rank limit in each task before the shuffle, so large categories stay cheap.
    rank = expr("rank() OVER (PARTITION BY category, unit ORDER BY unit_price)")
    return (
        offers.join(comparable_products, "barcode")
        .withColumn("unit_price", expr(f"CAST(current_price / quantity AS {AMOUNT})"))
        .withColumn("price_rank", rank)
        .filter(f"price_rank <= {top_n}")
        .select(
            "category",
            "unit",
            "price_rank",
            "barcode",
            "store",
            "current_price",
            "unit_price",
        )
    )
