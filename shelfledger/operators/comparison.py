"""Compare prices of shared products across stores, chains and shop locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get

from shelfledger.functions import typed_literal, named
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.ranks import build_histogram, median_sql
from shelfledger.operators.rollup import PRODUCT_DAY_KEY
from shelfledger.settings import IN_STORE_BARCODE


def compare_across_stores(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the price range, median price and potential saving per product and day."""
    offers = prices.filter("current_price > 0")
    summary = (
        build_histogram(
            offers, PRODUCT_DAY_KEY, "current_price", on_sale="count_if(is_on_sale)"
        )
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            *named(
                store_count="sum(times)",
                on_sale="sum(on_sale)",
                low_price="min(current_price)",
                high_price="max(current_price)",
                median_price=f"CAST({median_sql('current_price')} AS decimal(18,4))",
            )
        )
        .filter("store_count >= 2")
    )
    return summary.join(products, "barcode", "left").selectExpr(
        *PRODUCT_DAY_KEY,
        "name",
        "store_count",
        "on_sale",
        "low_price",
        "high_price",
        "CAST(high_price - low_price AS decimal(12,2)) AS spread",
        "median_price",
        "double(high_price - low_price) / double(high_price) AS saving_share",
    )


def compare_across_locations(observations: DataFrame) -> DataFrame:
    """Find the cheapest and most expensive `location` per product, chain and day.

    Uses the latest positive price for each `shop`. The in-store barcode is excluded because it
    does not identify a product.
    """
    group_key = ("barcode", "chain", "price_date")
    order_by = ("landed_at", "file_id", "member_no", "line_no")
    offers = observations.filter(
        f"current_price > 0 AND barcode != '{IN_STORE_BARCODE}'"
    )
    lines = offers.select(*group_key, "shop", "location", "current_price", *order_by)
    return (
        last_per_key(lines, [*group_key, "shop"], order_by)
        .groupBy(*group_key)
        .agg(
            *named(
                locations="count(*)",
                low_price="min(current_price)",
                high_price="max(current_price)",
                cheapest_location="min_by(location, struct(current_price, location))",
                dearest_location="min_by(location, struct(-current_price, location))",
            )
        )
    )


def compare_chain_pairs(prices: DataFrame, chains: list[str]) -> DataFrame:
    """Compute the daily product overlap and relative prices for every pair of chains.

    To avoid a self-join, prices are pivoted to one row per product and day, with a column per
    configured chain. Each offer is then compared with every column and aggregated by its chain.
    """
    chain_names = typed_literal(sorted(chains), "array<string>")
    price_columns = [
        f"price_{position}" for position in range(1, max(len(chains), 1) + 1)
    ]
    pivot_exprs = {
        column: f"min(if(place = {position}, double(current_price), NULL))"
        for position, column in enumerate(price_columns, 1)
    }
    offers = (
        prices.filter(col("store").isin(chains) & expr("current_price > 0"))
        .withColumn("place", array_position(chain_names, col("store")))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(*named(**pivot_exprs))
        .selectExpr("*", f"posexplode(array({', '.join(price_columns)})) AS (a, own)")
        .filter("own IS NOT NULL")
    )
    comparisons_sql = ", ".join(
        f"""struct(count({other}) AS shared, count_if(own < {other}) AS a_cheaper,
            count_if({other} < own) AS b_cheaper, sum(ln(own / {other})) AS log_ratios)"""
        for other in price_columns
    )
    # Comparing a chain with itself gives its total product count.
    count_sql = "max(if(a = b, shared, NULL)) OVER (PARTITION BY price_date, {})".format
    return (
        offers.groupBy("price_date", "a")
        .agg(*named(against=f"array({comparisons_sql})"))
        .selectExpr("price_date", "a", "posexplode(against) AS (b, totals)")
        .select("price_date", "a", "b", "totals.*")
        .withColumn(
            "overlap", expr(f"shared / ({count_sql('a')} + {count_sql('b')} - shared)")
        )
        .filter("a < b AND shared > 0")
        .select(
            "price_date",
            get(chain_names, "a").alias("chain_a"),
            get(chain_names, "b").alias("chain_b"),
            "shared",
            "overlap",
            "a_cheaper",
            "b_cheaper",
            *named(price_ratio="exp(log_ratios / shared)"),
        )
    )
