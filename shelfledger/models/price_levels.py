"""Estimate each store's price level, controlling for its product mix.

For each day, log price is modelled as a product effect plus a store effect. Each iteration fits the
product effects given the store effects, then the store effects given the product effects.

Prices are repartitioned once by product and cached. Each iteration writes its store effects to the
shared checkpoint directory, which truncates the plan and gives Spark size statistics. As long as
the effects are small enough to broadcast, an iteration does not shuffle the prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from shelfledger.functions import named
from shelfledger.operators.rollup import PRICE_KEY, PRODUCT_DAY_KEY
from shelfledger.operators.skew import find_hot_keys, with_salt
from shelfledger.storage.scratch import materialize, staging

NUM_ITERATIONS = 10
STORE_DAY_KEY = ["store", "price_date"]

# Adaptive query execution does not resize cached partitions, so they are sized explicitly.
ROWS_PER_PARTITION = 4_000_000

_PRODUCT_WINDOW = "OVER (PARTITION BY barcode, price_date, salt)"


def _update_store_effects(df: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Run one iteration over salted rows that hold their store's current `effect`."""
    product_effect_sql = f"avg(log_price - effect) {_PRODUCT_WINDOW}"
    if has_hot_keys:
        # Hot products are salted across tasks, so their effects need a separate aggregation.
        # `find_hot_keys` bounds their number, so the result is safe to broadcast.
        hot_groups = df.filter("salts IS NOT NULL").groupBy(*PRODUCT_DAY_KEY)
        hot_effects = hot_groups.agg(*named(hot_effect="avg(log_price - effect)"))
        df = df.join(broadcast(hot_effects), PRODUCT_DAY_KEY, "left")
        product_effect_sql = f"coalesce(hot_effect, {product_effect_sql})"
    return (
        df.selectExpr(*STORE_DAY_KEY, f"log_price - {product_effect_sql} AS residual")
        .groupBy(*STORE_DAY_KEY)
        .agg(*named(products="count(*)", effect="avg(residual)"))
    )


def store_price_levels(
    prices: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each store's daily `price_level` (above 1 is expensive) and compared product count."""
    offers = prices.filter("current_price > 0").selectExpr(
        *PRICE_KEY, "ln(current_price) AS log_price"
    )
    spark = prices.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, prices.count() // ROWS_PER_PARTITION
    )
    with staging(spark) as stage:
        hot_keys = stage(find_hot_keys(offers, PRODUCT_DAY_KEY))
        has_hot_keys = not hot_keys.isEmpty()
        salted_offers = (
            with_salt(offers, hot_keys, PRODUCT_DAY_KEY, ["store"])
            .repartition(num_partitions, *PRODUCT_DAY_KEY, "salt")
            .withColumn("sellers", expr(f"count(*) {_PRODUCT_WINDOW}"))
            .filter("sellers >= 2 OR salts IS NOT NULL")
            .drop("sellers")
            .persist()
        )
        try:
            effects = _update_store_effects(
                salted_offers.withColumn("effect", lit(0.0)), has_hot_keys
            )
            for _ in range(num_iterations - 1):
                effects = _update_store_effects(
                    salted_offers.join(stage(effects), STORE_DAY_KEY), has_hot_keys
                )
            output_columns = (
                "price_date",
                "store",
                "products",
                "exp(effect) AS price_level",
            )
            return materialize(effects.selectExpr(*output_columns))
        finally:
            salted_offers.unpersist()
