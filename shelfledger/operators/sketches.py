"""Summary statistics over all published lines, using mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from shelfledger.functions import named
from shelfledger.operators.cleaning import (
    clean_standard_fields,
    observations,
    get_observations_with_duplicates,
)
from shelfledger.operators.picking import filter_without_pushdown

# A theta sketch with 2^14 entries is exact up to that many barcodes and has a standard error of
# 0.8% beyond that. Unlike an HLL sketch, its estimate does not depend on row order.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_assortment_sizes(price_rows: DataFrame) -> DataFrame:
    """Estimate distinct barcode counts per chain and day, per chain, per day, and overall.

    One sketch is built per chain and day, then merged for the coarser grains.
    """
    sketches = (
        get_observations_with_duplicates(price_rows, "chain", "price_date")
        .groupBy("chain", "price_date")
        .agg(theta_sketch_agg("barcode", SKETCH_SIZE_LOG2).alias("sketch"))
    )
    merged_sketch = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    estimate = theta_sketch_estimate(merged_sketch).alias("barcodes")
    grains_sql = """stack(3, 'chain_day', chain, string(price_date), 'chain', chain, '',
        'day', '', string(price_date)) AS (grain, chain, price_day)"""
    by_grain = sketches.selectExpr(grains_sql, "sketch").groupBy(
        "grain", "chain", "price_day"
    )
    overall = sketches.agg(*named(grain="'all'", chain="''", price_day="''"), estimate)
    return by_grain.agg(estimate).unionByName(overall)


def estimate_price_quantiles(price_rows: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of positive prices per chain and category."""
    quantiles_sql = (
        f"percentile_approx(current_price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        observations(price_rows, "chain", "category")
        .filter("current_price > 0")
        .groupBy("chain", *named(category="coalesce(lower(category), '')"))
        .agg(*named(observations="count(*)", at=quantiles_sql))
        .selectExpr("* EXCEPT (at)", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )


def find_frequent_barcodes(price_rows: DataFrame, k: int = 100) -> DataFrame:
    """Find heavy hitters: barcodes on at least 1/k of a chain's delivered rows, by exact count.

    Rows are pre-aggregated by raw barcode before any cleaning or shuffle. A chain has at most
    `k` heavy hitters, so only its top `k` barcodes are joined to the chain total.
    """
    variant_counts = clean_standard_fields(
        price_rows.groupBy("chain", "barcode").count()
    )
    counts = (
        filter_without_pushdown(variant_counts, "barcode IS NOT NULL")
        .groupBy("chain", "barcode")
        .agg(*named(estimated_rows="sum(count)"))
    )
    rank = expr("row_number() OVER (PARTITION BY chain ORDER BY estimated_rows DESC)")
    top_barcodes = (
        counts.withColumn("place", rank).filter(f"place <= {k}").drop("place")
    )
    totals = counts.groupBy("chain").agg(*named(chain_rows="sum(estimated_rows)"))
    return top_barcodes.join(totals, "chain").filter(
        f"estimated_rows * {k} >= chain_rows"
    )
