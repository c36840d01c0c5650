"""Cluster each chain's shops into price zones by their premium over the chain's median prices."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.operators.cleaning import observations
from shelfledger.operators.ranks import build_histogram, median_sql
from shelfledger.settings import IN_STORE_BARCODE
from shelfledger.storage.scratch import materialize, staging

SHOP_KEY = ["chain", "shop_id"]
CHAIN_PRODUCT_DAY_KEY = ["chain", "barcode", "price_date"]

# Minimum number of shops needed to compute a chain's median price for a product.
MIN_SHOPS = 3

# Premiums are binned to 0.001%, and shops in one bin always share a zone. A task's input per chain
# is therefore bounded by the range of its premiums, regardless of the number of shops.
PREMIUM_BIN = "floor(ln(premium) * 100000)"


def _compute_chain_median_prices(lines: DataFrame) -> DataFrame:
    """Return the median regular price per chain, product and day with at least MIN_SHOPS shops."""
    eligible_keys = (
        lines.groupBy(*CHAIN_PRODUCT_DAY_KEY)
        .agg(*named(shops="count(DISTINCT shop_id)"))
        .where(f"shops >= {MIN_SHOPS}")
    )
    return (
        build_histogram(lines, CHAIN_PRODUCT_DAY_KEY, "regular_price")
        .groupBy(*CHAIN_PRODUCT_DAY_KEY)
        .agg(*named(usual_price=f"double({median_sql('regular_price')})"))
        .join(eligible_keys, CHAIN_PRODUCT_DAY_KEY, "left_semi")
    )


def compute_shop_premiums(price_rows: DataFrame) -> DataFrame:
    """Return each shop's median ratio of regular price to chain median price, defaulting to 1."""
    valid_prices = observations(
        price_rows.where("shop_id IS NOT NULL"), *SHOP_KEY, "price_date"
    ).where(f"regular_price > 0 AND barcode != '{IN_STORE_BARCODE}'")
    with staging(price_rows.sparkSession) as stage:
        lines = stage(
            valid_prices.select(*CHAIN_PRODUCT_DAY_KEY, "shop_id", "regular_price")
        )
        # Stage both sides so that adaptive query execution can split skewed join partitions.
        ratios = lines.join(
            stage(_compute_chain_median_prices(lines)), CHAIN_PRODUCT_DAY_KEY
        ).selectExpr(*SHOP_KEY, "double(regular_price) / usual_price AS ratio")
        medians = (
            build_histogram(ratios, SHOP_KEY, "ratio", block="floor(ln(ratio) * 1000)")
            .groupBy(*SHOP_KEY)
            .agg(*named(premium=median_sql("ratio")))
        )
        shops = lines.select(*SHOP_KEY).distinct()
        return materialize(
            shops.join(medians, SHOP_KEY, "left").fillna({"premium": 1.0})
        )


def find_optimal_splits(weights: np.ndarray, sums: np.ndarray) -> list[int]:
    """Return the indices that split sorted bins into up to three clusters with least squared error.

    The optimal second split is non-decreasing in the first, so divide and conquer over the first
    split finds the exact optimum in O(n log n).
    """
    num_bins = len(weights)
    if num_bins <= 3:
        return list(range(1, num_bins))
    cum_weights = np.concatenate(([0], np.cumsum(weights)))
    cum_sums = np.concatenate(([0], np.cumsum(sums)))

    def compute_gain(start, end):
        return (cum_sums[end] - cum_sums[start]) ** 2 / (
            cum_weights[end] - cum_weights[start]
        )

    results = []
    stack = [(1, num_bins - 2, 2, num_bins - 1)]
    while stack:
        first_low, first_high, second_low, second_high = stack.pop()
        if first_low <= first_high:
            first_split = (first_low + first_high) // 2
            candidates = np.arange(max(second_low, first_split + 1), second_high + 1)
            gains = compute_gain(first_split, candidates) + compute_gain(
                candidates, num_bins
            )
            second_split = int(candidates[gains.argmax()])
            results.append(
                (compute_gain(0, first_split) + gains.max(), first_split, second_split)
            )
            stack.append((first_low, first_split - 1, second_low, second_split))
            stack.append((first_split + 1, first_high, second_split, second_high))
    return list(max(results)[1:])


def _compute_zone_lower_bounds(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("lowest")
    splits = find_optimal_splits(bins["shops"].to_numpy(), bins["excess"].to_numpy())
    return pd.DataFrame(
        {"chain": bins["chain"][:1], "floors": [bins["lowest"].to_numpy()[splits]]}
    )


def assign_price_zones(premiums: DataFrame) -> DataFrame:
    """Assign each shop a `zone` from 1 (cheapest) to 3, using optimal k-means within each chain."""
    lower_bounds = (
        premiums.groupBy("chain", *named(bin=PREMIUM_BIN))
        .agg(*named(lowest="min(premium)", shops="count(*)", excess="sum(premium - 1)"))
        .groupBy("chain")
        .applyInPandas(_compute_zone_lower_bounds, "chain string, floors array<double>")
    )
    return premiums.join(lower_bounds, "chain").select(
        *SHOP_KEY,
        "premium",
        *named(zone="1 + size(filter(floors, lowest -> lowest <= premium))"),
    )
