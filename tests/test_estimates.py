"""Check that approximate aggregates stay within their error bounds."""

from math import ceil, floor

import pytest

from shelfledger.operators import sketches
from shelfledger.plans import lines
from shelfledger.plans.sql_parts import WITH_LINES
from tests.comparing import collect_sorted_rows, run_sql

EXACT_ASSORTMENTS_SQL = f"""{WITH_LINES}
SELECT coalesce(chain, '') AS of_chain, coalesce(price_date::VARCHAR, '') AS on_day,
    count(DISTINCT barcode) AS barcodes
FROM observations GROUP BY CUBE (chain, price_date)"""

SORTED_PRICES_SQL = f"""{WITH_LINES}
SELECT chain, coalesce(lower(category), '') AS category, list_sort(list(current_price)) AS prices
FROM observations WHERE current_price > 0 GROUP BY 1, 2"""


def test_small_assortments_are_counted_exactly(spark, either_dir):
    estimates = lines.approx_assortment_size(spark, either_dir)
    exact = sorted(
        tuple(row.values()) for row in run_sql(either_dir, EXACT_ASSORTMENTS_SQL)
    )
    assert collect_sorted_rows(estimates, "chain", "price_day", "barcodes") == exact
    assert set(
        collect_sorted_rows(
            estimates.selectExpr("grain", "chain != ''", "price_day != ''")
        )
    ) == {
        ("chain_day", True, True),
        ("chain", True, False),
        ("day", False, True),
        ("all", False, False),
    }


def test_assortment_size_is_zero_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(lines.approx_assortment_size(spark, empty_dir)) == [
        ("all", "", "", 0)
    ]


def test_price_quantiles_are_within_rank_error_bounds(spark, either_dir):
    prices_by_group = {
        (row["chain"], row["category"]): row["prices"]
        for row in run_sql(either_dir, SORTED_PRICES_SQL)
    }
    estimates = lines.approx_price_quantiles(spark, either_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(prices_by_group)
    for chain, category, count, *quantiles in estimates:
        prices = prices_by_group[chain, category]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = floor((probability - 0.01) * count)
            max_rank = ceil((probability + 0.01) * count)
            assert estimate in prices[max(min_rank, 1) - 1 : max_rank]


def test_sketches_stay_accurate_in_estimation_mode(spark):
    row_count = 200_000
    lines_df = spark.range(row_count).selectExpr(
        "id AS file_id",
        "1 AS line_no",
        "'a' AS chain",
        "'b' AS category",
        "DATE '2026-04-01' AS price_date",
        "string(id) AS barcode",
        "string(id + 1) AS regular_price",
        "string(NULL) AS sale_price",
    )
    for row in sketches.estimate_assortment_sizes(lines_df).collect():
        assert row.barcodes == pytest.approx(row_count, rel=0.03)
    row = sketches.estimate_price_quantiles(lines_df).first()
    normalized_ranks = [
        float(price) / row_count for price in (row.p10, row.p50, row.p90)
    ]
    assert normalized_ranks == pytest.approx([0.1, 0.5, 0.9], abs=0.002)
