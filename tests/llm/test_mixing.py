"""Tests for source mixing: target sizes, quota allocation and sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfledger.llm import mixing, queries
from shelfledger.llm.mixing import (
    Pool,
    compute_capped_targets,
    mix_sources,
    allocate_quotas,
)
from tests.comparing import collect_sorted_rows


def test_small_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 90, "c": 900, None: 0, "unwanted": 50}
    targets = compute_capped_targets(
        sizes, {"a": 3, "b": 2, "c": 1, None: 1}, 1_000, max_repeats=3
    )
    assert targets == {"a": 30, "b": 270, "c": 700, None: 0, "unwanted": 0}


@pytest.mark.parametrize("seed", range(8))
def test_quota_allocation_is_min_cost_max_flow(seed):
    rng, size = random.Random(seed), mixing.COST_STEPS
    pools = dict.fromkeys([("a",), ("a", "b"), ("b", "c")], Pool(1, size))
    quotas = {source: rng.randint(0, 9) for source in "abc"}

    def score_allocation(a, shared_a, shared_b, other_b, c):
        allocated = {"a": a + shared_a, "b": shared_b + other_b, "c": c}
        pool_usage = a, shared_a + shared_b, other_b + c
        is_feasible = max(pool_usage) <= 2 * size and all(
            allocated[source] <= quotas[source] for source in quotas
        )
        return is_feasible, sum(pool_usage), -sum(amount**2 for amount in pool_usage)

    actual = [
        amount
        for amounts in allocate_quotas(pools, quotas, 2).values()
        for amount in amounts
    ]
    assert score_allocation(*actual) == max(
        score_allocation(*candidate)
        for candidate in product(range(2 * size + 1), repeat=5)
    )


def test_shared_documents_go_to_source_without_exclusive_documents(spark):
    tags = "CASE WHEN id < 200 THEN array('web') WHEN id < 300 THEN array('web', 'code', 'web') END"
    docs = spark.range(310).selectExpr(
        "id AS doc_id", "'one two' AS text", f"{tags} AS tags"
    )
    mix = mix_sources(docs, {"web": 1, "code": 1}, budget=600, sources="tags")
    counts_df = mix.rows().groupBy("mix_source", col("doc_id") < 200).count()
    assert collect_sorted_rows(counts_df) == [("code", False, 150), ("web", True, 150)]
    assert collect_sorted_rows(mix.documents.groupBy("copies").count()) == [
        (0, 60),
        (1, 200),
        (2, 50),
    ]
    assert collect_sorted_rows(mix.sources) == [
        ("code", 200, 300.0, 300),
        ("web", 600, 300.0, 300),
    ]


def test_block_sampling_of_skewed_source_depends_only_on_seed(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 37) AS text",
        "string(least(id % 6, 2)) AS source",
    )

    def collect_sample(df, seed):
        mix = mix_sources(df, {"0": 1, "1": 2, "2": 1}, seed=seed)
        return collect_sorted_rows(mix.documents, "doc_id", "source", "size", "taken")

    baseline = collect_sample(docs, 1)
    assert baseline == collect_sample(docs.repartition(5), 1) != collect_sample(docs, 2)
    total = sum(row[2] for row in baseline)
    word_counts = Counter()
    for _, source, _, amount in baseline:
        word_counts[source] += amount
    assert word_counts == pytest.approx(
        {"0": total / 4, "1": total / 2, "2": total / 4}, abs=10
    )


@pytest.fixture
def gathered(spark, monkeypatch):
    """Reduce the block size and return an accumulator counting the rows passed to `_draw_block`."""
    row_count = spark.sparkContext.accumulator(0)
    draw_block = mixing._draw_block

    def draw_block_spy(block):
        row_count.add(len(block))
        return draw_block(block)

    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(mixing, "_draw_block", draw_block_spy)
    return row_count


def test_only_blocks_on_quota_boundaries_are_materialized(spark, gathered):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, '', 'word') AS text",
        "array('a', 'b', 'c', NULL) AS tags",
    )
    mix = mix_sources(docs, {"a": 3, "c": 6, None: 2}, budget=5_500, sources="tags")
    rows = mix.documents.collect()
    word_counts = Counter(source for row in rows for source in row.taken_for)
    assert word_counts == {"a": 1_500, "c": 3_000, None: 1_000}
    assert Counter(row.copies for row in rows) == {0: 1_000, 2: 500, 3: 1_500}
    assert 0 < gathered.value < 300


def test_heavily_duplicated_row_is_distributed_across_blocks(spark, gathered):
    docs = spark.range(3_000).selectExpr(
        "if(id < 100, id, NULL) AS doc_id", "'word' AS text", "'web' AS source"
    )

    def count_copies(df):
        mix = mix_sources(df, {"web": 1}, budget=4_500)
        return Counter((row.doc_id, row.copies) for row in mix.documents.collect())

    baseline = count_copies(docs)
    assert 0 < gathered.value < 100
    assert Counter(copies for _, copies in baseline.elements()) == {1: 1_500, 2: 1_500}
    assert baseline == count_copies(docs.repartition(7))


def test_small_sample_of_long_documents_meets_budget(spark):
    books = spark.range(400).selectExpr(
        "id AS doc_id", "'books' AS source", "200000 AS words"
    )
    mix = mix_sources(
        books, {"books": 1}, budget=4_000_000, size=col("words"), key=["doc_id"]
    )
    assert mix.rows().count() == 20


def _targets(sizes):
    weights = queries.rotating_weights(
        sorted(sizes, key=lambda name: (name is None, name or ""))
    )
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        size_per_weight = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(size_per_weight * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_source_mix_query_meets_targets(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len((doc.text or "").encode().split())
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)
    for source, target in _targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
