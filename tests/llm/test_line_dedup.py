"""Test the perfect hash, and check broadcast and sharded line deduplication against SQL."""

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from shelfledger.llm import line_dedup, queries
from shelfledger.llm.line_dedup import Shard, drop_repeated_lines, build_line_index
from shelfledger.llm.perfect_hash import PerfectHash
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, collect_sorted, run_sql

FOOTER = "Follow us for daily offers"


def _random_keys(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(count):
    keys = _random_keys(count, count)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * sum(array.nbytes for array in perfect_hash) <= 5.1 * count + 1_000


def test_shard_matches_only_indexed_keys():
    keys = _random_keys(5_000, 1)
    canonical_ids = np.arange(5_000)
    shard = Shard.from_bytes(
        Shard.of(keys, 1 + canonical_ids % 4, canonical_ids).to_bytes()
    )
    assert (
        shard.is_surplus(keys, canonical_ids - 1, 3).tolist()
        == (canonical_ids % 4 >= 2).tolist()
    )
    assert not shard.is_surplus(keys, canonical_ids, 1).any()
    assert not shard.is_surplus(_random_keys(5_000, 2), canonical_ids - 1, 1).any()


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 2**20])
def test_frequent_line_is_kept_only_in_document_with_highest_id(
    spark, max_broadcast_bytes
):
    short_line = "é" * 19
    rare_line = "A line that only two documents hold"
    texts = [
        f"{FOOTER}\n{short_line}\n{rare_line}\n{rare_line}\n",
        f"\t{FOOTER.upper()} \r",
        f"{short_line}\n{FOOTER}\nend\n{rare_line}",
        f"{FOOTER}\n{short_line}\n{FOOTER}",
        None,
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, texts), max_broadcast_bytes=max_broadcast_bytes
    )
    assert [
        (row.kept_text, row.n_lines, row.n_dropped)
        for row in collect_sorted(deduped_df)
    ] == [
        (f"{short_line}\n{rare_line}\n{rare_line}\n", 5, 1),
        ("", 1, 1),
        (f"{short_line}\nend\n{rare_line}", 4, 1),
        (texts[3], 3, 0),
        ("", 1, 0),
    ]


def test_prebuilt_index_deduplicates_next_crawl_without_shuffle(spark):
    index = build_line_index(documents(spark, [FOOTER] * 3))
    next_crawl_df = documents(spark, [f"news\n{FOOTER}"], ids=[50])
    assert (
        drop_repeated_lines(next_crawl_df, index, min_documents=4).first().n_dropped
        == 0
    )
    deduped_df = drop_repeated_lines(next_crawl_df, index)
    assert [row.kept_text for row in deduped_df.collect()] == ["news"]
    assert "Exchange" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_matches_reference_sql(spark, corpus_dir, monkeypatch):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = run_sql(queries.REPEATED_LINES_SQL, documents=docs_df)
    assert_same_rows(queries.repeated_lines(spark, corpus_dir), expected)

    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 300)
    sharded_df = drop_repeated_lines(docs_df, max_broadcast_bytes=-1)
    digests_df = sharded_df.withColumn("kept_sha256", sha2("kept_text", 256))
    assert_same_rows(digests_df.select(*expected[0]), expected)
