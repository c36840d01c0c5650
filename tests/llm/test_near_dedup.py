"""Test near-duplicate clustering against a brute-force pairwise reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm import near_dedup, queries
from shelfledger.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from shelfledger.llm.probminhash import (
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from shelfledger.llm.verification import compute_similarity_upper_bounds
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, replace_words, generate_prose

TEXTS = st.lists(st.sampled_from("aAbc"), max_size=30).map(" ".join)


def _compute_shingle_weights(text: str | None, shingle_size: int = 5) -> dict:
    words = (text or "").lower().encode().split()
    shingles = [
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    return {shingle: 1 + log(count) for shingle, count in Counter(shingles).items()}


def _probability_jaccard(p: dict, q: dict) -> float:
    pair_counts = Counter(
        (p.get(shingle, 0), q.get(shingle, 0)) for shingle in p.keys() | q.keys()
    )
    return sum(
        count
        / sum(n * max(x / p_weight, y / q_weight) for (x, y), n in pair_counts.items())
        for (p_weight, q_weight), count in pair_counts.items()
        if p_weight and q_weight
    )


def _cluster_duplicates(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    weights = {doc_id: _compute_shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in candidate_pairs:
        if (
            right not in clusters[left]
            and _probability_jaccard(weights[left], weights[right]) >= 0.8 - 1e-9
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(cluster)) for doc_id, cluster in clusters.items())


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    shingles = compute_shingles(pa.array([left, right]), 2)
    similarity = probability_jaccard(*shingles)
    assert similarity == pytest.approx(
        _probability_jaccard(
            _compute_shingle_weights(left, 2), _compute_shingle_weights(right, 2)
        )
    )
    assert similarity <= compute_similarity_upper_bounds(shingles)[0, 1] + 1e-5


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a a b c", "a b b b b b b d"),
        (generate_prose(900, 1), generate_prose(600, 1)),
        ("a", "a"),
    ],
)
def test_signature_match_rate_approximates_similarity(texts):
    shingles = compute_shingles(pa.array(texts), 1)
    first, second = compute_signatures(shingles, 4_096)
    assert (first == second).mean() == pytest.approx(
        probability_jaccard(*shingles), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    shingles = compute_shingles(
        pa.array(
            [
                "",
                generate_prose(7, 1),
                generate_prose(90_000, 2),
                generate_prose(200, 3),
            ]
        ),
        5,
    )
    unbatched = [
        compute_signatures([doc_shingles], 192)[0] for doc_shingles in shingles
    ]
    assert np.array_equal(compute_signatures(shingles, 192), unbatched)


def test_near_duplicates_query_matches_reference(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    actual = collect_sorted_rows(
        queries.near_duplicates(spark, data_dir), "doc_id", "class_id"
    )
    assert actual == _cluster_duplicates(texts)


def test_splitting_buckets_into_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    rng = random.Random(4)
    base_text = generate_prose(150, "base")
    texts = [replace_words(base_text, rng.randint(1, 6), seed) for seed in range(70)]
    texts += [replace_words(text, 3, text) for text in texts[:25]] + [
        generate_prose(100, "chain")
    ]
    for seed in range(12):
        texts.append(replace_words(texts[-1], 1, f"link {seed}"))
    rng.shuffle(texts)
    # With a band size of 1, nearly all similar texts share an LSH bucket in every band.
    config = near_dedup.SimilarityConfig(bands=8, band_size=1)
    actual = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, texts), config), "doc_id", "class_id"
    )
    assert actual == _cluster_duplicates(dict(enumerate(texts)))
    assert 5 < len({class_id for _, class_id in actual}) < 60


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    first = generate_prose(200, 1)
    second = generate_prose(200, 2)
    third = generate_prose(200, 3)
    rows = [
        (7, replace_words(first, 1, 1), "a"),
        (3, first, "b"),
        (3, first, "a"),
        (3, second, "a"),
        (None, first.upper(), "a"),
        (None, third, "a"),
        (9, None, "a"),
        (8, " \n", "a"),
    ]
    ids, texts, sources = zip(*rows)
    docs = documents(spark, texts, ids, sources)
    assert collect_sorted_rows(
        cluster_near_duplicates(docs), "doc_id", "class_id", "class_size"
    ) == [
        (None, None, 1),
        (None, 3, 4),
        (3, 3, 1),
        (3, 3, 4),
        (3, 3, 4),
        (7, 3, 4),
        (8, 8, 2),
        (9, 8, 2),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(docs), "doc_id", "text", "source"
    )
    assert Counter(deduplicated_rows) == Counter([rows[2], rows[3], rows[5], rows[7]])
