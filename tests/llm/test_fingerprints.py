"""Test fingerprints and longest common extensions against direct string comparison."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.fingerprints import (
    PrefixHashes,
    extend_matches,
    fingerprint,
    get_polynomial_hashes,
)
from tests.brute_force.likeness import fingerprint_of, compute_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_sorted,
    generate_prose,
)

HASH_POLYNOMIALS = get_polynomial_hashes()
TEXTS = st.text("ab\x00\U0010ffff", max_size=12)
PASSAGES = [
    "a",
    "b",
    "a" * 15,
    "ab" * 20,
    "\U0010ffff" * 16,
    generate_prose(5, 1),
    generate_prose(70, 2),
]
CONCATENATED_PASSAGES = st.lists(st.sampled_from(PASSAGES), max_size=12).map("".join)


def _compute_similarity(left: str, right: str) -> float:
    overlap = len(commonprefix([left, right])) + len(
        commonprefix([left[::-1], right[::-1]])
    )
    return (
        1.0
        if left == right
        else min(overlap, len(left), len(right)) / max(len(left), len(right))
    )


def test_fingerprints_match_polynomial_hash_regardless_of_batch_position(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(30_000, "long"), *EDGE_CASE_TEXTS]
    rows = collect_sorted(fingerprint(documents(spark, texts).coalesce(1)))
    expected = [(len(text or ""), fingerprint_of(text or "")) for text in texts]
    assert [(row.n_chars, row.fingerprint) for row in rows] == expected


@settings(deadline=None)
@given(TEXTS)
def test_span_hashes_are_equal_iff_substrings_are_equal(text):
    spans = [
        (start, stop) for stop in range(len(text) + 1) for start in range(stop + 1)
    ]
    starts, stops = np.transpose(spans)
    hashes = (
        PrefixHashes([text] * len(spans), HASH_POLYNOMIALS)
        .span_hashes(starts, stops - starts)
        .tolist()
    )
    substrings = [text[start:stop] for start, stop in spans]
    assert len(set(hashes)) == len(set(substrings)) == len(set(zip(hashes, substrings)))


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1))
def test_short_text_similarity_uses_common_prefix_and_suffix(pairs):
    left, right = (PrefixHashes(texts, HASH_POLYNOMIALS) for texts in zip(*pairs))
    assert left.likeness(right).tolist() == [
        _compute_similarity(*pair) for pair in pairs
    ]


def test_similarity_includes_text_between_scattered_edits():
    text = generate_prose(20_000, "scattered")
    edited = f"#{text[1:500]}{'#' * 3_000}{text[500:70_000]}{text[70_100:-1]}#"
    left, right = (
        PrefixHashes([version], HASH_POLYNOMIALS) for version in (text, edited)
    )
    assert left.likeness(right).tolist() == [(len(text) - 102) / len(edited)]


def test_similarity_separates_near_duplicates_from_unrelated_texts():
    text = generate_prose(1_000, "original")
    candidates = PrefixHashes(
        [replace_words(text, 20, 1), generate_prose(1_000, "unrelated")],
        HASH_POLYNOMIALS,
    )
    near_duplicate_score, unrelated_score = PrefixHashes(
        [text, text], HASH_POLYNOMIALS
    ).likeness(candidates)
    assert unrelated_score < 0.05 and 0.9 < near_duplicate_score < 1


@settings(deadline=None)
@given(st.lists(st.tuples(CONCATENATED_PASSAGES, CONCATENATED_PASSAGES), min_size=1))
def test_similarity_counts_common_passages_symmetrically(pairs):
    left, right = (PrefixHashes(texts, HASH_POLYNOMIALS) for texts in zip(*pairs))
    expected = [compute_similarity(*pair) for pair in pairs]
    assert left.likeness(right).tolist() == right.likeness(left).tolist() == expected


def test_fingerprint_compares_text_with_other_columns(spark):
    pairs = [(0, "abcd", "abxd"), (1, None, ""), (2, "same", "same"), (3, "text", None)]
    revisions_df = spark.createDataFrame(
        pairs, "doc_id long, text string, earlier string"
    )
    rows = collect_sorted(
        fingerprint(revisions_df, compare_with={"earlier": "earlier"})
    )
    assert [row.near_earlier for row in rows] == [0.75, 1.0, 1.0, 0.0]
    assert [row.fingerprint == row.earlier_fingerprint for row in rows] == [0, 1, 1, 0]


def test_extend_matches_covers_full_common_passage(spark):
    passage = generate_prose(20_000, "passage")
    pairs = [
        (0, f"12{passage}3", 502, f"4567{passage}8", 504),
        (1, "abc", None, "abd", -4),
        (2, "xbc", 99, "abc", 3),
        (3, None, 0, "abc", 1),
    ]
    matches_df = spark.createDataFrame(
        pairs, "doc_id long, a string, i int, b string, j int"
    )
    rows = collect_sorted(extend_matches(matches_df, "a", "i", "b", "j"))
    expected = [(500, len(passage) - 500), (0, 2), (2, 0), (0, 0)]
    assert [(row.equal_before, row.equal_from) for row in rows] == expected
