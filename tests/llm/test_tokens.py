"""Test token counting, encoding and decoding against the `tokenizers` library and naive BPE."""

import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfledger.llm import bpe, queries
from shelfledger.llm.automaton import TokenAutomaton
from shelfledger.llm.batches import lengths_to_offsets
from shelfledger.llm.token_counts import TokenCounter
from shelfledger.llm.vocabulary import Vocabulary, byte_alphabet, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "Σ",
    "7",
    "</w>",
    "<|endoftext|>",
    "\xa0",
    "aaaa",
]
TEXTS = st.lists(
    st.text(max_size=6) | st.sampled_from(TEXT_FRAGMENTS), max_size=12
).map("".join)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_VOCABULARY, queries.ENCODING_VOCABULARY]
)
def agrees_with_library(request):
    path = resolve_tokenizer_path(request.param)
    vocabulary = Vocabulary(path)
    reference_tokenizer = Tokenizer.from_file(path)
    counter = TokenCounter(vocabulary)
    encoder = bpe.Encoder(vocabulary)
    decoder = bpe.Decoder(vocabulary)

    def check(texts: list[str]) -> None:
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        packed_ids = encoder.encode(pa.array(texts))
        assert [
            np.frombuffer(buffer, "<u4").tolist() for buffer in packed_ids
        ] == expected
        assert counter.count(pa.array(texts))["n_tokens"].tolist() == list(
            map(len, expected)
        )
        decoded = [
            reference_tokenizer.decode(ids, skip_special_tokens=False)
            for ids in expected
        ]
        assert decoder.decode(pa.array(packed_ids)) == decoded

    return check


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_tokenization_matches_reference_for_arbitrary_text(agrees_with_library, texts):
    agrees_with_library(texts)


def test_tokenization_matches_reference_for_long_words_and_across_unicode_versions(
    agrees_with_library,
):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    long_word = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=3_000))
    unicode_texts = [
        f"A{chr(code_point)}b {chr(code_point)}1" for code_point in code_points
    ]
    agrees_with_library([*EDGE_CASE_TEXTS[1:], long_word, *unicode_texts])


def _apply_bpe_merges(symbols, merges):
    tokens = list(symbols)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng, merges = random.Random(seed), []
    for merged in range(2, 16):
        merges.append(
            (rng.randrange(min(merged, 7)), rng.randrange(min(merged, 7)), merged)
        )
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    token_ids = TokenAutomaton(merges, 16).encode(
        np.concatenate(words), lengths_to_offsets([*map(len, words)])
    )
    assert token_ids.to_pylist() == [_apply_bpe_merges(word, merges) for word in words]


def _write_small_tokenizer(
    output_dir: Path, merges: list[list[str]], **overrides
) -> str:
    spec = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_VOCABULARY)).read_text("utf-8")
    )
    tokens = [*byte_alphabet(), *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    path = output_dir / "small.json"
    path.write_text(json.dumps(spec | {"added_tokens": []} | overrides))
    return str(path)


def test_whole_token_fast_path_excludes_unreachable_tokens(tmp_path):
    path = _write_small_tokenizer(tmp_path, [["b", "c"], ["a", "b"], ["ab", "c"]])
    counter = TokenCounter(Vocabulary(path))
    assert {"ab", "bc", "abc"} & set(counter.whole_tokens.to_pylist()) == {"ab", "bc"}
    counts = counter.count(pa.array(["abc", "ab"]))
    assert (counts["n_tokens"].tolist(), counts["n_whole_tokens"].tolist()) == (
        [2, 1],
        [0, 1],
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="unknown way"):
        Vocabulary(
            _write_small_tokenizer(tmp_path, [["a", "b"]], normalizer={"type": "NFD"})
        )
    with pytest.raises(ValueError, match="before any merge uses it"):
        TokenAutomaton([(2, 0, 3), (0, 1, 2)], 4)


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    rows = collect_sorted(
        bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS), path), path)
    )
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decoding_matches_reference_for_arbitrary_and_unknown_ids():
    ids = [[160, 99_999, 5, 49_407], [2**32 - 1], []]
    packed_ids = pa.array([np.array(sequence, "<u4").tobytes() for sequence in ids])
    for name in (queries.COUNTING_VOCABULARY, queries.ENCODING_VOCABULARY):
        path = resolve_tokenizer_path(name)
        expected = Tokenizer.from_file(path).decode_batch(
            ids, skip_special_tokens=False
        )
        assert bpe.Decoder(Vocabulary(path)).decode(packed_ids) == expected


def _encode_with_reference_tokenizer(spark, corpus_dir: str, tokenizer_name: str):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect():
        ids = reference_tokenizer.encode_batch_fast(
            [row.text or ""], add_special_tokens=False
        )[0].ids
        yield row, ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts_query_matches_reference(spark, corpus_dir):
    expected = [
        {
            "doc_id": row.doc_id,
            "n_bytes": len((row.text or "").encode()),
            "n_tokens": len(ids),
            "over_limit": len(ids) > 512,
        }
        for row, ids, _ in _encode_with_reference_tokenizer(
            spark, corpus_dir, queries.COUNTING_VOCABULARY
        )
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir).drop("n_whole_tokens"), expected
    )


def test_round_trip_digests_match_reference(spark, corpus_dir):
    expected = [
        {
            "doc_id": row.doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": sha256(decoded.encode()).hexdigest(),
        }
        for row, ids, decoded in _encode_with_reference_tokenizer(
            spark, corpus_dir, queries.ENCODING_VOCABULARY
        )
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)
