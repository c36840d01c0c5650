"""Test that quality metrics match a reference and that thresholds filter out low-quality text."""

import random
import re
from collections import Counter
from math import log2

import pytest
from sentencepiece import SentencePieceProcessor

from shelfledger.llm import queries
from shelfledger.llm.quality import DEFAULT_THRESHOLDS, evaluate_quality
from shelfledger.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.FERTILITY_VOCABULARY)


def _compute_base_metrics(doc) -> dict:
    text = doc.text or ""
    doc_words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc.doc_id,
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(doc_words) < 50
        or 2 * len(repeated_positions) > len(doc_words),
    }


def test_base_metrics_match_reference(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    expected = list(map(_compute_base_metrics, docs))
    assert_same_rows(
        queries.quality_verdicts(spark, corpus_dir).select(*expected[0]), expected
    )


def test_fertility_metrics_match_per_word_encoding(spark, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    texts = [*EDGE_CASE_TEXTS, generate_prose(300, 1)]
    for text, row in zip(
        texts, collect_sorted(evaluate_quality(documents(spark, texts), model_path))
    ):
        tokens = [
            token
            for word in WORD_PATTERN.findall(text or "")
            for token in model.encode(word)
        ]
        token_count = max(len(tokens), 1)
        entropy = -sum(
            n / token_count * log2(n / token_count) for n in Counter(tokens).values()
        )
        expected = (
            row.word_chars / token_count,
            sum(map(model.is_byte, tokens)) / token_count,
            entropy,
        )
        assert (
            row.chars_per_token,
            row.byte_share,
            row.token_entropy,
        ) == pytest.approx(expected)


def test_low_quality_text_gets_expected_rejection_reason(spark, model_path):
    def generate_gibberish(alphabet: str) -> str:
        rng = random.Random(alphabet)
        return " ".join("".join(rng.choices(alphabet, k=9)) for _ in range(120))

    # Synthetic texts, keyed by expected rejection reason.
    cases = {
        None: generate_prose(120, 1),
        "few_words": generate_prose(49, 2),
        "repeated_words": " ".join([generate_prose(30, 3)] * 2),
        "byte_fallback": generate_gibberish("ꜳꜵꜷꜹꜻꜽa"),
        "short_tokens": generate_gibberish("0123456789abcdef"),
        "low_entropy": generate_gibberish("éç"),
        "symbol_tokens": " | ".join(words(100, 4)),
    }
    thresholds = DEFAULT_THRESHOLDS | {
        ("Latin", "en"): DEFAULT_THRESHOLDS["Latin"]._replace(max_byte_share=0.1)
    }
    lenient_rows = collect_sorted(
        evaluate_quality(documents(spark, list(cases.values())), model_path, thresholds)
    )
    strict_rows = collect_sorted(
        evaluate_quality(documents(spark, list(cases.values())), model_path)
    )
    for reason, *rows in zip(cases, lenient_rows, strict_rows):
        assert reason in [row.reason for row in rows]
    assert [row.kept for row in strict_rows] == [reason is None for reason in cases]


def test_non_latin_text_uses_script_specific_thresholds(spark, model_path):
    greek_text = generate_prose(200, 5).translate(
        str.maketrans("abdeghilnorstuy", "αβδεγηιλνορστυψ")
    )
    (row,) = evaluate_quality(documents(spark, [greek_text]), model_path).collect()
    assert row.chars_per_token < DEFAULT_THRESHOLDS["Latin", "en"].min_chars_per_token
    assert (row.script, row.kept) == ("Greek", True)


def test_thresholds_keep_documents_labelled_good_and_reject_most_others(
    spark, data_dir
):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        map(tuple, verdicts_df.join(labels_df, "doc_id")["quality", "kept"].collect())
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
