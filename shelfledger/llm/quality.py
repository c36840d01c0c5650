"""Text quality filter based on tokeniser fertility: how efficiently a public vocabulary encodes text.

The vocabulary was trained on natural prose, so low-quality text tends to split into single
characters or bytes, repeat a few tokens, or contain many symbol tokens. Typical values vary by
script, so thresholds are configured per script or language.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from shelfledger.llm.batches import Words, text_or_empty, with_arrow_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ASCII_WHITE_SPACE = " \t\n\v\f\r"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# A token is a symbol token unless it has a letter, mark or digit, or is sentence punctuation.
PROSE_TOKEN_PATTERN = (
    r"""[\pL\pM\pN]|^[▁.,;:!?¡¿'"()…、。，！？।،\p{Pd}\p{Pi}\p{Pf}]*$"""
)

# Letter patterns for the scripts that have their own thresholds.
SCRIPTS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "CJK": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
}
OTHER_SCRIPT = "Other"

SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, script string, chars_per_token double,
    byte_share double, symbol_share double, token_entropy double"""


class QualityThresholds(NamedTuple):
    """Accepted metric ranges. Shares are fractions of all tokens; entropy is in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float
    max_entropy: float = 12.5
    max_symbol_share: float = 0.12


# Defaults for a byte-fallback vocabulary of about 32,000 pieces trained mostly on English. Keyed by
# script, or by (script, language) where a language is covered well enough for tighter thresholds.
DEFAULT_THRESHOLDS: Mapping[str | tuple[str, str], QualityThresholds] = {
    "Latin": QualityThresholds(0.9, 7.0, 0.40, 4.0),
    "Cyrillic": QualityThresholds(0.9, 5.0, 0.25, 4.0),
    "Greek": QualityThresholds(0.6, 4.0, 0.30, 3.5),
    "Arabic": QualityThresholds(0.5, 4.0, 0.50, 3.5),
    "Hebrew": QualityThresholds(0.5, 4.0, 0.50, 3.5),
    "CJK": QualityThresholds(0.35, 4.0, 0.80, 3.5),
    OTHER_SCRIPT: QualityThresholds(0.25, 4.0, 1.00, 2.5),
    **{
        ("Latin", language): QualityThresholds(1.25, 7.0, 0.15, 4.0)
        for language in ("de", "en", "es", "fr")
    },
}


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(ASCII_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    codes = words.codes
    text_indices = words.owners
    base = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize the bigrams first so that trigram IDs fit in 64 bits for any text length.
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * base + codes[starts]) * base + codes[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * base + codes[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_repeated], minlength=words.text_count)


def _detect_dominant_scripts(words: Words, lengths: np.ndarray) -> list[str]:
    """Return the script whose words account for the most characters in each text."""
    char_counts = []
    unmatched = np.arange(len(lengths))
    for pattern in [*SCRIPTS.values(), r"\pL"]:
        is_match = np.asarray(
            pc.match_substring_regex(words.distinct.take(unmatched), pattern)
        )
        matched = unmatched[is_match]
        unmatched = unmatched[~is_match]
        char_counts.append(
            words.total(np.bincount(matched, lengths[matched], len(lengths)))
        )
    script_names = [*SCRIPTS, OTHER_SCRIPT]
    return [script_names[index] for index in np.argmax(char_counts, axis=0)]


class FertilityRules:
    """Computes text metrics with a SentencePiece model and checks them against thresholds."""

    def __init__(
        self, model_path: str, bands: Mapping[str | tuple[str, str], QualityThresholds]
    ):
        self._model = SentencePieceProcessor(model_file=model_path)
        self._bands = dict(bands)
        ids = list(range(self._model.get_piece_size()))
        self._is_byte = np.logical_or(
            self._model.is_byte(ids), self._model.is_unknown(ids)
        )
        is_prose = pc.match_substring_regex(
            pa.array(self._model.id_to_piece(ids)), PROSE_TOKEN_PATTERN
        )
        self._is_symbol = ~np.asarray(is_prose)

    def fertility(self, words: Words, word_chars: np.ndarray) -> dict[str, np.ndarray]:
        """Compute token metrics per text. Words are encoded separately, so layout has no effect."""
        pieces = self._model.encode(words.distinct.to_pylist(), num_threads=1)
        tokens, text_indices = words.expand(pa.array(pieces, pa.list_(pa.int32())))
        text_token_keys, counts = np.unique(
            text_indices * len(self._is_byte) + tokens, return_counts=True
        )
        text_indices, tokens = np.divmod(text_token_keys, len(self._is_byte))

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, words.text_count).astype(
                np.float64
            )

        n_tokens = np.maximum(sum_per_text(counts), 1)
        shares = counts / n_tokens[text_indices]
        return {
            "chars_per_token": word_chars / n_tokens,
            "byte_share": sum_per_text(shares * self._is_byte[tokens]),
            "symbol_share": sum_per_text(shares * self._is_symbol[tokens]),
            "token_entropy": sum_per_text(-shares * np.log2(shares)),
        }

    def _band(self, script: str, language: str) -> QualityThresholds:
        thresholds = self._bands
        return (
            thresholds.get((script, language))
            or thresholds.get(script)
            or thresholds[OTHER_SCRIPT]
        )

    def judge(self, texts: pa.Array, languages: pa.Array) -> dict:
        """Evaluate a batch of texts and return the columns defined in `SCHEMA`."""
        words = Words.of(texts)
        lengths = pc.utf8_length(words.distinct).to_numpy()
        n_words = words.counts()
        word_chars = words.total(lengths)
        n_repeat_words = _count_repeated_trigram_words(words)
        scripts = _detect_dominant_scripts(words, lengths)
        metrics = self.fertility(words, word_chars)
        thresholds = QualityThresholds(
            *np.transpose(list(map(self._band, scripts, languages.to_pylist())))
        )
        violations = {
            "few_words": n_words < MIN_WORDS,
            "repeated_words": 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words,
            "byte_fallback": metrics["byte_share"] > thresholds.max_byte_share,
            "short_tokens": metrics["chars_per_token"] < thresholds.min_chars_per_token,
            "long_tokens": metrics["chars_per_token"] > thresholds.max_chars_per_token,
            "low_entropy": metrics["token_entropy"] < thresholds.min_entropy,
            "high_entropy": metrics["token_entropy"] > thresholds.max_entropy,
            "symbol_tokens": metrics["symbol_share"] > thresholds.max_symbol_share,
        }
        return metrics | {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": words.total(
                pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
            ),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
            "n_repeat_words": n_repeat_words,
            "base_failed": violations["few_words"] | violations["repeated_words"],
            "kept": ~np.any(list(violations.values()), axis=0),
            "reason": np.select(list(violations.values()), list(violations), None),
            "script": scripts,
        }


def evaluate_quality(
    docs: DataFrame,
    model_path: str,
    bands: Mapping[str | tuple[str, str], QualityThresholds] = DEFAULT_THRESHOLDS,
    text_col: str = "text",
    language_col: str | None = "lang",
) -> DataFrame:
    """Add the `SCHEMA` columns: quality metrics, a `kept` flag and the rejection `reason`.

    A text fails the base rules if it has fewer than 50 words, or if more than half of them belong
    to repeated trigrams. Otherwise it is checked against the thresholds for its dominant script and
    language. If there are none, or the language is null, the lookup falls back to the script alone
    and then to "Other". A null or empty text gets 0 for every metric and fails for too few words.
    """
    languages = text_or_empty(col(language_col) if language_col else lit(""))
    rules = FertilityRules(model_path, bands)
    return with_arrow_columns(
        docs, rules.judge, SCHEMA, text_or_empty(text_col), languages
    )
