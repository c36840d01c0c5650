"""Exact BPE token counting, with a fast path that skips merging for known single-token words."""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.llm.batches import (
    lengths_to_offsets,
    text_or_empty,
    with_arrow_columns,
)
from shelfledger.llm.vocabulary import Vocabulary

# Words up to this many bytes use vectorised merging, which takes one iteration per merge.
# Longer words are merged individually with a heap. Both paths give the same counts.
SHORT_WORD_BYTES = 64

NO_TOKEN = -1


class TokenCounter:
    """Counts each pre-token in `whole_tokens` as one token, and applies BPE merges to the rest.

    Vocabulary membership is not enough for the fast path, because a higher-priority merge can stop
    a token from forming. Each candidate is therefore verified by merging it once, before any job runs.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pairs = pd.Index(
            vocabulary.merges[:, 0] * vocabulary.size + vocabulary.merges[:, 1]
        )
        candidates = vocabulary.words()
        self.whole_tokens = candidates.filter(self.merged_lengths(candidates) == 1)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's byte count, token count and number of tokens that skipped merging."""
        words = self._vocabulary.pre_tokens(texts)
        is_single_token = np.asarray(pc.is_in(words.distinct, self.whole_tokens))
        lengths = np.ones(len(is_single_token), np.int64)
        lengths[~is_single_token] = self.merged_lengths(
            words.distinct.filter(~is_single_token)
        )
        return {
            "n_bytes": pc.binary_length(texts).to_numpy(),
            "n_tokens": words.total(lengths),
            "n_whole_tokens": words.total(is_single_token),
        }

    def merged_lengths(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count after applying merges by lowest rank, then leftmost first."""
        is_short = pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES
        lengths = np.zeros(len(words), np.int64)
        for mask, merge_fn in (
            (is_short, self._merge_side_by_side),
            (~is_short, self._merge_each),
        ):
            if mask.any():
                lengths[mask] = merge_fn(*self._vocabulary.symbols(words.filter(mask)))
        return lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge rule rank last."""
        ranks = self._pairs.get_indexer(left * self._vocabulary.size + right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_side_by_side(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        no_merge_rank = len(self._pairs)
        lengths = np.diff(offsets)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        active_words = np.arange(len(lengths))
        while len(active_words):
            ranks[offsets[1:] - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_merges >> 32 < no_merge_rank
            rank, pos = np.divmod(best_merges[can_merge], 2**32)
            tokens[pos] = self._vocabulary.merges[rank, 2]
            ranks[pos - 1] = self._ranks(tokens[pos - 1], tokens[pos])
            ranks[pos] = self._ranks(tokens[pos], tokens.take(pos + 2, mode="clip"))
            keep_mask = np.repeat(can_merge, lengths[active_words])
            keep_mask[pos + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            active_words = active_words[can_merge]
            lengths[active_words] -= 1
            offsets = lengths_to_offsets(lengths[active_words])
        return lengths

    def _merge_each(self, tokens: np.ndarray, offsets: np.ndarray) -> list[int]:
        merges = self._vocabulary.merges.tolist()
        ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        words = np.split(tokens, offsets[1:-1])
        return [_merged_length(word.tolist(), merges, ranks) for word in words]


def _merged_length(
    word: list[int], merges: list[list[int]], ranks: dict[tuple, int]
) -> int:
    tokens = [NO_TOKEN, *word, NO_TOKEN]
    length = len(word)
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]
    heapify(heap)
    while heap:
        rank, pos = heappop(heap)
        left, right, merged = merges[rank]
        right_pos = next_pos[pos]
        if tokens[pos] != left or tokens[right_pos] != right:
            continue
        tokens[pos], tokens[right_pos] = merged, NO_TOKEN
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        length -= 1
        for start in (prev_pos[pos], pos):
            pair = tokens[start], tokens[next_pos[start]]
            if pair in ranks:
                heappush(heap, (ranks[pair], start))
    return length


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes`, `n_tokens`, `n_whole_tokens` and an `over_limit` flag to each document.

    Counts match the `tokenizers` library without added tokens, truncation or padding. A special
    token inside a text counts as one token. A null or empty text has zero bytes and zero tokens.
    """
    counter = TokenCounter(Vocabulary(tokenizer_path))
    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    counts_df = with_arrow_columns(docs, counter.count, schema, text_or_empty(text_col))
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
