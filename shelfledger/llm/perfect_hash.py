"""A minimal perfect hash function for 128-bit keys, using under five bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Keys are hashed into a bit array. Keys without collisions set their bit,
and colliding keys are rehashed into a smaller array at the next level. A key's slot is the rank of
its bit: the number of set bits before it.
"""

from typing import NamedTuple

import numpy as np

from shelfledger.llm.batches import lengths_to_offsets
from shelfledger.llm.hashing import mix64

BITS_PER_KEY_AND_LEVEL = 2
NO_SLOT = -1


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Maps n keys onto the slots 0 to n - 1. A key is a row of two unsigned 64-bit integers."""

    level_words: np.ndarray
    bits: np.ndarray
    bits_before: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function. Keys must be distinct; their order does not affect the result."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        levels: list[np.ndarray] = []
        while len(keys):
            num_words = len(keys) * BITS_PER_KEY_AND_LEVEL // 64 + 1
            positions = _bit_positions(keys, len(levels), num_words)
            is_singleton = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        bits = np.concatenate([np.empty(0, "<u8"), *levels])
        bits_before = lengths_to_offsets(np.bitwise_count(bits)).astype("<u4")
        return cls(np.array([len(level) for level in levels], "<u4"), bits, bits_before)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys get an arbitrary slot or `NO_SLOT`."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            word, bit = np.divmod(
                64 * word_offset + _bit_positions(keys[pending], level, num_words), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & bit_mask != 0
            ranks = self.bits_before[word] + np.bitwise_count(
                self.bits[word] & bit_mask - 1
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots
