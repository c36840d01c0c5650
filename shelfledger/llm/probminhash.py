"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

The similarity is from Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018). If no shingle repeats, it equals the ordinary Jaccard index.
Signatures follow Ertl, "ProbMinHash" (2020): the probability that two signatures match in a
component equals that similarity.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfledger.llm.batches import Words, lengths_to_offsets
from shelfledger.llm.hashing import STEP, mix64

# Approximate number of Poisson arrivals sampled per round, which bounds temporary array sizes.
ARRIVALS_PER_ROUND = 2**16


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights (`shares`) summing to 1."""

    hashes: np.ndarray
    shares: np.ndarray


def compute_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's shingles of `width` lowercased words. A shorter text yields one shingle.

    Shingles are weighted by 1 + ln(occurrences), so that a repeated line counts for more than a
    single one without dominating its document.
    """
    words = Words.of(texts)
    vocabulary = pc.utf8_lower(words.distinct).cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad each text with `width` zeros so that a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
        words.codes
    ]
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * STEP + padded[shift : shift + len(rolling_hashes)]
        )
    rolling_hashes = mix64(rolling_hashes)
    shingle_sets = []
    for start, end in pairwise(lengths_to_offsets(words.counts() + width).tolist()):
        stop = max(end - 2 * width + 1, start + 1)
        hashes, counts = np.unique(rolling_hashes[start:stop], return_counts=True)
        weights = 1 + np.log(counts)
        shingle_sets.append(Shingles(hashes, weights / weights.sum()))
    return shingle_sets


def probability_jaccard(first: Shingles, second: Shingles) -> float:
    """Return the sum over shared shingles i of 1 / (sum over all j of max(p_j / p_i, q_j / q_i)).

    When sorted by p / q, the maximum is the q term before i and the p term from i onwards, so
    cumulative sums give every denominator.
    """
    indices = np.searchsorted(second.hashes, first.hashes)
    is_shared = second.hashes.take(indices, mode="clip") == first.hashes
    p = first.shares[is_shared]
    q = second.shares[indices[is_shared]]
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    p_suffix_and_unshared = 1 - (np.cumsum(p) - p)
    q_prefix_and_unshared = np.cumsum(q) - q + 1 - q.sum()
    return float(np.sum(1 / (p_suffix_and_unshared / p + q_prefix_and_unshared / q)))


def compute_signatures(shingle_sets: list[Shingles], size: int) -> np.ndarray:
    """Return a signature of `size` components per text, each holding its earliest-arriving shingle.

    Each shingle is a Poisson process with its weight as the rate, seeded by its hash, and each
    arrival is assigned to a random component. A shingle is pruned once its arrival time exceeds
    the minimum of every component of its text, since it can no longer change the signature.
    """
    hashes, rates = (np.concatenate(arrays) for arrays in zip(*shingle_sets))
    text_ids = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    min_times = np.full(len(shingle_sets) * size, np.inf)
    signatures = np.zeros(len(shingle_sets) * size, np.uint64)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = max(min(ARRIVALS_PER_ROUND // len(hashes), num_draws // 2), 1)
        counters = (
            np.arange(num_draws + 1, num_draws + steps + 1, dtype=np.uint64) * STEP
        )
        random_bits = mix64(counters[:, None] + hashes)
        times = -np.log(((random_bits >> np.uint64(24)) + 0.5) / 2**40) / rates
        times[0] += last_times
        np.cumsum(times, axis=0, out=times)
        cells = text_ids * size + (
            (random_bits & np.uint64(2**24 - 1)).astype(np.int64) * size >> 24
        )
        np.minimum.at(min_times, cells.ravel(), times.ravel())
        is_earliest = times == min_times[cells]
        signatures[cells[is_earliest]] = hashes[np.nonzero(is_earliest)[1]]
        active = times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        num_draws += steps
    return signatures.reshape(-1, size)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per band for each signature. Different bands get different keys."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64) * STEP
    for component in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, component])
    return keys.view(np.int64)
