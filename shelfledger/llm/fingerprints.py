"""Polynomial fingerprints of texts and their substrings (Karp and Rabin, 1987).

The hash of code points c0, c1, ... is the sum of (ci + 1) * base^i modulo a prime. Precomputed
prefix hashes give the hash of any span in constant time, so the length of a match between two texts
can be found by binary search. Two primes yield a 64-bit hash, which makes accidental collisions
negligible but does not protect against adversarial ones.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from shelfledger.llm.batches import (
    lengths_to_offsets,
    text_or_empty,
    with_arrow_columns,
)

# The two largest primes below 2^32, with arbitrary bases. Changing them changes the fingerprints.
PRIMES_AND_BASES = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))

# Powers are precomputed up to this exponent, and at multiples of it up to its square.
STRIDE = 2**16

# Number of consecutive matching code points needed to realign two texts after a mismatch. Shorter
# spans, such as single words, match by chance in unrelated texts.
ANCHOR = 16


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute `values % prime`. NumPy vectorises division by a constant, but not modulo."""
    return values - values // np.uint64(prime) * np.uint64(prime)


def _build_power_table(base: int, prime: int) -> np.ndarray:
    table = np.ones(1, np.uint64)
    while len(table) < STRIDE:
        table = np.append(
            table, _fast_mod(table * np.uint64(pow(base, len(table), prime)), prime)
        )
    return table


class PolynomialHash:
    """A polynomial rolling hash for one prime and base."""

    def __init__(self, prime: int, base: int):
        self._prime, self._base = prime, base
        self._powers = _build_power_table(base, prime)
        self._inverse_powers = _build_power_table(pow(base, -1, prime), prime)
        self._inverse_strides = _build_power_table(pow(base, -STRIDE, prime), prime)

    def prefixes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix, starting with the empty prefix."""
        prime = self._prime
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for start in range(0, len(code_points), STRIDE):
            chunk = code_points[start : start + STRIDE] + np.uint64(1)
            sums = _fast_mod(
                np.cumsum(_fast_mod(chunk * self._powers[: len(chunk)], prime)), prime
            )
            shifted = sums * np.uint64(pow(self._base, start, prime)) + hashes[start]
            hashes[start + 1 : start + 1 + len(chunk)] = _fast_mod(shifted, prime)
        return hashes

    def spans(
        self, prefixes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each span, normalised as if it started at position 0."""
        prime = np.uint64(self._prime)
        strides, remainders = np.divmod(starts, STRIDE)
        inverse_shift = (
            self._inverse_strides[strides] * self._inverse_powers[remainders] % prime
        )
        return (
            (prefixes[stops] + prime - prefixes[starts]) % prime * inverse_shift % prime
        )

    def sliding(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length`, normalised as in `spans`."""
        prime = self._prime
        hashes = np.empty(max(len(prefixes) - length, 0), np.uint64)
        for stride, start in enumerate(range(0, len(hashes), STRIDE)):
            stops = prefixes[start + length : start + length + STRIDE] + np.uint64(
                prime
            )
            sums = _fast_mod(stops - prefixes[start : start + len(stops)], prime)
            sums = _fast_mod(sums * self._inverse_powers[: len(stops)], prime)
            hashes[start : start + STRIDE] = _fast_mod(
                sums * self._inverse_strides[stride], prime
            )
        return hashes


def get_polynomial_hashes() -> list[PolynomialHash]:
    """Return the two polynomial hash functions used to compute fingerprints."""
    return [PolynomialHash(prime, base) for prime, base in PRIMES_AND_BASES]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _find_first_positions(sorted_hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the first position in `anchors` of each distinct value in `sorted_hashes`."""
    positions = np.flatnonzero(_isin_sorted(anchors, sorted_hashes))
    return positions[np.unique(anchors[positions], return_index=True)[1]]


def _find_next_match(own: np.ndarray, other: np.ndarray) -> tuple[int, int] | None:
    """Return the positions of the matching anchors that skip the least text; lowest hash wins ties.

    The search window grows until it covers both texts, so runtime scales with the length skipped.
    """
    window = 16 * ANCHOR
    while len(own) and len(other):
        is_full_scan = window >= max(len(own), len(other))
        own_sorted = np.sort(own[:window])
        shared = own_sorted[_isin_sorted(own_sorted, np.sort(other[:window]))]
        if len(shared):
            own_pos = _find_first_positions(shared, own[:window])
            other_pos = _find_first_positions(shared, other[:window])
            best = np.argmin(own_pos + other_pos)
            if is_full_scan or own_pos[best] + other_pos[best] < window:
                return own_pos[best], other_pos[best]
            window = own_pos[best] + other_pos[best] + 1
        elif is_full_scan:
            break
        else:
            window *= 4
    return None


def _count_shared_chars(own: np.ndarray, other: np.ndarray) -> int:
    """Count the code points two texts share in the same order, given their anchor hashes."""
    shared_chars = 0
    while match := _find_next_match(own, other):
        own, other = own[match[0] :], other[match[1] :]
        offset, limit = 0, min(len(own), len(other))
        for step in (ANCHOR, 1):
            while offset + step < limit and own[offset + step] == other[offset + step]:
                offset += step
        length = offset + ANCHOR
        shared_chars = shared_chars + length
        own = own[length:]
        other = other[length:]
    return shared_chars


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: Sequence[str], hashers: Sequence[PolynomialHash]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._offsets = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._arrays = [(hasher, hasher.prefixes(code_points)) for hasher in hashers]

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of one span per text. Equal spans hash the same at any position."""
        offsets = self._offsets + starts
        high, low = (
            hasher.spans(prefixes, offsets, offsets + lengths)
            for hasher, prefixes in self._arrays
        )
        return high << np.uint64(32) | low

    @cached_property
    def _anchors(self) -> np.ndarray:
        high, low = (
            hasher.sliding(prefixes, ANCHOR) for hasher, prefixes in self._arrays
        )
        return high << np.uint64(32) | low

    def anchors(self, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        """Return the hashes of all `ANCHOR`-length windows between each text's start and stop."""
        offsets = self._offsets + starts
        counts = np.maximum(stops - starts - ANCHOR + 1, 0)
        return [
            self._anchors[offset : offset + count]
            for offset, count in zip(offsets, counts)
        ]

    def fingerprints(self) -> list[str]:
        """Return each text's length and hash, encoded as 24 hexadecimal digits."""
        hashes = self.span_hashes(0, self.lengths).tolist()
        return [
            f"{size:08x}{value:016x}"
            for size, value in zip(self.lengths.tolist(), hashes)
        ]

    def common_extension(
        self,
        other: "PrefixHashes",
        pos: np.ndarray | int,
        other_pos: np.ndarray | int,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the length of the match starting at the positions (ending, if `backwards`)."""
        limits = (
            (pos, other_pos)
            if backwards
            else (self.lengths - pos, other.lengths - other_pos)
        )
        lower = np.zeros_like(self.lengths)
        upper = np.minimum(*limits)
        while (lower < upper).any():
            length = (lower + upper + 1) // 2
            shift = length if backwards else 0
            is_match = self.span_hashes(pos - shift, length) == other.span_hashes(
                other_pos - shift, length
            )
            lower = np.where(is_match, length, lower)
            upper = np.where(is_match, upper, length - 1)
        return lower

    def likeness(self, other: "PrefixHashes") -> np.ndarray:
        """Return the fraction of the longer text covered by prefix, suffix and interior matches.

        After each mismatch, matching resumes at the nearest run of `ANCHOR` equal code points.
        """
        prefix_len = self.common_extension(other, 0, 0)
        suffix_len = self.common_extension(
            other, self.lengths, other.lengths, backwards=True
        )
        shared_chars = np.minimum(
            prefix_len + suffix_len, np.minimum(self.lengths, other.lengths)
        )
        interior_anchors = (
            batch.anchors(prefix_len, batch.lengths - suffix_len)
            for batch in (self, other)
        )
        shared_chars += np.fromiter(
            map(_count_shared_chars, *interior_anchors), np.int64
        )
        max_len = np.maximum(self.lengths, other.lengths)
        return np.where(max_len == 0, 1.0, shared_chars / np.maximum(max_len, 1))


def fingerprint(
    docs: DataFrame,
    text: str = "text",
    compare_with: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add `n_chars`, `fingerprint` and optional similarity scores against other text columns.

    Each entry NAME in `compare_with` adds `NAME_fingerprint` and `near_NAME`. The latter is the
    fraction of the longer text covered by the common prefix, the common suffix and in-order matches
    of at least `ANCHOR` code points between them. It is 1 only for identical texts, including two
    empty ones. Null text is treated as empty.
    """
    comparisons = dict(compare_with or {})
    hashers = get_polynomial_hashes()
    names = list(comparisons)

    def fingerprint_batch(texts: pa.Array, *other_texts: pa.Array) -> dict:
        own = PrefixHashes(texts.to_pylist(), hashers)
        columns = {"n_chars": own.lengths, "fingerprint": own.fingerprints()}
        for name, values in zip(names, other_texts):
            other = PrefixHashes(values.to_pylist(), hashers)
            columns[f"{name}_fingerprint"] = other.fingerprints()
            columns[f"near_{name}"] = own.likeness(other)
        return columns

    extra_fields = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in names
    )
    inputs = map(text_or_empty, [text, *comparisons.values()])
    return with_arrow_columns(
        docs,
        fingerprint_batch,
        f"n_chars long, fingerprint string{extra_fields}",
        *inputs,
    )


def extend_matches(
    pairs: DataFrame, text: str, pos: str, other_text: str, other_pos: str
) -> DataFrame:
    """Extend a seed match between two texts, such as a shared shingle, in both directions.

    The `pos` and `other_pos` columns hold zero-based code point offsets. Nulls are treated as 0 and
    out-of-range offsets are clamped. Adds the number of matching code points before the offsets
    (`equal_before`) and starting at them (`equal_from`).
    """
    hashers = get_polynomial_hashes()

    def extend_batch(
        texts: pa.Array,
        other_texts: pa.Array,
        offsets: pa.Array,
        other_offsets: pa.Array,
    ) -> dict:
        own, other = (
            PrefixHashes(array.to_pylist(), hashers) for array in (texts, other_texts)
        )
        clamped = offsets.to_numpy().clip(
            0, own.lengths
        ), other_offsets.to_numpy().clip(0, other.lengths)
        return {
            "equal_before": own.common_extension(other, *clamped, backwards=True),
            "equal_from": own.common_extension(other, *clamped),
        }

    positions = (coalesce(name, lit(0)).cast("long") for name in (pos, other_pos))
    inputs = text_or_empty(text), text_or_empty(other_text), *positions
    return with_arrow_columns(
        pairs, extend_batch, "equal_before long, equal_from long", *inputs
    )
