"""Reference implementations of fingerprinting and similarity, computed directly on strings."""

from os.path import commonprefix

from shelfledger.llm.fingerprints import ANCHOR, PRIMES_AND_BASES


def fingerprint_of(text: str) -> str:
    hashes = []
    for prime, base in PRIMES_AND_BASES:
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % prime
        hashes.append(value)
    return "".join(f"{part:08x}" for part in (len(text), *hashes))


def _common_passage_length(left: str, right: str) -> int:
    total = 0
    while True:
        offsets = {right[i : i + ANCHOR]: i for i in range(len(right) - ANCHOR, -1, -1)}
        spans = (left[i : i + ANCHOR] for i in range(len(left)))
        matches = [
            (i + offsets[span], span) for i, span in enumerate(spans) if span in offsets
        ]
        if not matches:
            return total
        min_gap = min(matches)[0]
        span = min(
            (span for gap, span in matches if gap == min_gap), key=fingerprint_of
        )
        left, right = left[left.index(span) :], right[right.index(span) :]
        length = len(commonprefix([left, right]))
        total, left, right = total + length, left[length:], right[length:]


def compute_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    middle_len = _common_passage_length(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return (prefix_len + middle_len + suffix_len) / max(len(left), len(right))
