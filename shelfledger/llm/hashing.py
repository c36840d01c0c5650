"""Vectorised integer hashing. Arithmetic wraps around at 64 bits."""

import numpy as np

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
STEP = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed
