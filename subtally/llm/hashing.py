"""Vectorized hashing of the words and word n-grams in a text."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix with full avalanche, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes in about log2(width) passes."""
    if width == 1 or len(hashes) < width:
        return hashes[: max(len(hashes) - width + 1, 0)]
    if width % 2:
        head = hash_windows(hashes, width - 1)[:-1]
        tail = hashes[width - 1 :]
    else:
        half_hashes = hash_windows(hashes, width // 2)
        head = half_hashes[: -(width // 2)]
        tail = half_hashes[width // 2 :]
    combined = head * np.uint64(GOLDEN_GAMMA)
    combined ^= combined >> np.uint64(29)
    combined += tail
    combined *= np.uint64(MIX_MULTIPLIERS[0])
    return combined
