"""SimHash signatures for pruning dissimilar vectors without shuffling them (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors at an angle ``a``
differ in a given bit with probability ``a / pi``, regardless of their dimension.
"""

import math
from itertools import accumulate

import numpy as np

SIGNATURE_BITS = 192

# Compact record for a vector: a join key back to the full vector, and its signature bits.
SIGNATURE_DTYPE = np.dtype([("key", "<i8"), ("bits", "u1", SIGNATURE_BITS // 8)])


def generate_hyperplanes(dimension: int, seed: int) -> np.ndarray:
    """Return random hyperplane normals with shape ``(dimension, SIGNATURE_BITS)``."""
    return np.random.RandomState([seed, dimension, SIGNATURE_BITS]).standard_normal(
        (dimension, SIGNATURE_BITS)
    )


def build_signatures(
    keys: list[int], unit_vectors: np.ndarray, hyperplanes: np.ndarray
) -> np.ndarray:
    """Build one ``SIGNATURE_DTYPE`` record per vector."""
    signatures = np.empty(len(keys), SIGNATURE_DTYPE)
    signatures["key"], signatures["bits"] = keys, np.packbits(
        unit_vectors @ hyperplanes > 0, axis=1
    )
    return signatures


def compute_hamming_threshold(cosine: float, max_miss_rate: float) -> int:
    """Return the smallest Hamming distance cutoff that meets the false negative rate.

    A pair with similarity ``cosine`` exceeds the cutoff with probability at most ``max_miss_rate``.
    """
    p_flip = math.acos(cosine) / math.pi
    distances = range(SIGNATURE_BITS, 0, -1)
    tail_probs = accumulate(
        math.comb(SIGNATURE_BITS, n) * p_flip**n * (1 - p_flip) ** (SIGNATURE_BITS - n)
        for n in distances
    )
    return next(
        (
            distance
            for distance, prob in zip(distances, tail_probs)
            if prob > max_miss_rate
        ),
        0,
    )


def find_candidate_keys(packed_signatures: bytes, max_distance: int) -> list[int]:
    """Return the keys of signatures within Hamming distance ``max_distance`` of another one."""
    signatures = np.frombuffer(packed_signatures, SIGNATURE_DTYPE)
    signs = 2 * np.unpackbits(signatures["bits"], axis=1).astype("f4") - 1
    is_similar = signs @ signs.T >= SIGNATURE_BITS - 2 * max_distance
    return signatures["key"][is_similar.sum(axis=1) > 1].tolist()
