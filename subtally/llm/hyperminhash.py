"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with a compact floating-point encoding.

The top eight bits of a hash select one of 256 buckets. Each bucket's minimum remainder is stored in
a 16-bit register as its leading-zero count (five bits) and the ten bits after its first set bit.
To support LSH banding of short texts, sketches are densified: each empty bucket derives its value
from a non-empty one, chosen in a fixed random order. The register's top bit flags densified values.
"""

import numpy as np

from subtally.llm.hashing import mix64

BUCKETS = 256
REGISTER_BYTES = 2
MANTISSA_BITS = 10
MAX_ZEROS = 31
REMAINDER_BITS = 52
DENSIFIED_FLAG = 1 << 15

# A pair is pruned only if its estimate is this many standard deviations below the threshold.
CONFIDENCE_Z_SCORE = 4.5


def build_densification_order() -> np.ndarray:
    """Build a [source, target] table of source bucket ranks, with the source in the low byte."""
    priorities = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(priorities, 0)
    ranks = priorities.argsort(axis=0).argsort(axis=0)
    return (ranks * BUCKETS + np.arange(BUCKETS)[:, None]).astype(np.uint16)


def build_sketch(hashes: np.ndarray, densification_order: np.ndarray) -> bytes:
    """Build a set's sketch from ascending 64-bit hashes and :func:`build_densification_order`."""
    buckets = (hashes >> np.uint64(56)).astype(np.intp)
    is_bucket_min = np.concatenate(([True], buckets[1:] != buckets[:-1]))
    filled_buckets = buckets[is_bucket_min]
    remainders = ((hashes[is_bucket_min] << np.uint64(8)) >> np.uint64(12)).astype(
        np.int64
    )
    zeros = np.minimum(REMAINDER_BITS - np.frexp(remainders)[1], MAX_ZEROS)
    mantissas = (
        remainders >> (REMAINDER_BITS - 1 - MANTISSA_BITS - zeros)
    ) % 2**MANTISSA_BITS
    raw_registers = np.zeros(BUCKETS, np.int64)
    raw_registers[filled_buckets] = zeros * 2**MANTISSA_BITS + mantissas

    sources = densification_order[filled_buckets].min(axis=0) % BUCKETS
    densified = (raw_registers[sources] * BUCKETS + sources) * BUCKETS + np.arange(
        BUCKETS
    )
    registers = mix64(densified.astype(np.uint64)).astype("<u2") | DENSIFIED_FLAG
    registers[filled_buckets] = raw_registers[filled_buckets]
    return registers.tobytes()


def deserialize_sketches(sketches: list[bytes]) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of registers per sketch."""
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, BUCKETS)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between unrelated sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. This integrates the product of
    the two densities over each leading-zero range, scaled by that range's mantissa step width.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_bounds = 2.0 ** -np.arange(1, MAX_ZEROS + 2)
    survival = np.exp(-(rate + other_rates) * lower_bounds)
    per_range = (
        rate
        * other_rates
        / (rate + other_rates)
        * (survival - survival**2)
        * lower_bounds
        / 2**MANTISSA_BITS
    )
    return BUCKETS * per_range.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and used bucket count for each other set."""
    is_filled = registers < DENSIFIED_FLAG
    num_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    num_buckets = np.count_nonzero(
        (other_registers < DENSIFIED_FLAG) | is_filled, axis=1
    )
    collisions = expected_collisions(size, other_sizes)
    return (num_matches - collisions) / (num_buckets - collisions), num_buckets


def may_reach_threshold(
    threshold: float,
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Check whether each estimate is consistent with a true similarity of at least ``threshold``.

    The buckets sample the union without replacement, so small sets have tighter confidence bounds.
    """
    estimate, num_buckets = estimate_jaccard(
        registers, size, other_registers, other_sizes
    )
    unsampled_fraction = np.maximum(
        1 - num_buckets * (1 + threshold) / (size + other_sizes), 0
    )
    std_dev = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / num_buckets)
    return estimate >= threshold - CONFIDENCE_Z_SCORE * std_dev - 1 / num_buckets
