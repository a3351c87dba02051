"""Locality-sensitive filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a spherical cap: the unit vectors whose inner product with its direction is at least a
threshold (``height``). Similar vectors tend to lie in the same caps. A code has a few *subcodes* of
random Gaussian codewords, and its directions are all sums of one codeword from each. So
``words ** subcodes`` filters cost only ``words * subcodes`` inner products, and the caps containing
a vector can be enumerated directly.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

MAX_WORDS = 256
MAX_CAP_SHARE = 1 / 64

# On average, a vector passes about this many filters per code.
FILTERS_PER_CODE = 1.5
CALIBRATION_PAIRS = 4_000


class CapFilters(NamedTuple):
    """Independent product codes, with codewords generated from the seed for any dimension."""

    codes: int
    subcodes: int
    words: int
    height: float
    seed: int

    def codebooks(self, dimension: int) -> np.ndarray:
        """Generate the codewords, indexed by code, subcode, word and component."""
        shape = (self.codes, self.subcodes, self.words, dimension)
        return (
            np.random.RandomState([self.seed, dimension])
            .standard_normal(shape)
            .astype("f4")
        )

    def passed(
        self, unit_vectors: np.ndarray, codebooks: np.ndarray
    ) -> list[np.ndarray]:
        """Return the IDs of all filters that each unit vector passes, in ascending order."""
        vector_ids = []
        filter_ids = []
        unit_vectors = unit_vectors.astype("f4")
        for code, codebook in enumerate(codebooks):
            vector_idx, direction = list_decode(
                np.tensordot(unit_vectors, codebook, (1, 2)), self.height
            )
            vector_ids.append(vector_idx)
            filter_ids.append(code * self.words**self.subcodes + direction)
        vector_ids = np.concatenate(vector_ids)
        filter_ids = np.concatenate(filter_ids)
        end_offsets = np.bincount(vector_ids, minlength=len(unit_vectors)).cumsum()
        return np.split(
            filter_ids[np.argsort(vector_ids, kind="stable")], end_offsets[:-1]
        )


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all (vector, direction) pairs with a total score of at least ``height``.

    ``scores`` is indexed by vector, subcode and word. A partial candidate is pruned once the best
    remaining codewords cannot reach the threshold, so each one expanded yields at least one result.
    """
    num_vectors, num_subcodes, num_words = scores.shape
    max_scores = scores.max(axis=2)
    vector_idx = np.arange(num_vectors)
    direction = np.zeros(num_vectors, np.int64)
    total = np.zeros(num_vectors)
    for subcode in range(num_subcodes):
        required_score = (
            height
            - total
            - max_scores[vector_idx, subcode + 1 :].sum(axis=1, dtype=float)
        )
        candidate, word = np.nonzero(
            scores[vector_idx, subcode] >= required_score[:, None]
        )
        vector_idx = vector_idx[candidate]
        direction = direction[candidate] * num_words + word
        total = total[candidate] + scores[vector_idx, subcode, word]
    return vector_idx, direction


def design_filters(
    cap_share: float, cosine: float, recall: float, seed: int = 0
) -> CapFilters:
    """Choose filter parameters that achieve ``recall`` for pairs with similarity ``cosine``.

    Each cap covers about ``cap_share`` of the sphere. Regardless of the data, the scores of such a
    pair are Gaussians with correlation ``cosine``. Sampling them estimates the collision
    probability for one code, which determines how many codes are needed.
    """
    cap_share = min(cap_share, MAX_CAP_SHARE)
    num_directions = FILTERS_PER_CODE / cap_share
    num_subcodes = max(2, math.ceil(math.log(num_directions, MAX_WORDS)))
    num_words = math.ceil(num_directions ** (1 / num_subcodes))
    height = -NormalDist().inv_cdf(cap_share) * math.sqrt(num_subcodes)

    shape = (2, CALIBRATION_PAIRS, num_subcodes, num_words)
    left_scores, noise = np.random.RandomState(seed).standard_normal(shape)
    right_scores = cosine * left_scores + math.sqrt(1 - cosine**2) * noise
    passed = [
        set(zip(*list_decode(scores, height))) for scores in (left_scores, right_scores)
    ]
    num_collisions = len({pair for pair, _ in passed[0] & passed[1]})
    # Subtract two standard errors from the estimate, so that sampling noise does not reduce recall.
    collision_prob = (
        max(num_collisions - 2 * math.sqrt(num_collisions), 1) / CALIBRATION_PAIRS
    )
    num_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    return CapFilters(num_codes, num_subcodes, num_words, height, seed)
