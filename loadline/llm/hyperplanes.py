"""Random-hyperplane locality-sensitive hashing (Charikar, 2002) for batches of vectors.

A vector's sketch records which side of each hyperplane it lies on. Two vectors at angle t differ in
any given bit with probability t / pi. Each hash table uses the subset of bits selected by its mask.
"""

import math
from dataclasses import dataclass

import numpy as np

PLANES = 256
WORDS = PLANES // 64

# Fraction of the false-negative budget used for the Hamming distance filter on full sketches.
_SCREENING_SHARE = 0.01


@dataclass(frozen=True)
class SignTables:
    """LSH tables. Candidate pairs match under a mask and differ in at most ``distance`` bits."""

    masks: np.ndarray
    distance: int

    @classmethod
    def for_recall(
        cls, cosine: float, recall: float, bits: int, seed: int
    ) -> "SignTables":
        """Build the fewest tables of ``bits`` bits that reach ``recall`` for pairs at ``cosine``."""
        flip_prob = math.acos(cosine) / math.pi
        max_miss_rate = 1 - recall
        distances = range(PLANES + 1)
        distance_pmf = np.array(
            [
                math.comb(PLANES, d) * flip_prob**d * (1 - flip_prob) ** (PLANES - d)
                for d in distances
            ]
        )
        miss_prob = np.array(
            [
                1 - math.comb(PLANES - d, bits) / math.comb(PLANES, bits)
                for d in distances
            ]
        )
        max_distance = int(
            np.searchsorted(distance_pmf.cumsum(), 1 - max_miss_rate * _SCREENING_SHARE)
        )
        miss_prob[max_distance + 1 :], num_tables = 1, 1
        while distance_pmf @ miss_prob**num_tables > max_miss_rate:
            num_tables += 1
        mask_bits = np.tile(np.arange(PLANES) < bits, (num_tables, 1))
        return cls(
            _pack_bits(np.random.default_rng(seed).permuted(mask_bits, axis=1)),
            max_distance,
        )

    def new_pairs(
        self, table_idx: int, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bucket's candidate pairs within ``pair_mask`` that no earlier table produced."""
        distances = np.zeros(pair_mask.shape, np.uint16)
        for word in range(WORDS):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        left_idx, right_idx = np.nonzero(pair_mask & (distances <= self.distance))
        diff_bits = left[left_idx] ^ right[right_idx]
        for mask in self.masks[:table_idx]:
            if not len(left_idx):
                break
            is_new = (diff_bits & mask).any(axis=1)
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
            diff_bits = diff_bits[is_new]
        return left_idx, right_idx


def sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return the sketch of each row of ``vectors``, packed into WORDS unsigned integers."""
    dims = vectors.shape[1]
    planes = np.random.default_rng([seed, dims]).standard_normal((dims, PLANES))
    return _pack_bits(vectors @ planes > 0)


def rescaled(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale each row to avoid overflow and underflow when squaring.

    The scale factor is a power of two, so no precision is lost.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    squared_norms = np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
    return left @ right.T / np.sqrt(squared_norms)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
