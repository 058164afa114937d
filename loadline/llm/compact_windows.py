"""Compact windows: group the passages of each text by min-hash, vectorised over a batch of texts.

A passage is a fixed number of consecutive shingles, identified by its start offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadline.llm.arrays import encode_words, ranges, splitmix64, start_offsets


@dataclass(frozen=True)
class PassageSearchConfig:
    """MinHash LSH settings for finding near-duplicate passages.

    Passages of at least ``words`` words are near-duplicates if the Jaccard similarity of their
    shingles is at least ``similarity``. A pair becomes a candidate if all ``hashes_per_band``
    min-hashes match in any of the ``bands`` bands. With the defaults, this holds for 99.8% of the
    pairs exactly at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 6
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words < self.words < 2**15:
            raise ValueError("Need 0 < shingle_words < words < 32768")
        if min(self.bands, self.hashes_per_band) < 1:
            raise ValueError("Need at least one band of at least one hash")

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """Number of shingles compared on each side of a candidate match between two texts."""
        return 2 * self.shingles


class Windows(NamedTuple):
    """Passages starting in [``first``, ``end``) that share a ``signature``, located at ``root``."""

    signature: np.ndarray
    root: np.ndarray
    first: np.ndarray
    end: np.ndarray


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word-shingle hashes of all texts and the shingle count per text."""
    vocabulary, codes, lengths = encode_words(texts)
    word_hashes = vocabulary[codes]
    hashes = word_hashes.copy()
    for offset in range(1, shingle_words):
        hashes[:-offset] = hashes[:-offset] * 0x9E3779B97F4A7C15 + word_hashes[offset:]
    counts = np.maximum(lengths - shingle_words + 1, 0)
    return splitmix64(hashes[ranges(start_offsets(lengths), counts)]), counts


def band_windows(
    shingles: np.ndarray, lengths: np.ndarray, config: PassageSearchConfig
) -> Iterator[Windows]:
    """Yield, for each band, the intersections of the windows of all its hash functions."""
    num_hashes = config.bands * config.hashes_per_band
    multipliers = splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1
    for band in multipliers.reshape(config.bands, -1):
        windows_per_hash = [
            _compute_windows(shingles * multiplier, lengths, config.shingles)
            for multiplier in band
        ]
        first = np.sort(
            np.concatenate([windows.first for windows in windows_per_hash]),
            kind="stable",
        )
        first = first[np.diff(first, prepend=-1) > 0]
        enclosing = [
            (windows, np.searchsorted(windows.first, first, side="right") - 1)
            for windows in windows_per_hash
        ]
        yield Windows(
            sum(windows.signature[indices] for windows, indices in enclosing),
            windows_per_hash[0].root[enclosing[0][1]],
            first,
            np.min([windows.end[indices] for windows, indices in enclosing], axis=0),
        )


def _compute_windows(hashes: np.ndarray, lengths: np.ndarray, width: int) -> Windows:
    """Return the windows of one hash function in text order. Each passage is in exactly one."""
    nodes = cartesian_nodes((hashes >> 32).astype(np.uint32), lengths, width)
    left, root, right = nodes[:, np.argsort(nodes[1], kind="stable")]
    first = np.maximum(left, root - width + 1)
    end = np.minimum(root, right - width) + 1
    return Windows(splitmix64(hashes[root]), root, first, end)


def cartesian_nodes(
    values: np.ndarray, lengths: np.ndarray, min_size: int
) -> np.ndarray:
    """Return the rows left, root and right for all subtrees of at least ``min_size`` (>= 2) values.

    A text's Cartesian tree has its minimum at the root, with the values on either side forming the
    left and right subtrees. Every range within [left, right) that contains the root therefore has
    the root as its min-hash. All trees are built together, one level at a time. Equal values form
    a right-leaning chain, which is split in one step so that repetitive text does not add depth.
    """
    positions, ends = _find_candidate_roots(values, min_size), np.cumsum(lengths)
    text_indices = np.searchsorted(ends, positions, side="right")
    values, left, right = (
        values[positions],
        (ends - lengths)[text_indices],
        ends[text_indices],
    )
    nodes, pending = [np.empty((3, 0), np.int64)], np.flatnonzero(
        right - left >= min_size
    )
    while len(pending):
        values, positions, left, right = (
            arr[pending] for arr in (values, positions, left, right)
        )
        starts = np.flatnonzero(np.diff(left, prepend=-1))
        sizes = np.diff(starts, append=len(left))
        is_root = values == np.minimum.reduceat(values, starts).repeat(sizes)
        left[1:] = np.maximum(
            left[1:], np.maximum.accumulate((positions + 1) * is_root)[:-1]
        )
        roots = np.flatnonzero(is_root & (right - left >= min_size))
        nodes.append(np.stack([left[roots], positions[roots], right[roots]]))
        right = np.minimum.accumulate(np.where(is_root, positions, right)[::-1])[::-1]
        pending = np.flatnonzero(~is_root & (right - left >= min_size))
    return np.concatenate(nodes, axis=1)


def find_overlaps(
    group: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
    weight: np.ndarray | int,
    min_weight: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return maximal (group, first, end) ranges where total interval weight is >= ``min_weight``."""
    weight = np.broadcast_to(weight, len(group))
    group_offset = group.astype(np.int64) << 32
    endpoints, inverse = np.unique(
        np.concatenate([group_offset + first, group_offset + end]), return_inverse=True
    )
    meets_threshold = (
        np.bincount(inverse, np.concatenate([weight, -weight])).cumsum() >= min_weight
    )
    groups, boundaries = np.divmod(
        endpoints[np.diff(meets_threshold, prepend=False)], 1 << 32
    )
    return (
        groups[::2],
        boundaries[::2].astype(np.int32),
        boundaries[1::2].astype(np.int32),
    )


def passage_sums(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Sum each passage's values modulo 2 ** 64. For shingle hashes, this is the passage hash."""
    prefix_sums = np.cumulative_sum(values, dtype=np.uint64, include_initial=True)
    return prefix_sums[starts + width] - prefix_sums[starts]


def _find_candidate_roots(values: np.ndarray, min_size: int) -> np.ndarray:
    """Return the positions that hold the minimum of some sliding window of ``min_size`` values.

    Only these few positions can have a subtree of that size.
    """
    minima = np.pad(_sliding_extreme(np.minimum, values, min_size), min_size - 1)
    return np.flatnonzero(
        values == _sliding_extreme(np.maximum, minima, min_size)[: len(values)]
    )


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeated doubling."""
    covered = 1
    while step := min(covered, width - covered):
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
