"""Find similar spans of any length between two excerpts, given their 32-bit shingle hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ROUNDING_TOLERANCE = 1e-6
_COMPARISON_BATCH_SIZE = 2**18


class _Excerpt(NamedTuple):
    """A dictionary-encoded excerpt, with one array element per shingle.

    ``code`` identifies the shingle, ``previous`` is the index of its previous occurrence or -1,
    and ``shared`` is whether it also occurs in the other excerpt.
    """

    code: np.ndarray
    previous: np.ndarray
    shared: np.ndarray

    def distinct(self, start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a span's distinct codes and the offset of each one's first occurrence in it."""
        offsets = np.flatnonzero(self.previous[start : start + size] < start)
        return self.code[start:][offsets], offsets


def find_similar_spans(
    left_hashes: np.ndarray,
    right_hashes: np.ndarray,
    shifts: np.ndarray,
    retained_mask: np.ndarray,
    min_shingles: int,
    min_similarity: float,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, shift at the start) for left spans that are similar to a right span.

    Each left span contains a shingle in ``retained_mask``. Both spans have at least ``min_shingles``
    shingles and matching first and last shingles, but their lengths may differ. Adding a shingle to
    both never lowers their Jaccard similarity, so spans start and end with maximal matching runs.
    Runs are searched at the given shifts and at those that align a shingle with its first
    occurrence in the other excerpt.
    """
    if not retained_mask.any():
        return
    left, right, first_in_right, first_in_left = _encode_excerpts(
        left_hashes, right_hashes
    )
    left_mask = compute_dense_span_mask(
        left.shared, left.previous, min_shingles, min_similarity
    )
    uncovered = np.flatnonzero(left_mask & retained_mask)
    if not len(uncovered):
        return
    region_ids = np.cumsum(~left_mask)
    right_mask = compute_dense_span_mask(
        right.shared, right.previous, min_shingles, min_similarity
    )
    left_mask &= (
        np.bincount(region_ids[uncovered], minlength=region_ids[-1] + 1)[region_ids] > 0
    )
    left_indices = np.flatnonzero(left_mask & left.shared)
    right_indices = np.flatnonzero(right_mask & right.shared)
    shifts = np.concatenate(
        [
            shifts,
            left_indices - first_in_right[left_indices],
            first_in_left[right_indices] - right_indices,
        ]
    )
    shifts = np.flatnonzero(np.bincount(shifts + len(right_hashes))) - len(right_hashes)
    runs = np.hstack(list(_find_matching_runs(left.code, right.code, shifts)))
    runs = runs[:, left_mask[runs[0]] & right_mask[runs[0] - runs[2]]]
    runs = runs[:, np.lexsort((-runs[2], -runs[1], runs[0]))]
    region_pairs = (region_ids[runs[0]] << 32) + np.cumsum(~right_mask)[
        runs[0] - runs[2]
    ]
    for region_pair in np.unique(region_pairs):
        starts, ends, shifts = runs[:, region_pairs == region_pair]
        end_pairs = np.stack([ends, ends - shifts])
        max_end = ends.max()
        for left_start, right_start in zip(starts.tolist(), (starts - shifts).tolist()):
            remaining = uncovered[uncovered.searchsorted(left_start) :]
            if not len(remaining) or remaining[0] >= max_end:
                break
            sizes = end_pairs - [[left_start], [right_start]]
            sizes = sizes[
                :, (ends > remaining[0]) & (sizes >= min_shingles).all(axis=0)
            ]
            if sizes.size and (
                n := _find_longest_similar_length(
                    left, right, left_start, right_start, sizes, min_similarity
                )
            ):
                uncovered = uncovered[
                    (uncovered < left_start) | (uncovered >= left_start + n)
                ]
                yield left_start, left_start + n, left_start - right_start


def compute_dense_span_mask(
    shared: np.ndarray, previous: np.ndarray, min_shingles: int, min_similarity: float
) -> np.ndarray:
    """Flag shingles that could be in a span similar to a text containing the ``shared`` shingles.

    Such a span starts and ends with shared shingles, and enough of its distinct shingles are shared.
    A length-based bound is applied first; it is exact unless shingles have a ``previous``
    occurrence in their own text.
    """
    unshared_counts = np.cumulative_sum(~shared & (previous < 0), include_initial=True)
    slack = (1 - min_similarity) * np.arange(len(unshared_counts)) - unshared_counts
    suffix_max = np.maximum.accumulate(np.where(shared, slack[1:], -np.inf)[::-1])
    indices = np.arange(len(shared))
    ends = len(shared) - np.searchsorted(suffix_max, slack[:-1] - ROUNDING_TOLERANCE)
    ends *= shared & np.diff(shared, prepend=False) & (ends - indices >= min_shingles)
    if (previous >= 0).any():
        max_end = 0
        for start in np.flatnonzero(ends):
            span, ends[start] = slice(start, ends[start]), 0
            if span.stop > max_end:
                weights = (previous[span] < start) * (shared[span] - min_similarity)
                sizes = 1 + np.flatnonzero(
                    shared[span] & (np.cumsum(weights) >= -ROUNDING_TOLERANCE)
                )
                if len(sizes) and sizes[-1] >= min_shingles:
                    max_end = ends[start] = max(max_end, start + sizes[-1])
    return np.maximum.accumulate(ends) > indices


def _encode_excerpts(
    left_hashes: np.ndarray, right_hashes: np.ndarray
) -> tuple[_Excerpt, _Excerpt, np.ndarray, np.ndarray]:
    """Encode both excerpts and find each shared shingle's first index in the other, in one sort."""
    hashes = np.concatenate([left_hashes, right_hashes]).astype(np.int64)
    split = len(left_hashes)
    keys = np.sort(hashes << 32 | np.arange(len(hashes)))
    order = keys & 0xFFFFFFFF
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (keys[1:] ^ keys[:-1]) >> 32 != 0
    codes = np.empty(len(hashes), np.int32)
    previous = np.full(len(hashes), -1)
    codes[order], repeat_indices = np.cumsum(is_new) - 1, np.flatnonzero(~is_new)
    previous[order[repeat_indices]] = order[repeat_indices - 1]
    previous[split:] = np.maximum(previous[split:] - split, -1)
    sides = (codes[:split], previous[:split]), (codes[split:], previous[split:])

    first_indices = np.full((2, len(hashes)), -1)
    for side_first, (side_codes, side_previous) in zip(first_indices, sides):
        side_first[side_codes[side_previous < 0]] = np.flatnonzero(side_previous < 0)
    first_in_right = first_indices[1][codes[:split]]
    first_in_left = first_indices[0][codes[split:]]
    left = _Excerpt(*sides[0], first_in_right >= 0)
    right = _Excerpt(*sides[1], first_in_left >= 0)
    return left, right, first_in_right, first_in_left


def _find_matching_runs(
    left_codes: np.ndarray, right_codes: np.ndarray, shifts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield start, end and shift rows for runs where ``left_codes[i] == right_codes[i - shift]``."""
    # Negative sentinel codes never match, so every run ends within its own row.
    size = len(left_codes) + 1
    left_codes = np.append(left_codes, np.int32(-2))
    padding = np.full(size, -1, np.int32)
    shifted = sliding_window_view(np.concatenate([padding, right_codes, padding]), size)
    batch_rows = max(_COMPARISON_BATCH_SIZE // size, 1)
    for shift_batch in (
        shifts[offset : offset + batch_rows]
        for offset in range(0, len(shifts), batch_rows)
    ):
        is_match = np.append(False, shifted[size - shift_batch] == left_codes)
        row, boundaries = np.divmod(np.flatnonzero(is_match[1:] != is_match[:-1]), size)
        yield np.array([boundaries[::2], boundaries[1::2], shift_batch[row[::2]]])


def _find_longest_similar_length(
    left: _Excerpt,
    right: _Excerpt,
    left_start: int,
    right_start: int,
    sizes: np.ndarray,
    min_similarity: float,
) -> int:
    """Return the largest left size among the ``sizes`` pairs that meet ``min_similarity``, or 0."""
    max_sizes = sizes.max(axis=1)
    left_codes, left_offsets = left.distinct(left_start, max_sizes[0])
    right_codes, right_offsets = right.distinct(right_start, max_sizes[1])
    right_offset_by_code = np.full(len(left.code) + len(right.code), -1, np.int32)
    right_offset_by_code[right_codes] = right_offsets
    match_offsets = right_offset_by_code[left_codes]
    shared_left = left_offsets[match_offsets >= 0]
    shared_right = match_offsets[match_offsets >= 0]
    set_size_sums = left_offsets.searchsorted(sizes[0]) + right_offsets.searchsorted(
        sizes[1]
    )
    left_shared_counts = shared_left.searchsorted(sizes[0])
    max_overlap = np.minimum(
        left_shared_counts, np.sort(shared_right, kind="stable").searchsorted(sizes[1])
    )
    candidates = np.flatnonzero(
        max_overlap / (set_size_sums - max_overlap) >= min_similarity
    )
    for i in candidates[np.argsort(-sizes[0, candidates])]:
        overlap = np.count_nonzero(shared_right[: left_shared_counts[i]] < sizes[1, i])
        if overlap / (set_size_sums[i] - overlap) >= min_similarity:
            return sizes[0, i]
    return 0
