"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Qin et al., "GPH: Similarity Search in Hamming Space" (2018): split the bits into m parts and give
each a threshold of at least -1, summing to d - m + 1. Two fingerprints within distance d are then
within the threshold in at least one part. Any such allocation is correct, so each fingerprint uses
the one with the fewest estimated candidates, skipping (-1) parts where it falls in a hot bucket.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, xxhash64

from loadline.llm.arrays import bounded_slices, ranges, split_lists
from loadline.llm.rows import collect_in_chunks
from loadline.operators.components import label_local_components
from loadline.workspace import materialize

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64

_TILE_SIZE = 512
_PAIR_BATCH_SIZE = 2**20
_HISTOGRAM_BITS = 16


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, split into pieces that each have a histogram of their values."""

    pieces: list[list[int]]
    histograms: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for piece in self.pieces for bit in piece]

    @property
    def entropy(self) -> float:
        """Collision entropy in bits: how well this part distinguishes two random fingerprints."""
        distributions = (
            histogram / max(histogram.sum(), 1) for histogram in self.histograms
        )
        return -sum(math.log2(probs @ probs or 1) for probs in distributions)

    def candidates(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate candidate counts for radii 0 to ``distance``, assuming independent pieces."""
        total = self.histograms[0].sum()
        counts_by_distance = np.zeros((distance + 1, len(fingerprints)))
        counts_by_distance[0] = total
        for piece, histogram in zip(self.pieces, self.histograms):
            probs = _sum_by_distance(histogram / max(total, 1), distance)[
                :, _extract_bits(fingerprints, piece)
            ]
            counts_by_distance = np.stack(
                [
                    (counts_by_distance[: d + 1] * probs[d::-1]).sum(axis=0)
                    for d in range(distance + 1)
                ]
            )
        return counts_by_distance.cumsum(axis=0)


def hamming_links(
    fingerprints: DataFrame, distance: int, part_count: int | None = None
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``distance`` bits.

    ``fingerprints`` is a materialized table of distinct, non-null ``fingerprint`` values. Hot
    buckets are split into tiles verified in different tasks, and each task emits a spanning forest
    of the pairs it found. ``part_count`` affects only the cost, and by default minimizes it.
    """
    parts = _fit_bit_partitions(fingerprints, part_count or distance + 1)
    entropy = sum(part.entropy for part in parts) / 64
    part_count = part_count or best_part_count(
        parts[0].histograms[0].sum(), distance, entropy
    )
    if part_count != len(parts):
        parts = _fit_bit_partitions(fingerprints, part_count)
    masked = array(*(col("fingerprint").bitwiseAND(_mask(part.bits)) for part in parts))
    index = fingerprints.select(posexplode(masked), "fingerprint").toDF(
        "part", "bucket", "b"
    )
    probe_fn = functools.partial(_generate_probes, parts=parts, distance=distance)
    probes = materialize(
        fingerprints.mapInArrow(probe_fn, "part int, bucket long, a long")
    )
    join_keys = ["part", "bucket"]
    # A retried task may pick a different forest, so materialize the edges before any shuffle.
    return materialize(
        collect_in_chunks(probes, join_keys, "a", _TILE_SIZE)
        .join(collect_in_chunks(index, join_keys, "b", _TILE_SIZE), join_keys)
        .filter((F.size("a") > 1) | (col("a") != col("b")))
        .select("a", "b")
        .repartition(xxhash64("a", "b"))
        .mapInArrow(
            functools.partial(_verify_candidates, distance=distance), "a long, b long"
        )
    )


def best_part_count(
    fingerprint_count: float, distance: int, entropy: float = 1.0
) -> int:
    """Return the number of parts with the lowest estimated search cost.

    Many narrow parts need fewer probes, while wide parts keep buckets small. Bucket size matters
    for large tables and for skewed ones, which have low ``entropy`` per bit.
    """

    def estimate_cost(part_count: int) -> float:
        width = 64 // part_count
        budgets = (
            len(chunk) for chunk in np.array_split(range(distance + 1), part_count)
        )
        probe_count = sum(_ball_size(width, budget - 1) for budget in budgets)
        return probe_count * (PROBE_COST + fingerprint_count / 2 ** (width * entropy))

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, group_count: int) -> list[list[int]]:
    """Build evenly sized groups by greedily adding the most correlated unassigned bit to each.

    Correlated bits put the same fingerprints in hot buckets, so grouping them leaves those
    fingerprints only one part to skip.
    """
    abs_correlation = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned = list(range(len(abs_correlation)))
    groups = []
    for slots in np.array_split(unassigned, group_count):
        group: list[int] = []
        for _ in slots:
            affinity = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(affinity.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per part and fingerprint using dynamic programming.

    ``costs[part, threshold + 1, fingerprint]`` covers the thresholds from -1 to the distance.
    """
    parts, n_budgets, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    allocation = np.zeros((parts, n_fingerprints), int)
    allocation[0] = n_budgets - 1
    for part in range(parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(n_fingerprints)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _fit_bit_partitions(fingerprints: DataFrame, part_count: int) -> list[BitPartition]:
    def compute_moments(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [values[:, None] >> np.arange(64) & 1, np.ones(len(values))]
        )
        return (bits.T @ bits).ravel()

    sums = _sum_counts(fingerprints, compute_moments, 65 * 65).reshape(65, 65)
    means = sums / max(sums[64, 64], 1)
    covariance = means[:64, :64] - np.outer(means[64, :64], means[64, :64])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    layout = [
        [
            bits[start : start + _HISTOGRAM_BITS]
            for start in range(0, len(bits), _HISTOGRAM_BITS)
        ]
        for bits in group_bits(covariance / np.outer(stddev, stddev), part_count)
    ]
    pieces = [piece for part in layout for piece in part]
    sizes = [2 ** len(piece) for piece in pieces]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        piece_counts = (
            np.bincount(_extract_bits(values, p), minlength=n)
            for p, n in zip(pieces, sizes)
        )
        return np.concatenate(list(piece_counts))

    histograms = iter(
        np.split(
            _sum_counts(fingerprints, compute_histograms, sum(sizes)), np.cumsum(sizes)
        )
    )
    return [BitPartition(part, [next(histograms) for _ in part]) for part in layout]


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a vector of ``size`` counts over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size),
        )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "n": sums[cells]})

    cells = (
        fingerprints.mapInArrow(sum_partition, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), minlength=size)


def _generate_probes(
    batches: Iterator[pa.RecordBatch], parts: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the buckets to probe for each fingerprint."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        costs = np.zeros((len(parts), distance + 2, len(fingerprints)))
        for cost, part in zip(costs, parts):
            lookups = [
                [_ball_size(len(part.bits), radius)] for radius in range(distance + 1)
            ]
            cost[1:] = PROBE_COST * np.array(lookups) + part.candidates(
                fingerprints, distance
            )
        for part_id, thresholds in enumerate(allocate_thresholds(costs)):
            bits = parts[part_id].bits
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _mask(flipped_bits)
                        for flipped_bits in itertools.combinations(bits, radius)
                    ]
                )
                queries = fingerprints[thresholds >= radius]
                for chunk in bounded_slices(
                    np.full(len(queries), len(flip_masks)), _PAIR_BATCH_SIZE
                ):
                    buckets = (
                        (queries[chunk, None] & _mask(bits)) ^ flip_masks
                    ).ravel()
                    part_ids = np.full(len(buckets), part_id, np.int32)
                    yield pa.record_batch(
                        {
                            "part": part_ids,
                            "bucket": buckets,
                            "a": queries[chunk].repeat(len(flip_masks)),
                        }
                    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (queries, query_counts), (candidates, candidate_counts) = map(
            split_lists, batch.columns
        )
        counts = candidate_counts.repeat(query_counts)
        starts = candidate_counts.cumsum().repeat(query_counts) - counts
        for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
            a = queries[chunk].repeat(counts[chunk])
            b = candidates[ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= distance) & (
                a != b
            )
            nodes, endpoints = np.unique(
                [a[is_match], b[is_match]], return_inverse=True
            )
            roots = nodes[label_local_components(*endpoints.reshape(2, -1), len(nodes))]
            is_child = roots != nodes
            yield pa.record_batch({"a": roots[is_child], "b": nodes[is_child]})


def _sum_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return ``result[d, value]``, the histogram's sum at Hamming distance d from ``value``."""
    table = np.zeros((distance + 1, len(histogram)))
    table[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1].take(values ^ 1 << bit, axis=1)
    return table


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flipped) for flipped in range(radius + 1))
