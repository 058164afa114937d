"""Array-backed regression trees: traversal, prediction and serialization."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loadline.operators.features import FEATURES

ROOT = 1
LEAF = -1

# Batch sizes for tree traversal and for cohort detection, respectively.
CHUNK_ROWS = 40_000
COHORT_ROWS = 250_000

# The path through the bitmap-evaluated levels must fit in one byte.
_BITMAP_LEVELS = 8
_MAX_BITMAPS = 4096
# Below this many (sample, tree) pairs, cohort detection costs more than it saves.
_COHORT_VISITS = 16_000


@dataclass(frozen=True, eq=False)
class Trees:
    """Arrays indexed by (tree, node). Samples go to ``left``, or ``left + 1`` above the threshold.

    A leaf's ``left`` points to itself and its threshold is infinite. Unused slots are also leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    prediction: np.ndarray
    depth: int

    @classmethod
    def of_leaves(
        cls, predictions: np.ndarray, max_nodes: int = ROOT + 1, depth: int = 0
    ) -> "Trees":
        """Create one single-leaf tree per prediction, preallocating ``max_nodes`` node slots."""
        shape = len(predictions), max_nodes
        node_indices = np.tile(np.arange(max_nodes), (len(predictions), 1))
        prediction = np.full(shape, predictions[:, None])
        return cls(
            np.full(shape, LEAF, np.int8),
            np.full(shape, np.inf),
            node_indices,
            prediction,
            depth,
        )

    @classmethod
    def joined(cls, ensembles: Sequence["Trees"], new_level_size: int = 0) -> "Trees":
        """Concatenate ensembles, reserving space for another level of ``new_level_size`` nodes."""
        roots = np.concatenate([ensemble.prediction[:, ROOT] for ensemble in ensembles])
        max_nodes = max(ensemble.places for ensemble in ensembles) + new_level_size
        merged = cls.of_leaves(
            roots, max_nodes, max(e.depth for e in ensembles) + bool(new_level_size)
        )
        offset = 0
        for ensemble in ensembles:
            idx = slice(offset, offset + len(ensemble)), slice(ensemble.places)
            merged.feature[idx], merged.threshold[idx] = (
                ensemble.feature,
                ensemble.threshold,
            )
            merged.left[idx], merged.prediction[idx] = (
                ensemble.left,
                ensemble.prediction,
            )
            offset += len(ensemble)
        return merged

    @classmethod
    def read(cls, spark: SparkSession, path: str, features: Sequence[str]) -> "Trees":
        nodes = (
            spark.read.parquet(f"{path}/nodes")
            .toPandas()
            .sort_values(["tree", "node_id"])
        )
        nodes["place"] = ROOT + nodes.groupby("tree").cumcount()
        roots = nodes.prediction[nodes.node_id == ROOT].to_numpy()
        depth = int(nodes.node_id.max()).bit_length() - 1
        trees = cls.of_leaves(roots, nodes.place.max() + 1, depth)
        trees.prediction[nodes.tree, nodes.place] = nodes.prediction
        splits = nodes.dropna(subset="feature")
        idx = splits.tree, splits.place
        trees.feature[idx] = splits.feature.map(features.index)
        trees.threshold[idx] = splits.threshold
        trees.left[idx] = ROOT + 1 + 2 * splits.groupby("tree").cumcount()
        return trees

    def __len__(self) -> int:
        return len(self.feature)

    @property
    def places(self) -> int:
        return self.feature.shape[1]

    @property
    def right(self) -> np.ndarray:
        return self.left + (self.feature != LEAF)

    def cut_at(self, depth: int) -> "Trees":
        """Return a copy of the trees truncated to ``depth``."""
        if depth < 0:
            raise ValueError("Trees cannot be cut at a negative depth")
        truncated = Trees.of_leaves(
            self.prediction[:, ROOT], self.places, min(depth, self.depth)
        )
        idx = np.arange(len(self)), np.full(len(self), ROOT)
        for _ in range(truncated.depth):
            idx = tuple(axis_idx[self.feature[idx] != LEAF] for axis_idx in idx)
            truncated.feature[idx], truncated.threshold[idx] = (
                self.feature[idx],
                self.threshold[idx],
            )
            truncated.left[idx] = self.left[idx]
            idx = idx[0].repeat(2), np.add.outer(self.left[idx], [0, 1]).ravel()
            truncated.prediction[idx] = self.prediction[idx]
        return truncated

    def write(
        self, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> None:
        self.nodes(spark, features).coalesce(1).write.parquet(f"{path}/nodes")

    def nodes(
        self, spark: SparkSession, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Return one row per node. Node k has children 2k and 2k + 1; a leaf's feature is null."""
        tree = np.arange(len(self))
        node_idx = np.full_like(tree, ROOT)
        node_id = np.full_like(tree, ROOT)
        levels = []
        while len(tree):
            is_leaf = self.feature[tree, node_idx] == LEAF
            feature = pa.array(self.feature[tree, node_idx], mask=is_leaf)
            columns = {
                "feature": pa.array(features).take(feature),
                "threshold": pa.array(self.threshold[tree, node_idx], mask=is_leaf),
                "prediction": self.prediction[tree, node_idx],
            }
            levels.append(pa.table({"tree": tree, "node_id": node_id, **columns}))
            node_idx = np.add.outer(self.left[tree, node_idx][~is_leaf], [0, 1]).ravel()
            node_id = np.add.outer(2 * node_id[~is_leaf], [0, 1]).ravel()
            tree = tree[~is_leaf].repeat(2)
        return spark.createDataFrame(pa.concat_tables(levels))

    def cohorts(
        self, x: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return cohorts as (sample indices, leaf per tree) pairs, plus the remaining samples.

        A cohort is a large group of samples that reach the same leaf in every tree. Trees trained
        on more data agree more closely, which results in fewer cohorts.
        """
        tree = np.arange(len(self))
        limit = np.full(len(x), np.inf)
        stack = [(np.arange(x.shape[1]), np.full_like(tree, ROOT), -limit, limit)]
        cohorts, remaining = [], [np.empty(0, np.intp)]
        while stack:
            rows, node, low, high = stack.pop()
            if len(rows) * len(self) < _COHORT_VISITS:
                remaining.append(rows)
                continue
            feature = self.feature[tree, node]
            threshold = self.threshold[tree, node]
            all_above = low[feature] >= threshold
            may_split = ~all_above & (high[feature] > threshold)
            next_node = np.where(may_split, node, self.left[tree, node] + all_above)
            if (next_node != node).any():
                stack.append((rows, next_node, low, high))
            elif may_split.any():
                split_tree = np.where(may_split, node, self.places).argmin()
                feature_mask = np.arange(len(x)) == feature[split_tree]
                split_value = threshold[split_tree]
                is_above = x[feature[split_tree]].take(rows) > split_value
                stack.append(
                    (
                        rows.compress(~is_above),
                        node,
                        low,
                        np.where(feature_mask, split_value, high),
                    )
                )
                stack.append(
                    (
                        rows.compress(is_above),
                        node,
                        np.where(feature_mask, split_value, low),
                        high,
                    )
                )
            else:
                cohorts.append((rows, node))
        return cohorts, np.concatenate(remaining)

    def vote(self, features: Column) -> Column:
        """Return the mean prediction of all trees for a feature array column without nulls."""
        router = Router(self)

        @arrow_udf("double")
        def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for group in group_batches(batches, COHORT_ROWS):
                predictions = self._votes(
                    np.hstack([to_feature_matrix(batch) for batch in group]), router
                )
                yield from map(
                    pa.array, np.split(predictions, np.cumsum([*map(len, group)])[:-1])
                )

        return vote(features)

    def _votes(self, x: np.ndarray, router: "Router") -> np.ndarray:
        (cohorts, remaining), prediction, total = (
            self.cohorts(x),
            self.prediction,
            np.empty(x.shape[1]),
        )
        for cohort_rows, leaf in cohorts:
            # cumsum adds in tree order, so a prediction is identical inside and outside a cohort.
            total[cohort_rows] = prediction[np.arange(len(self)), leaf].cumsum()[-1]
        for start in range(0, len(remaining), CHUNK_ROWS):
            chunk = remaining[start : start + CHUNK_ROWS]
            find_leaves, rows = router.over(x.take(chunk, axis=1)), np.arange(
                len(chunk)
            )
            total[chunk] = sum(
                values.take(find_leaves(tree, rows))
                for tree, values in enumerate(prediction)
            )
        return (total / len(self)).clip(prediction.min(), prediction.max())


class Router:
    """Routes samples to their leaf nodes.

    Trees share many split conditions, so each is evaluated once and cached as a bitmap. The upper
    levels use these bitmaps to route all samples at once; deeper levels are traversed node by node.
    """

    def __init__(self, trees: Trees) -> None:
        thresholds, ranks = np.unique(trees.threshold, return_inverse=True)
        split_codes = ranks * len(FEATURES) + np.maximum(trees.feature, 0)
        tree = np.arange(len(trees))[:, None]
        node_idx = np.full((len(trees), 1), ROOT)
        bitmap_codes, levels = np.empty(0, np.intp), []
        for _ in range(min(trees.depth, _BITMAP_LEVELS)):
            if (
                len(
                    merged_codes := np.union1d(
                        bitmap_codes, split_codes[tree, node_idx]
                    )
                )
                > _MAX_BITMAPS
            ):
                break
            levels.append(split_codes[tree, node_idx])
            bitmap_codes, node_idx = merged_codes, np.hstack(
                [trees.left[tree, node_idx], trees.right[tree, node_idx]]
            )
        self._trees, self._path_ends = trees, node_idx
        self._tests = list(
            zip(bitmap_codes % len(FEATURES), thresholds[bitmap_codes // len(FEATURES)])
        )
        self._tests_by_level = [bitmap_codes.searchsorted(level) for level in levels]

    def over(self, x: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
        """Given a (feature, sample) matrix, return a function from (tree, samples) to leaves."""
        trees = self._trees
        levels = self._tests_by_level
        num_samples = x.shape[1]
        flat = x.ravel()
        split_bitmaps = np.array(
            [np.packbits(x[feature] > threshold) for feature, threshold in self._tests]
        )
        node_bitmaps = np.empty((2 ** len(levels), (num_samples + 7) // 8), np.uint8)

        def find_leaves(tree: int, rows: np.ndarray) -> np.ndarray:
            node_bitmaps[0], path = 255, np.zeros(num_samples, np.uint8)
            for level in levels:
                size = level.shape[1]
                left = node_bitmaps[:size]
                right = node_bitmaps[size : 2 * size]
                split_bitmaps.take(level[tree], axis=0, out=right, mode="clip")
                right &= left
                left ^= right
                path += np.unpackbits(
                    np.bitwise_or.reduce(right), count=num_samples
                ) * np.uint8(size)
            node = self._path_ends[tree].take(path.take(rows))
            offsets = trees.feature[tree] * np.intp(num_samples)
            for _ in range(trees.depth - len(levels)):
                is_above = flat.take(offsets.take(node) + rows) > trees.threshold[
                    tree
                ].take(node)
                node = trees.left[tree].take(node) + is_above
            return node

        return find_leaves


def group_batches(batches: Iterator, min_rows: int) -> Iterator[list]:
    """Group consecutive batches into lists of at least ``min_rows`` rows, except for the last."""
    for batch in batches:
        group = [batch]
        while (
            sum(map(len, group)) < min_rows
            and (next_batch := next(batches, None)) is not None
        ):
            group.append(next_batch)
        yield group


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert feature arrays to a finite (feature, sample) matrix. NaN is largest, as in Spark."""
    x = features.flatten().to_numpy().reshape(-1, len(FEATURES)).T.copy()
    max_value = np.finfo(x.dtype).max
    return np.fmax(np.fmin(x, max_value, out=x), -max_value, out=x)
