"""Random forest regressor that predicts capacity from a single day's ten features.

Each tree is trained on its own bootstrap sample of the full dataset. Splits maximise the reduction
in squared error across all features, using quantile bin edges as candidate thresholds.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from loadline.frames import create_small_df
from loadline.models.growing import find_bins, grow_between_bins, stirs_for, with_lots
from loadline.models.store import ModelNotFoundError, ModelStore
from loadline.models.trees import Trees
from loadline.operators.features import FEATURES, TARGET
from loadline.operators.sampling import SEED
from loadline.session import parallelism

NAME = "forest"
TREES = 200
MAX_DEPTH = 8
BINS = 32

_DEPTH_LIMIT = 30
_FIRST_PARTITION_ROWS = 16_384
_PARTITIONS_PER_CORE = 6


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest. If the training set was empty, it has no trees and predicts null."""

    name = NAME

    features: tuple[str, ...] = FEATURES
    grown: Trees | None = None
    shares: tuple[float, ...] = (0.0,) * len(FEATURES)

    @property
    def is_trained(self) -> bool:
        return self.grown is not None

    @property
    def trees(self) -> int:
        return len(self.grown) if self.is_trained else 0

    def predict(
        self, df: DataFrame, output_col: str, depth: int = _DEPTH_LIMIT
    ) -> DataFrame:
        """Add a column with the mean prediction of all trees, each truncated to ``depth``."""
        if not self.is_trained:
            return df.withColumn(output_col, lit(None).cast("double"))
        return df.withColumn(
            output_col, self.grown.cut_at(depth).vote(_as_array(self.features))
        )

    def importances(self) -> list[float]:
        """Return each feature's share of the squared error reduction; all 0 without splits."""
        return list(self.shares)

    def save(self, store: ModelStore) -> None:
        def write_nodes(path: str) -> None:
            if self.is_trained:
                self.grown.write(store.spark, path, self.features)

        manifest = {
            "features": self.features,
            "importances": self.shares,
            "trees": self.trees,
        }
        store.save(NAME, manifest, write_nodes)


def load_forest(store: ModelStore) -> Forest:
    path, manifest = store.get(NAME)
    if "trees" not in manifest:
        raise ModelNotFoundError(
            f"The forest in {path} has an earlier format; train it again"
        )
    features = tuple(manifest["features"])
    fitted_trees = (
        Trees.read(store.spark, path, features) if manifest["trees"] else None
    )
    return Forest(features, fitted_trees, tuple(manifest["importances"]))


def feature_importances(store: ModelStore) -> DataFrame:
    """Return the saved forest's feature importances, in the model's feature order."""
    manifest = store.get(NAME).manifest
    rows = [
        {
            "feature_no": index + 1,
            "feature": name,
            "importance": manifest["importances"][index],
        }
        for index, name in enumerate(manifest["features"])
    ]
    return create_small_df(
        store.spark, "feature_no int, feature string, importance double", rows
    )


def fit_forest(
    samples: DataFrame,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    bins: int = BINS,
    seed: int = SEED,
) -> Forest:
    """Fit a forest on materialized, non-null samples. The result is deterministic on any cluster.

    Features are split only at the edges of ``bins`` quantile bins; more bins are finer but slower.
    """
    row_count, target_sum = samples.agg(count("*"), F.sum(TARGET)).first()
    if row_count == 0 or trees < 1:
        return Forest()
    if bins < 2 or not 0 <= max_depth <= _DEPTH_LIMIT:
        raise ValueError(
            f"A forest needs two bins or more, and a depth from 0 to {_DEPTH_LIMIT}"
        )
    train = limit_partitions(with_lots(samples, _as_array(FEATURES)), row_count)
    feature_bins = find_bins(train, row_count, partial(_compute_bin_edges, bins=bins))
    tree_seeds = stirs_for(trees, seed)
    fitted_trees, gains = grow_between_bins(
        train, row_count, target_sum / row_count, feature_bins, tree_seeds, max_depth
    )
    importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
    return Forest(
        FEATURES, fitted_trees, tuple((importances / (importances.sum() or 1)).tolist())
    )


def limit_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to a bounded number of partitions per core, since each emits its own histograms."""
    max_partitions = _PARTITIONS_PER_CORE * parallelism(df.sparkSession)
    return df.coalesce(
        min(math.ceil(row_count / _FIRST_PARTITION_ROWS), max_partitions)
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values: all if few, else the nearest to each quantile."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        nearest = np.interp(
            np.arange(1, bins) * len(values) / bins, counts.cumsum()[:-1], lower_indices
        )
        lower_indices = np.unique(nearest.round().astype(int))
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


def _as_array(features: tuple[str, ...]) -> Column:
    return array(*(col(name).cast("double") for name in features))
