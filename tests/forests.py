"""Synthetic samples for forest tests, and reference trees built by exhaustive search."""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from loadline.operators.features import FEATURES, TARGET
from loadline.workspace import materialize
from tests.support import collect_sorted_tuples

NUM_ROWS = 600


def make_synthetic_samples(spark) -> tuple:
    """Generate five categorical and five continuous features (one often 0), with few tied targets."""
    rng = np.random.default_rng(2)
    x = np.hstack(
        [rng.integers(3, size=(NUM_ROWS, 5)), rng.random((NUM_ROWS, 5), np.float32)]
    )
    x[::3, 8] = 0
    y = (
        3000 * x[:, 0]
        + 9000 * x[:, 7]
        - 4000 * x[:, 8]
        + rng.integers(5000, size=NUM_ROWS)
    )
    columns = {
        "record_id": np.arange(NUM_ROWS),
        TARGET: y.astype(np.int32),
        **dict(zip(FEATURES, x.T)),
    }
    return (
        materialize(spark.createDataFrame(pa.table(columns)).repartition(3)),
        x,
        y.astype(int),
    )


def build_reference_tree(
    x, y, get_thresholds: Callable, depth: int, node_id: int = 1
) -> list[dict]:
    """Return the nodes of a tree built by trying every candidate threshold of every feature."""
    node = dict(node_id=node_id, feature=None, threshold=None, prediction=y.mean())
    candidates = [
        (
            sum(
                side.var() * len(side)
                for side in (y[column <= threshold], y[column > threshold])
            ),
            feature_idx,
            threshold,
        )
        for feature_idx, column in enumerate(x.T if depth and y.var() else [])
        for threshold in get_thresholds(feature_idx, column)
        if column.min() <= threshold < column.max()
    ]
    if not candidates:
        return [node]
    loss_cutoff = min(candidates)[0] + 1e-9 * y.var() * len(y)
    feature_idx, threshold = min(
        split[1:] for split in candidates if split[0] < loss_cutoff
    )
    nodes = [node | {"feature": FEATURES[feature_idx], "threshold": threshold}]
    for is_right, mask in enumerate(
        [x[:, feature_idx] <= threshold, x[:, feature_idx] > threshold]
    ):
        nodes += build_reference_tree(
            x[mask], y[mask], get_thresholds, depth - 1, 2 * node_id + is_right
        )
    return nodes


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
