"""Tests that histogram-based forest training matches exhaustive search in few data passes."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from loadline.models.forest import fit_forest, limit_partitions, load_forest
from loadline.models.store import ModelNotFoundError, ModelStore
from loadline.models.trees import Router
from loadline.operators.features import FEATURES, TARGET
from tests.forests import NUM_ROWS, count_spark_jobs, make_synthetic_samples
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def made_up(spark) -> tuple:
    return make_synthetic_samples(spark)


def test_saved_deep_forest_predictions_match_node_traversal(spark, made_up, tmp_path):
    (samples, x, _), store = made_up, ModelStore(spark, str(tmp_path))
    fit_forest(samples, trees=2, max_depth=11).save(store)
    saved_nodes = spark.read.parquet(f"{store.get('forest').path}/nodes").collect()
    nodes = {(node.tree, node.node_id): node for node in saved_nodes}

    def predict_tree(tree: int, row: np.ndarray, node_id: int = 1) -> float:
        while (node := nodes[tree, node_id]).feature:
            node_id = 2 * node_id + int(
                row[FEATURES.index(node.feature)] > node.threshold
            )
        return node.prediction

    predictions = collect_sorted_tuples(
        load_forest(store).predict(samples, "vote"), "record_id", "vote"
    )
    assert predictions == [
        (n, (predict_tree(0, row) + predict_tree(1, row)) / 2)
        for n, row in enumerate(x)
    ]
    assert max(node.node_id for node in saved_nodes).bit_length() == 12


def test_legacy_forest_format_is_rejected_with_retraining_hint(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save("forest", {"features": FEATURES, "groves": 8})
    with pytest.raises(ModelNotFoundError, match="train it again"):
        load_forest(store)


def test_trees_share_passes_over_training_data(spark, made_up):
    single_tree_jobs = count_spark_jobs(
        spark, lambda: fit_forest(made_up[0], trees=1, max_depth=3)
    )
    assert (
        count_spark_jobs(spark, lambda: fit_forest(made_up[0], trees=200, max_depth=3))
        < 2 * single_tree_jobs
    )


def test_histogram_partition_count_is_capped_for_large_datasets(spark):
    df = spark.range(0, 1, numPartitions=5000)
    small_count, large_count, largest_count = (
        limit_partitions(df, 10**n).rdd.getNumPartitions() for n in (3, 8, 9)
    )
    assert small_count == 1 < large_count == largest_count


def test_cohorts_group_samples_sharing_a_leaf_in_every_tree(made_up, monkeypatch):
    monkeypatch.setattr("loadline.models.trees._COHORT_VISITS", 5 * 10)
    trees = fit_forest(made_up[0], trees=5, max_depth=3).grown
    x = made_up[1].T.copy()
    leaves = np.array(
        [Router(trees).over(x)(tree, np.arange(NUM_ROWS)) for tree in range(5)]
    ).T
    cohorts, ungrouped_rows = trees.cohorts(x)
    assert cohorts and len(ungrouped_rows)
    assert sorted(
        np.concatenate([ungrouped_rows, *(rows for rows, _ in cohorts)])
    ) == list(range(NUM_ROWS))
    for rows, cohort_leaves in cohorts:
        assert (
            rows.tolist()
            == np.flatnonzero((leaves == cohort_leaves).all(axis=1)).tolist()
        )
    assert np.unique(leaves[ungrouped_rows], axis=0, return_counts=True)[1].max() < 10


def test_trained_trees_are_identical_with_and_without_cohorts(spark, made_up):
    # Finding cohorts of a few hundred samples is only worth the cost for large forests.
    samples = made_up[0].withColumn(TARGET, col(TARGET) - 5000)
    small_forest, large_forest = (
        fit_forest(samples, trees, max_depth=4).grown.nodes(spark) for trees in (3, 400)
    )
    assert sorted(large_forest.filter("tree < 3").collect()) == sorted(
        small_forest.collect()
    )


def test_cohort_predictions_need_no_router_and_match_exactly(made_up):
    trees = fit_forest(made_up[0], trees=50, max_depth=3).grown
    x = made_up[1].T.copy()
    routed_predictions = trees._votes(x, Router(trees))
    assert np.array_equal(
        trees._votes(np.tile(x, 400), router=None), np.tile(routed_predictions, 400)
    )


def test_truncated_forest_matches_forest_trained_to_same_depth(spark, made_up):
    shallow, deep = (
        fit_forest(made_up[0], trees=3, max_depth=depth).grown for depth in (2, 4)
    )
    assert sorted(deep.cut_at(2).nodes(spark).collect()) == sorted(
        shallow.nodes(spark).collect()
    )
