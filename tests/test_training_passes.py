"""Test that training and evaluation avoid redundant scans of their samples."""

import threading

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from loadline.models import evaluation
from loadline.models.forest import fit_forest
from loadline.models.linear import fit_linear
from loadline.operators.features import (
    TARGET,
    is_valid_forest_sample,
    is_valid_sequence_sample,
    samples,
)
from loadline.operators.patches import with_model_inputs
from loadline.workspace import materialize


def count_table_scans(df, action) -> float:
    """Return how many times ``action`` scans ``df``, as rows read divided by row count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    action(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()


@pytest.fixture(scope="module")
def history(sample):
    return sample.read("driver_history")


@pytest.fixture(scope="module")
def sequences(history):
    return materialize(
        samples(history).filter(is_valid_sequence_sample()).select("seq", TARGET)
    )


def test_sequence_model_is_fitted_in_one_pass(sequences):
    assert count_table_scans(sequences, fit_linear) == 1


def test_sequence_model_matches_mllib_ridge_regression(sequences):
    vectors = with_model_inputs(sequences).select(array_to_vector("inputs"), TARGET)
    ridge = LinearRegression(solver="normal", regParam=1e-3).fit(
        vectors.toDF("features", "label")
    )
    model = fit_linear(sequences)
    expected = [ridge.intercept, *ridge.coefficients]
    assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-8)


def test_backtest_fits_models_concurrently(history, monkeypatch):
    barrier = threading.Barrier(2, timeout=120)

    def wrap_with_barrier(fit, **fit_kwargs):
        def fit_after_barrier(df):
            barrier.wait()
            return fit(df, **fit_kwargs)

        return fit_after_barrier

    monkeypatch.setattr(
        evaluation, "fit_forest", wrap_with_barrier(fit_forest, trees=2, max_depth=1)
    )
    monkeypatch.setattr(evaluation, "fit_linear", wrap_with_barrier(fit_linear))
    backtest_df = evaluation.forward_backtest(history)
    assert backtest_df.dropna().count() == backtest_df.count() > 0


def test_cross_validation_fits_one_forest_per_fold(history, monkeypatch):
    fitted_depths = []

    def fit_and_record_depth(df, trees, depth):
        fitted_depths.append(depth)
        return fit_forest(df, trees, depth)

    monkeypatch.setattr(evaluation, "fit_forest", fit_and_record_depth)
    trials = evaluation.cross_validate_depth(
        history, depths=(1, 2), folds=2, trees=2
    ).collect()
    assert fitted_depths == [2, 2]
    assert [(trial.max_depth, trial.fold) for trial in trials] == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert [trial.best for trial in trials] == [False, False, True, True]


def test_forest_scan_count_is_independent_of_depth(history):
    valid_df = materialize(
        samples(history).filter(is_valid_forest_sample()).drop("seq")
    )
    shallow_scans = count_table_scans(
        valid_df, lambda df: fit_forest(df, trees=2, max_depth=1)
    )
    assert (
        count_table_scans(valid_df, lambda df: fit_forest(df, trees=2, max_depth=4))
        == shallow_scans
    )
