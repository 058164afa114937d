"""Model evaluation with cross-validation grouped by courier and an out-of-time backtest.

The training jobs' random holdout shares days with the training windows, so it is optimistic.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnotnull, lit, pmod

from loadline.frames import create_small_df, repartition_if_needed
from loadline.functions.capacity import ensemble_minimum
from loadline.models.forest import fit_forest
from loadline.models.linear import fit_linear
from loadline.operators.features import (
    FEATURES,
    SAMPLE_KEYS,
    TARGET,
    is_valid_forest_sample,
    is_valid_sequence_sample,
    samples,
)
from loadline.operators.history import latest_work_date
from loadline.schemas import ddl
from loadline.session import run_concurrently, split_codegen_methods, map_concurrently
from loadline.workspace import materialize

DEPTHS = (4, 6, 8)
FOLDS = 3
TREES_PER_FOLD = 20
TEST_DAYS = 14

_TRIAL_SCHEMA = {
    "max_depth": "int",
    "fold": "int",
    "train_samples": "bigint",
    "test_samples": "bigint",
    "baseline_mae": "double",
    "mae": "double",
    "best": "boolean",
}


def cross_validate_depth(
    history: DataFrame,
    depths: Sequence[int] = DEPTHS,
    folds: int = FOLDS,
    trees: int = TREES_PER_FOLD,
) -> DataFrame:
    """Return the forest's MAE per depth and fold. No courier is in both train and test sets."""
    valid_df = materialize(
        samples(history)
        .filter(is_valid_forest_sample())
        .withColumn("fold", pmod("driver_id", lit(folds)))
        .select("record_id", "fold", *FEATURES, TARGET)
    )
    trials_by_fold = map_concurrently(
        history.sparkSession,
        lambda fold: _evaluate_fold(valid_df, trees, depths, fold),
        range(folds),
    )
    trials = itertools.chain(*zip(*trials_by_fold))
    trials = [
        trial for trial in trials if trial["train_samples"] and trial["test_samples"]
    ]
    # Every depth has the same folds, so the lowest sum of errors is also the lowest mean.
    total_error = dict.fromkeys(sorted(depths), 0.0)
    for trial in trials:
        total_error[trial["max_depth"]] += trial["mae"]
    best_depth = min(total_error, key=total_error.get)
    rows = [{**trial, "best": trial["max_depth"] == best_depth} for trial in trials]
    return create_small_df(history.sparkSession, ddl(_TRIAL_SCHEMA), rows)


def _evaluate_fold(
    df: DataFrame, trees: int, depths: Sequence[int], fold: int
) -> list[dict]:
    """Evaluate each depth on one fold by fitting the deepest forest once and truncating it."""
    train = df.filter(col("fold") != fold)
    test = df.filter(col("fold") == fold)
    train_count, target_mean = train.agg(count("*"), avg(TARGET)).first()
    forest = fit_forest(train, trees, max(depths))
    trials = []
    for depth in depths:
        metrics = forest.predict(test, "prediction", depth).agg(
            count("*").alias("test_samples"),
            avg(F.abs(col(TARGET) - target_mean)).alias("baseline_mae"),
            avg(F.abs(col(TARGET) - col("prediction"))).alias("mae"),
        )
        trial = {"max_depth": depth, "fold": fold, "train_samples": train_count}
        trials.append(trial | metrics.first().asDict())
    return trials


def forward_backtest(history: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Train on earlier days and score the last ``test_days`` with both models and their minimum."""
    valid_df = materialize(
        samples(history)
        .filter(
            isnotnull("work_date")
            & is_valid_forest_sample()
            & is_valid_sequence_sample()
        )
        .select(*SAMPLE_KEYS, "base", TARGET, *FEATURES, "seq")
    )
    last_date = lit(latest_work_date(valid_df).first()[0]).cast("date")
    is_test = datediff(last_date, "work_date") < test_days
    train = valid_df.filter(~is_test)
    test = valid_df.filter(is_test)
    spark = history.sparkSession
    forest, sequence = run_concurrently(
        spark, lambda: fit_forest(train), lambda: fit_linear(train)
    )
    predictions = sequence.predict(
        repartition_if_needed(test, "record_id"), "sequence_pred"
    ).drop("seq")
    predictions = forest.predict(predictions, "forest_pred")
    result = predictions.filter(lit(forest.is_trained)).select(
        *SAMPLE_KEYS,
        "base",
        TARGET,
        "forest_pred",
        "sequence_pred",
        ensemble_minimum("base", "forest_pred", "sequence_pred").alias("ensemble_pred"),
    )
    with split_codegen_methods(spark):
        return materialize(result)
