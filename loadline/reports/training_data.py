"""Training data reports: sample counts, baseline errors, rule backtests and serving skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    stddev_samp,
    struct,
)

from loadline.frames import union_by_name
from loadline.functions.basics import all_present, or_else
from loadline.functions.capacity import (
    ASSUMED_DELIVERIES_TODAY,
    select_by_preference,
    ensemble_minimum,
    adjust_for_preference,
    clamp_capacity,
)
from loadline.operators.features import (
    FEATURES,
    TARGET,
    WINDOW,
    is_valid_forest_sample,
    is_valid_sequence_sample,
    samples,
)


def dataset_shape(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return a single row with counts of history rows, couriers and usable samples."""
    has_id = isnotnull("driver_id")
    history_counts = (
        history.groupBy("driver_id")
        .count()
        .agg(
            F.sum("count").alias("history_rows"),
            count_if(has_id).alias("drivers"),
            count_if(has_id & (col("count") <= window)).alias("short_drivers"),
        )
    )
    sample_counts = samples(history, window).agg(
        count("*").alias("samples"),
        count_if(is_valid_forest_sample()).alias("forest_samples"),
        count_if(is_valid_sequence_sample()).alias("sequence_samples"),
    )
    counts = union_by_name(history_counts, sample_counts)
    totals = counts.agg(
        *(or_else(F.sum(name), 0).alias(name) for name in counts.columns)
    )
    return totals.withColumns(
        {
            "forest_validation": ceil(col("forest_samples") / 5),
            "sequence_validation": floor(col("sequence_samples") / 5),
        }
    )


def _error_metrics(prediction_col: str) -> dict[str, Column]:
    error = col(prediction_col).cast("double") - col(TARGET)
    return {
        "mae": avg(F.abs(error)).alias("mae"),
        "mse": avg(error * error).alias("mse"),
        "over_target": count_if(error > 0).alias("over_target"),
    }


def baseline_errors(history: DataFrame) -> DataFrame:
    """Compute error metrics for three naive baselines that the models should outperform."""
    samples_df = samples(
        history,
        extra=lambda window: {"previous_label": lag("capacity_label").over(window)},
    )
    predictors = {
        "base": "base",
        "trailing_mean": "deliveries_mean_7",
        "previous_label": "previous_label",
    }
    predictions = array(
        *(
            struct(
                lit(name).alias("predictor"), col(source).cast("double").alias("guess")
            )
            for name, source in predictors.items()
        )
    )
    return (
        samples_df.select("base", TARGET, inline(predictions))
        .filter(all_present(TARGET, "guess"))
        .groupBy("predictor", "base")
        .agg(count("*").alias("samples"), *_error_metrics("guess").values())
    )


def capacity_rule_backtest(history: DataFrame) -> DataFrame:
    """Backtest the capacity rules with both the assumed and the actual same-day deliveries."""
    scenarios = create_map(
        lit("placeholder"), lit(ASSUMED_DELIVERIES_TODAY), lit("actual"), "deliveries"
    )
    estimate = ensemble_minimum("base", "deliveries_mean_7")
    metrics = _error_metrics("capacity")
    return (
        samples(history)
        .filter(all_present(TARGET, "deliveries_mean_7", "deliveries"))
        .select("*", explode(scenarios).alias("scenario", "today"))
        .withColumn(
            "adjusted", adjust_for_preference(estimate, "finish3", "base", "today")
        )
        .withColumn("capacity", clamp_capacity("adjusted", "base"))
        .withColumn(
            "wish_group",
            select_by_preference("finish3", less="less", usual="usual", more="more"),
        )
        .groupBy("scenario", "base", "wish_group")
        .agg(
            count("*").alias("samples"),
            F.sum("capacity").alias("total_capacity"),
            metrics["mae"],
            metrics["over_target"],
        )
    )


def compute_serving_skew(history: DataFrame, serving: DataFrame) -> DataFrame:
    """Compare each feature's mean and standard deviation between training and serving data."""
    datasets = {
        "train": samples(history).filter(is_valid_forest_sample()),
        "serving": serving.filter("has_health"),
    }
    train_stats, serving_stats = (
        _compute_feature_moments(df, name) for name, df in datasets.items()
    )
    return train_stats.join(serving_stats, "feature")


def _compute_feature_moments(df: DataFrame, prefix: str) -> DataFrame:
    moments = (
        struct(
            lit(feature).alias("feature"),
            count("*").alias(f"{prefix}_rows"),
            avg(feature).alias(f"{prefix}_mean"),
            stddev_samp(feature).alias(f"{prefix}_std"),
        )
        for feature in FEATURES
    )
    return df.agg(array(*moments).alias("features")).select(inline("features"))
