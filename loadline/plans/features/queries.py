"""Queries on the training tables."""

from pyspark.sql import DataFrame, SparkSession

from loadline.jobs.fleet_plan import build_fleet_features
from loadline.jobs.history import refresh_features
from loadline.operators import features, patches, sampling
from loadline.reports import training_data
from loadline.sources.tables import Tables
from loadline.workspace import materialize, scratch_path


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("driver_history")


def feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forest model's training table: encoded daily features and the prior seven rows' workload."""
    return features.feature_dataset(_read_history(spark, data_dir))


def sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence model's training table: four readings from each of the prior seven rows."""
    return features.build_sequence_dataset(_read_history(spark, data_dir))


def sequence_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each channel of each sequence within its own window."""
    return patches.build_sequence_patches(sequence_dataset(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the samples, with each model's exact holdout size."""
    sample_keys = materialize(
        features.samples(_read_history(spark, data_dir)).select(*features.SAMPLE_KEYS)
    )
    forest_split_df = sampling.with_holdout_split(
        sample_keys, sampling.fifth_rounded_up, "forest_split"
    )
    return sampling.with_holdout_split(
        forest_split_df, sampling.fifth_rounded_down, "sequence_split"
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence model's batches of 64 for 15 epochs, reshuffling training samples each epoch."""
    record_ids = materialize(
        features.samples(_read_history(spark, data_dir)).select("record_id")
    )
    return sampling.build_training_batches(
        sampling.with_holdout_split(record_ids, sampling.fifth_rounded_down)
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history's rows, couriers and usable samples for each model."""
    return training_data.dataset_shape(_read_history(spark, data_dir))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows upserted into a stored table for records that arrived in the last week."""
    return refresh_features(
        _read_history(spark, data_dir), scratch_path(spark, "feature-refresh")
    ).rows


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of three naive baselines that the models must outperform."""
    return training_data.baseline_errors(_read_history(spark, data_dir))


def capacity_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the capacity rules to measure the impact of assuming ten deliveries per day."""
    return training_data.capacity_rule_backtest(_read_history(spark, data_dir))


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew for each feature of the forest model."""
    serving_features = build_fleet_features(Tables(spark, data_dir))
    return training_data.compute_serving_skew(
        _read_history(spark, data_dir), serving_features
    )
