"""Queries that train, evaluate or apply the models.

Training queries always retrain. They save to a model store scoped to this application and the
current history files. Inference queries load models from that store and train any that are
missing.
"""

from pyspark.sql import DataFrame, SparkSession

from loadline.jobs import depot_plan, fleet_plan, nightly
from loadline.models import evaluation, forest, linear
from loadline.models.scoring import CAPACITY_COLUMNS, CapacityModels
from loadline.models.store import ModelStore
from loadline.operators.entries import with_recent_history
from loadline.sources.tables import Tables
from loadline.workspace import application_folder, scratch_path

_HISTORY_TABLE = "driver_history"
_FIT_CACHE = {}


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest at three depths, measuring error on held-out couriers."""
    return evaluation.cross_validate_depth(Tables(spark, data_dir).read(_HISTORY_TABLE))


def forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models and their minimum on the last two weeks, training on earlier days."""
    return evaluation.forward_backtest(Tables(spark, data_dir).read(_HISTORY_TABLE))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models, load the parcels, then assign them, returning one row per stage."""
    return nightly.run_nightly_pipeline(
        Tables(spark, data_dir), scratch_path(spark, "night")
    ).rows
