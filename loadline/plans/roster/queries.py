"""Queries on the stored roster, profiles and health snapshots."""

from pyspark.sql import DataFrame, SparkSession

from loadline.jobs.fleet_plan import (
    COURIER_TABLES,
    read_fleet_entries,
    build_fleet_features,
    read_fleet_parcels,
)
from loadline.operators.allocation import with_base_capacity
from loadline.operators.entries import SERVING_COLUMNS, with_recent_history
from loadline.operators.features import STATISTICS
from loadline.operators.pools import compute_pool_sizes
from loadline.reports import districts, quality
from loadline.sources.tables import Tables


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models' serving features from each entry's profile and health snapshot."""
    return build_fleet_features(Tables(spark, data_dir)).select(*SERVING_COLUMNS)


def serving_features_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build workload features from each courier's latest seven history rows, where available."""
    tables = Tables(spark, data_dir)
    return with_recent_history(
        build_fleet_features(tables), tables.read("driver_history")
    ).select(
        "roster_seq",
        "driver_id",
        "from_history",
        *STATISTICS,
        "seq",
        "today_deliveries"
    )


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster rows that the plan would skip, process twice or fill with defaults."""
    return quality.find_roster_problems(
        *map(Tables(spark, data_dir).read, COURIER_TABLES)
    )


def driver_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each roster entry's districts with their preference rank and waiting parcel count."""
    tables = Tables(spark, data_dir)
    return districts.list_entry_districts(
        read_fleet_entries(tables), compute_pool_sizes(read_fleet_parcels(tables))
    )


def coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts into zones that share no roster entry and can be planned independently."""
    tables = Tables(spark, data_dir)
    entries = with_base_capacity(read_fleet_entries(tables))
    return districts.coverage_zones(
        entries, compute_pool_sizes(read_fleet_parcels(tables))
    )
