"""Streaming queries that process all currently available data."""

from pyspark.sql import DataFrame, SparkSession
from loadline.sources import workbooks
from loadline.sources.tables import Tables
from loadline.streaming.feeds import Feeds
from loadline.workspace import scratch_path


def _create_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(Tables(spark, data_dir), scratch_path(spark, "stream"))


def stream_product_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived workbooks as a file stream and report requests by workbook and district."""
    upload_dir = scratch_path(spark, "workbooks")
    workbooks.restore_workbooks(
        Tables(spark, data_dir).read("product_workbooks"), upload_dir
    )
    return _create_feeds(spark, data_dir).product_intake(upload_dir).catch_up()


def stream_health_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each courier's health snapshot from the health feed."""
    return _create_feeds(spark, data_dir).health_snapshots().catch_up()


def stream_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's workload over their latest seven rows, including late data."""
    return _create_feeds(spark, data_dir).trailing_features().catch_up()


def stream_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the health feed into work sessions, splitting on gaps of over an hour."""
    return _create_feeds(spark, data_dir).work_sessions().catch_up()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per courier and day with a report of danger or severe fatigue."""
    return _create_feeds(spark, data_dir).risk_alerts().catch_up()


def stream_district_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly parcel arrivals per district."""
    return _create_feeds(spark, data_dir).district_arrivals().catch_up()


def stream_live_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming parcel to the first entry that covers its district and has capacity."""
    return _create_feeds(spark, data_dir).live_assignment().catch_up()


def stream_create_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the service confirmed each staged row within 15 minutes."""
    return _create_feeds(spark, data_dir).create_confirmations().catch_up()


def stream_receipt_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's failure rate over sliding ten-minute windows."""
    return _create_feeds(spark, data_dir).receipt_failures().catch_up()
