"""Queries on the daily driver history and its CSV files."""

from pyspark.sql import DataFrame, SparkSession

from loadline import schemas
from loadline.functions.labels import PLAUSIBLE_RANGES
from loadline.jobs import history as jobs
from loadline.operators.features import SAMPLE_KEYS
from loadline.reports import quality, workload
from loadline.sources import history_csv
from loadline.sources.tables import Tables
from loadline.sources.uploads import restore_uploads
from loadline.workspace import scratch_path


def history_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the archived history uploads, returning each line's status and values."""
    upload_dir = scratch_path(spark, "history-uploads")
    archive = Tables(spark, data_dir).read("history_files")
    restore_uploads(archive, "file_id", "csv_text", upload_dir, ".csv")
    lines = history_csv.read_folder_lines(spark, upload_dir)
    return jobs.load_uploads(lines, scratch_path(spark, "history-load")).rows


def _merge_archive(tables: Tables, output_dir: str) -> DataFrame:
    lines = history_csv.read_archive_lines(tables.read("history_files"))
    return jobs.merge_uploads(tables.read("driver_history"), lines, output_dir).rows


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded records into the history, keeping one row per courier and date."""
    return _merge_archive(Tables(spark, data_dir), scratch_path(spark, "history-merge"))


def history_from_health_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the merged history from the health feed and return the days the feed covers."""
    tables = Tables(spark, data_dir)
    merged_tables = Tables(spark, scratch_path(spark, "history-merge"))
    _merge_archive(tables, merged_tables.folder)
    feed_dfs = map(tables.read, ("health_reports", "driver_profiles"))
    output_dir = scratch_path(spark, "completed-history")
    return jobs.complete_from_feed(
        merged_tables.read("driver_history"), *feed_dfs, output_dir
    ).rows


def label_and_export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clamped readings with their derived survey answers and label as training files."""
    history = Tables(spark, data_dir).read("driver_history")
    labelled = jobs.export_labelled(history, scratch_path(spark, "history-export")).rows
    return labelled.select(
        *SAMPLE_KEYS, *PLAUSIBLE_RANGES, *schemas.SURVEY_ANSWERS, "capacity_label"
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that fail each training data quality check."""
    return quality.check_history_quality(Tables(spark, data_dir).read("driver_history"))


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the survey answers derived by the labelling rules with those couriers reported."""
    return quality.rule_agreement(Tables(spark, data_dir).read("driver_history"))


def driver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rostered courier's worked days, gaps and time off over the last 90 days."""
    tables = Tables(spark, data_dir)
    return workload.driver_calendar(
        tables.read("roster"), tables.read("driver_history")
    )


def expected_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded day with the baseline for its career level and weekday."""
    return workload.expected_workload(Tables(spark, data_dir).read("driver_history"))


def weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's weekly totals and week-over-week change."""
    return workload.weekly_workload(Tables(spark, data_dir).read("driver_history"))


def fatigue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive days of severe fatigue."""
    return workload.fatigue_streaks(Tables(spark, data_dir).read("driver_history"))


def approx_workload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the daily readings per career level."""
    return workload.workload_quantiles(Tables(spark, data_dir).read("driver_history"))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active couriers per date over trailing 1-, 7- and 30-day windows."""
    return workload.active_drivers(Tables(spark, data_dir).read("driver_history"))


def fatigue_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report severe fatigue and danger by daily load, to assess base capacity per career level."""
    return workload.fatigue_by_load(Tables(spark, data_dir).read("driver_history"))


def spreadsheet_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged history as one CSV file per date and return the written records."""
    merged = history_upsert(spark, data_dir)
    return jobs.export_by_date(merged, scratch_path(spark, "daily-export")).rows


def simulate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate 90 labelled days per rostered courier, for training before real history exists."""
    roster = Tables(spark, data_dir).read("roster")
    return jobs.export_simulated(roster, scratch_path(spark, "simulation")).rows
