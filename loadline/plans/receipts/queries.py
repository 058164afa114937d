"""Queries on the parcel service's API receipts."""

from pyspark.sql import DataFrame, SparkSession

from loadline.jobs.fleet_plan import read_fleet_entries, read_fleet_parcels
from loadline.jobs.product_load import resume_load
from loadline.reports import receipts as reports
from loadline.sources.receipts import latest_plan_pairs
from loadline.sources.tables import Tables
from loadline.workspace import scratch_path


def receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses to create and assign requests by date, status code and message."""
    return reports.summarize_receipts(Tables(spark, data_dir).read("api_receipts"))


def resume_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the staged rows that were never accepted."""
    staged, receipts = map(
        Tables(spark, data_dir).read, ("workbook_rows", "api_receipts")
    )
    return resume_load(staged, receipts, scratch_path(spark, "resumed-load")).rows


def assigned_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each courier's assignments with their reported deliveries on past plan dates."""
    receipts, history = map(
        Tables(spark, data_dir).read, ("api_receipts", "driver_history")
    )
    return reports.assigned_vs_delivered(receipts, history)


def plan_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest plan's accepted assignments against district coverage and safety limits."""
    tables = Tables(spark, data_dir)
    assignments = latest_plan_pairs(tables.read("api_receipts"))
    return reports.plan_compliance(
        assignments, read_fleet_entries(tables), read_fleet_parcels(tables)
    )


def double_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that were accepted for more than one courier in the same plan."""
    return reports.double_assignments(Tables(spark, data_dir).read("api_receipts"))


def repeated_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged rows and flag those whose parcel was created twice."""
    staged, receipts = map(
        Tables(spark, data_dir).read, ("workbook_rows", "api_receipts")
    )
    return reports.find_duplicate_rows(staged, receipts)


def unconfirmed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assign requests that were never accepted and flag parcels that cannot be traced."""
    receipts, products = map(
        Tables(spark, data_dir).read, ("api_receipts", "unassigned_products")
    )
    return reports.unconfirmed_assignments(receipts, products)
