"""Queries on new and waiting parcels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour

from loadline.frames import repartition_if_needed
from loadline.jobs.fleet_plan import read_fleet_entries
from loadline.jobs.ledger import register_uploads
from loadline.jobs.product_load import load_workbooks
from loadline.jobs.stranded import recover_parcels
from loadline.operators.pools import select_waiting_parcels, with_slot
from loadline.reports import districts
from loadline.sinks.manifest import Snapshot
from loadline.sinks.outbox import REQUESTS
from loadline.sources import workbooks
from loadline.sources.tables import Tables
from loadline.workspace import scratch_path


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("unassigned_products")


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the archived workbooks, returning the parcels that get a create request."""
    upload_dir = scratch_path(spark, "workbooks")
    workbooks.restore_workbooks(
        Tables(spark, data_dir).read("product_workbooks"), upload_dir
    )
    output_dir = scratch_path(spark, "product-load")
    return load_workbooks(workbooks.list_uploads(spark, upload_dir), output_dir).rows


def incremental_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each create request in the compacted outbox with the ``commit`` that queued it.

    Uploads are loaded in two batches: at noon on the last day (commit 1), then the rest (commit 2).
    """
    archive = Tables(spark, data_dir).read("product_workbooks")
    uploaded_at = col("uploaded_at")
    upload_dir = scratch_path(spark, "workbooks")
    output_dir = scratch_path(spark, "product-load")
    (last_day,) = archive.agg(F.max(uploaded_at).cast("date")).first()
    is_late = (uploaded_at.cast("date") == last_day) & (hour(uploaded_at) >= 12)
    for batch in archive.filter(~is_late), archive.filter(is_late):
        workbooks.restore_workbooks(batch, upload_dir)
        load_workbooks(workbooks.list_uploads(spark, upload_dir), output_dir)
    snapshot = Snapshot.open(spark, output_dir).compact()
    requests = snapshot.read(REQUESTS).join(snapshot.manifest(), snapshot.key)
    return requests.select("workbook_id", "row_no", "payload", "commit")


def workbook_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook can be loaded and list any missing columns."""
    archive = repartition_if_needed(
        Tables(spark, data_dir).read("product_workbooks"), "workbook_id"
    )
    return workbooks.get_validation_results(
        workbooks.parse_workbooks(archive, with_parcels=False)
    )


def upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each uploaded file as new, a duplicate, a renamed copy or a modified version."""
    archives = map(Tables(spark, data_dir).read, ("product_workbooks", "history_files"))
    return register_uploads(*archives, scratch_path(spark, "ledger")).rows


def district_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waiting parcels by the district in their address."""
    return districts.district_pools(_read_products(spark, data_dir))


def pool_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waiting parcel's position in its district's queue."""
    return with_slot(select_waiting_parcels(_read_products(spark, data_dir)))


def district_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by parsed district and whole-word district, flagging mismatches."""
    return districts.audit_district_parsing(_read_products(spark, data_dir))


def recover_stranded_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a district from the postal code for parcels whose address has no covered district."""
    entries = read_fleet_entries(Tables(spark, data_dir))
    output_dir = scratch_path(spark, "recovery")
    return recover_parcels(_read_products(spark, data_dir), entries, output_dir).rows


def approx_district_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destination buildings and doors per district."""
    return districts.estimate_district_stops(_read_products(spark, data_dir))


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buildings that receive at least 0.1% of parcels and qualify for a bulk drop."""
    return districts.find_frequent_addresses(_read_products(spark, data_dir))
