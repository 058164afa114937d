"""Streaming jobs over incoming workbooks and parcels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnotnull

from loadline.frames import union_by_name
from loadline.functions.districts import district_of
from loadline.functions.times import hour_start
from loadline.operators.allocation import roster_order_claims
from loadline.operators.pools import (
    assign_parcels,
    select_waiting_parcels,
    with_district,
)
from loadline.sinks import outbox
from loadline.sinks.tables import VersionedTable, write_table
from loadline.sources import workbooks
from loadline.streaming.job import StreamJob, build_upsert_job
from loadline.workspace import materialize, materialize_all

log = logging.getLogger(__name__)

UNREAD_TABLE = "unread_files"
AUDIT_INTERVAL = 100

_FILE_VERSION_SCHEMA = "file_name string, edition string"
_CREATE_REQUEST_SCHEMA = "workbook_id bigint, row_no int, payload string"
_REJECTION_SCHEMA = (
    "workbook_id bigint, file_name string, status string, missing_columns array<string>"
)
_PARCEL_SCHEMA = "product_seq bigint, product_id bigint, district string"
_ASSIGN_REQUEST_SCHEMA = (
    f"{_PARCEL_SCHEMA}, roster_seq bigint, driver_id bigint, payload string"
)


def product_intake(
    spark: SparkSession,
    upload_folder: str,
    folder: str,
    files_per_batch: int | None = None,
    audit_every: int = AUDIT_INTERVAL,
) -> StreamJob:
    """Append each incoming workbook's create requests; the result aggregates them by district.

    The ``unread_files`` table lists files the stream cannot ingest: those that are empty, misnamed,
    or modified after being read. Building it requires listing the whole folder, so it is refreshed
    only when the result is read and every ``audit_every`` batches.
    """
    requests = VersionedTable(
        spark, f"{folder}/{outbox.REQUESTS}", _CREATE_REQUEST_SCHEMA
    )
    rejected = VersionedTable(spark, f"{folder}/rejected_workbooks", _REJECTION_SCHEMA)
    ingested_files = VersionedTable(
        spark, f"{folder}/streamed_files", _FILE_VERSION_SCHEMA, ["file_name"]
    )

    def report_unread_files() -> None:
        unread = workbooks.unread_files(spark, upload_folder, ingested_files.read())
        if count := write_table(unread, folder, UNREAD_TABLE).count():
            log.warning(
                "%d uploads were not read; see %s/%s", count, folder, UNREAD_TABLE
            )

    def commit(batch: DataFrame, version: int) -> None:
        parsed = materialize(batch)
        rejected.write(workbooks.get_rejected_workbooks(parsed), version)
        requests.write(
            workbooks.get_parcel_rows(parsed).select("*", outbox.create_payload()),
            version,
        )
        ingested_files.write(parsed.filter(isnotnull("status")), version)
        if version % audit_every == 0:
            report_unread_files()

    def read_result() -> DataFrame:
        report_unread_files()
        address = from_json("payload", "address string")["address"]
        return (
            requests.read()
            .withColumn("address", address)
            .groupBy("workbook_id", district_of("address").alias("district"))
            .agg(
                F.count("*").alias("requests"),
                F.min("row_no").alias("first_row_no"),
                F.max("row_no").alias("last_row_no"),
            )
        )

    file_stream = workbooks.watch_folder(spark, upload_folder, files_per_batch)
    return StreamJob(
        workbooks.parse_workbooks(file_stream), folder, commit, read_result
    )


def district_arrivals(products: DataFrame, folder: str) -> StreamJob:
    """Count parcels by district and creation hour."""
    arrivals = (
        with_district(products)
        .groupBy("district", hour_start("created_at").alias("hour_start"))
        .agg(
            F.count("*").alias("parcels"),
            F.min("product_seq").alias("first_product_seq"),
        )
    )
    return build_upsert_job(arrivals, folder, ["district", "hour_start"])


def live_assignment(products: DataFrame, entries: DataFrame, folder: str) -> StreamJob:
    """Assign each incoming parcel to the first entry that covers its district and has capacity.

    Parcels in a micro-batch arrive together and are treated as arriving in the order the roster
    would claim them. Each batch is therefore a roster-order allocation of the remaining capacity.
    """
    spark = products.sparkSession
    requests = VersionedTable(
        spark, f"{folder}/{outbox.REQUESTS}", _ASSIGN_REQUEST_SCHEMA
    )
    unassigned = VersionedTable(spark, f"{folder}/unassigned", _PARCEL_SCHEMA)
    capacity_table = VersionedTable(
        spark, f"{folder}/room", "roster_seq bigint, room int", ["roster_seq"]
    )

    def commit(batch: DataFrame, version: int) -> None:
        current_entries = entries.join(
            capacity_table.read(before=version), "roster_seq", "left"
        ).withColumn("capacity", coalesce("room", "capacity"))
        current_entries, parcels = materialize_all(current_entries, batch)
        claims = materialize(roster_order_claims(current_entries, parcels))
        plan = materialize(assign_parcels(claims, parcels, how="left"))
        is_assigned = isnotnull("roster_seq")
        requests.write(
            plan.filter(is_assigned).select("*", outbox.assignment_payload()), version
        )
        unassigned.write(plan.filter(~is_assigned), version)
        remaining_capacity = (
            (col("capacity") - F.sum("parcels")).cast("int").alias("room")
        )
        capacity_table.write(
            claims.groupBy("roster_seq", "capacity").agg(remaining_capacity), version
        )

    def read_result() -> DataFrame:
        return union_by_name(requests.read().drop("payload"), unassigned.read())

    return StreamJob(select_waiting_parcels(products), folder, commit, read_result)
