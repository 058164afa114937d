"""Streaming jobs over the request/response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, window

from loadline.frames import union_by_name
from loadline.functions.basics import is_accepted
from loadline.functions.times import seconds_between
from loadline.operators.skew import salted_join
from loadline.sinks.tables import VersionedTable
from loadline.sources.receipts import filter_create_receipts
from loadline.streaming.job import StreamJob, deduplicate_stream, build_upsert_job
from loadline.workspace import materialize

CONFIRMATION_SECONDS = 15 * 60
FAILURE_WINDOW = "10 minutes"
FAILURE_SLIDE = "5 minutes"

_ROW_SCHEMA = "row_id bigint, upload_id bigint, uploaded_at timestamp_ntz, confirmed_at timestamp_ntz"
_RECEIPT_SCHEMA = "row_id bigint, sent_at timestamp_ntz"


def receipt_failures(receipts: DataFrame, folder: str) -> StreamJob:
    """Track each endpoint's failure rate over sliding windows."""
    key_columns = ["endpoint", "window_start"]
    failure_rates = (
        deduplicate_stream(
            receipts.select("receipt_id", "endpoint", "http_status", "sent_at"),
            "receipt_id",
        )
        .withColumn(
            "window_start", window("sent_at", FAILURE_WINDOW, FAILURE_SLIDE)["start"]
        )
        .groupBy(*key_columns)
        .agg(
            count("*").alias("receipts"),
            count_if(~is_accepted()).alias("failures"),
            count_if(isnull("http_status")).alias("unanswered"),
        )
        .withColumn("failure_rate", col("failures") / col("receipts"))
    )
    return build_upsert_job(failure_rates, folder, key_columns)


def create_confirmations(
    staged: DataFrame, receipts: DataFrame, folder: str
) -> StreamJob:
    """Track whether and when the service accepted each staged row within the confirmation window.

    A stream-stream outer join would need a watermark, which drops late receipts and delays the
    newest rows. Instead, each row is written immediately as unconfirmed and updated by its
    receipts. Receipts that arrive before their row are buffered in a separate table until a
    snapshot prunes them.
    """
    spark = staged.sparkSession
    row_table = VersionedTable(spark, f"{folder}/table", _ROW_SCHEMA, ["row_id"])
    early_receipts = VersionedTable(
        spark, f"{folder}/early_receipts", _RECEIPT_SCHEMA, ["row_id", "sent_at"], 10
    )
    events = union_by_name(
        staged.select("row_id", "upload_id", "uploaded_at"),
        filter_create_receipts(receipts)
        .filter(is_accepted())
        .select("row_id", "sent_at"),
    )

    def commit(batch: DataFrame, version: int) -> None:
        new_rows = batch.filter(isnotnull("uploaded_at")).drop("sent_at")
        new_receipts = batch.filter(isnotnull("sent_at")).select("row_id", "sent_at")
        affected_rows = union_by_name(
            row_table.read(before=version, among=batch), new_rows
        )
        buffered = early_receipts.read(before=version).join(new_rows, "row_id", "semi")
        joined = materialize(
            salted_join(
                buffered.union(new_receipts), affected_rows, "row_id", "sent_at"
            )
        )
        is_on_time = seconds_between("uploaded_at", "sent_at").between(
            0, CONFIRMATION_SECONDS
        )
        confirmations = joined.filter(is_on_time).withColumn(
            "confirmed_at", col("sent_at")
        )
        updated_rows = (
            affected_rows.unionByName(confirmations.drop("sent_at"))
            .groupBy("row_id", "upload_id", "uploaded_at")
            .agg(F.min("confirmed_at").alias("confirmed_at"))
        )
        row_table.write(updated_rows, version)
        early_receipts.write(
            joined.filter(isnull("uploaded_at")).distinct(), version, filter_unmatched
        )

    def filter_unmatched(stored_receipts: DataFrame) -> DataFrame:
        return stored_receipts.join(
            row_table.read(among=stored_receipts), "row_id", "anti"
        )

    def read_result() -> DataFrame:
        return row_table.read().select(
            "row_id",
            "upload_id",
            isnotnull("confirmed_at").alias("confirmed"),
            "confirmed_at",
            seconds_between("uploaded_at", "confirmed_at").alias("wait_seconds"),
        )

    return StreamJob(events, folder, commit, read_result)
