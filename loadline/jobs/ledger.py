"""An audit ledger of all uploads, so that no load silently skips a file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    octet_length,
    sha2,
    struct,
    when,
)

from loadline.jobs.result import JobResult, finish_job, count_by_status
from loadline.operators.ordered import number_rows
from loadline.operators.skew import salted_join
from loadline.sinks.tables import write_table
from loadline.workspace import materialize

LEDGER = "upload_ledger"


def register_uploads(
    workbooks: DataFrame, history_files: DataFrame, folder: str
) -> JobResult:
    """Classify each upload as new, a repeat, a changed file with an existing name or a renamed copy.

    Files are compared within their source by name and content hash. ``previous_id`` is the
    preceding upload with the same name, and ``copy_of`` is the first one with the same content.
    """
    uploads = materialize(
        _extract_file_metadata(workbooks, "workbook", "workbook_id", "xlsx").union(
            _extract_file_metadata(history_files, "history", "file_id", "csv_text")
        )
    )
    name_key = ["source", "file_name"]
    numbered = materialize(number_rows(uploads, name_key, ["time", "file_id"], "place"))
    previous = numbered.select(
        *name_key, expr("place + 1 AS place"), expr("file_id AS previous_id")
    )
    ledger = numbered.join(previous, [*name_key, "place"], "left")
    for join_key, output_col in (
        ("content", "copy_of"),
        ("named_content", "repeat_of"),
    ):
        first_id = min_by("file_id", struct("time", "file_id")).alias(output_col)
        first_uploads = uploads.groupBy(join_key).agg(first_id)
        ledger = salted_join(ledger, first_uploads, join_key, spread_by="file_id")
        ledger = ledger.withColumn(output_col, nullif(output_col, "file_id"))
    status = (
        when(isnotnull("repeat_of"), "repeat")
        .when(isnotnull("previous_id"), "changed")
        .when(isnotnull("copy_of"), "copy")
        .otherwise("new")
    )
    columns = "source", "file_id", "file_name", "size_bytes", "previous_id", "copy_of"
    written = write_table(
        ledger.select(*columns, status.alias("status")), folder, LEDGER
    )
    return finish_job("Upload ledger", written, **count_by_status(written, "status"))


def _extract_file_metadata(
    archive: DataFrame, source: str, id_col: str, content_col: str
) -> DataFrame:
    digest = concat(lit(source), sha2(col(content_col).cast("binary"), 256))
    return archive.select(
        lit(source).alias("source"),
        col(id_col).alias("file_id"),
        "file_name",
        expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', uploaded_at) AS time"
        ),
        octet_length(content_col).cast("bigint").alias("size_bytes"),
        digest.alias("content"),
        concat(digest, "file_name").alias("named_content"),
    )
