"""Ingest new parcels from uploaded workbooks, which are listed, read and parsed in parallel."""

import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    sha2,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadline.schemas import PARCEL_HEADERS
from loadline.session import parallelism
from loadline.sources import xlsx
from loadline.sources.uploads import restore_uploads, upload_id
from loadline.task_files import list_folder, task_uri

OK = "ok"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
MISNAMED = "misnamed"
CHANGED = "changed"

VALIDATION_COLUMNS = ("status", "missing_columns", "product_rows")

# Spark's file scans also skip names that start with a dot or an underscore.
_GLOB = "*.[xX][lL][sS][xX]"
_WORKBOOK_NAME_PATTERN = r"(?is)(\A|/)[^._/][^/]*\.xlsx\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROWS_PER_BATCH = 10_000
_PARSED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("file_name", pa.string()),
        ("edition", pa.string()),
        ("status", pa.string()),
        ("missing_columns", pa.list_(pa.string())),
        ("product_rows", pa.int64()),
        ("row_no", pa.int32()),
        *((name, pa.string()) for name in PARCEL_HEADERS),
    ]
)


def restore_workbooks(archive: DataFrame, folder: str) -> None:
    """Write the workbooks in an archive table to a folder, naming each file after its ID."""
    restore_uploads(archive, "workbook_id", "xlsx", folder, ".xlsx")


def list_uploads(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """List all files in a folder without reading their contents.

    Returns ``workbook_id``, ``file_name``, ``stamp`` (file size and modification time) and
    ``folder``, which is null if the file name is not a valid workbook name. ``depth`` is the number
    of subfolder levels to include.
    """
    is_workbook = col("file_name").rlike(_WORKBOOK_NAME_PATTERN) & ~col("is_folder")
    return list_folder(spark, folder, depth).select(
        upload_id("file_name").alias("workbook_id"),
        "file_name",
        _file_version(col("millis")).alias("stamp"),
        when(is_workbook, task_uri(spark, folder)).alias("folder"),
    )


def open_uploads(uploads: DataFrame) -> DataFrame:
    """Parse listed files like ``parse_workbooks``, with each task reading its own files.

    A file whose content hash is in its ``known_editions`` is not unzipped. It produces a single row
    with the ``edition`` but no validation result or parcel data.
    """

    def parse_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for folder, folder_uploads in itertools.groupby(
            rows, key=lambda upload: upload["folder"]
        ):
            for upload, content in _read_contents(folder, folder_uploads):
                content_hash = (
                    "" if content is None else hashlib.sha256(content).hexdigest()
                )
                is_known = content_hash in (upload.get("known_editions") or ())
                for record in [{}] if is_known else _parse_workbook(content):
                    yield {**upload, "edition": content_hash, **record}

    return _flat_map_uploads(
        uploads.repartition(parallelism(uploads.sparkSession), "file_name"),
        parse_partition,
    )


def parse_workbooks(workbooks: DataFrame, with_parcels: bool = True) -> DataFrame:
    """Parse each ``xlsx`` once for both ``get_validation_results`` and ``get_parcel_rows``.

    ``edition`` distinguishes versions of the same file name and defaults to the content hash.
    """

    def parse_partition(uploads: Iterator[dict]) -> Iterator[dict]:
        for upload in uploads:
            yield from (
                upload | record
                for record in _parse_workbook(upload.pop("xlsx"), with_parcels)
            )

    if "edition" not in workbooks.columns:
        workbooks = workbooks.withColumn("edition", sha2("xlsx", 256))
    return _flat_map_uploads(
        workbooks.select("workbook_id", "file_name", "edition", "xlsx"), parse_partition
    )


def get_validation_results(parsed: DataFrame) -> DataFrame:
    """Return one row per workbook with its validation status and any missing required columns."""
    return parsed.where(isnotnull("status")).select(
        "workbook_id", "file_name", *VALIDATION_COLUMNS
    )


def get_rejected_workbooks(parsed: DataFrame) -> DataFrame:
    return (
        get_validation_results(parsed).where(col("status") != OK).drop("product_rows")
    )


def get_parcel_rows(parsed: DataFrame, *more: str) -> DataFrame:
    """Return the non-blank rows of valid workbooks, with their raw cell text."""
    parcels = parsed.where(isnotnull("row_no"))
    return parcels.select("workbook_id", "row_no", *PARCEL_HEADERS, *more)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder's workbooks as a stream. Files must be fully written before being moved in.

    The stream reads each file name only once. Use ``unread_files`` to find what it skipped.
    """
    reader = spark.readStream.option("pathGlobFilter", _GLOB)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = substring_index("path", "/", -1)
    return reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
        upload_id(file_name).alias("workbook_id"),
        file_name.alias("file_name"),
        _file_version(unix_millis("modificationTime")).alias("edition"),
        col("content").alias("xlsx"),
    )


def unread_files(spark: SparkSession, folder: str, streamed: DataFrame) -> DataFrame:
    """Return files that are empty, misnamed, or no longer match their streamed ``edition``."""
    status = (
        when(isnull("folder"), MISNAMED)
        .when(col("stamp").startswith("0@"), UNREADABLE)
        .when(col("stamp") != col("edition"), CHANGED)
    )
    joined = list_uploads(spark, folder).join(streamed, "file_name", "left")
    return joined.select("file_name", status.alias("status")).dropna()


def _file_version(millis: Column) -> Column:
    return concat_ws("@", "length", millis)


def _flat_map_uploads(
    uploads: DataFrame, parse_partition: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = parse_partition(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        while chunk := list(itertools.islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _PARSED_SCHEMA)

    return uploads.mapInArrow(map_batches, from_arrow_schema(_PARSED_SCHEMA))


def _read_contents(
    folder: str | None, uploads: Iterator[dict]
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each upload with its bytes. Storage errors fail the task rather than reject a file."""
    if folder is None:
        yield from zip(uploads, itertools.repeat(None))
        return
    file_system, root = FileSystem.from_uri(folder)
    for upload in uploads:
        with file_system.open_input_stream(f"{root}/{upload['file_name']}") as stream:
            yield upload, stream.readall()


def _parse_workbook(content: bytes | None, with_parcels: bool = True) -> Iterator[dict]:
    """Yield a workbook's parcel rows, followed by its validation result.

    Corruption anywhere in the sheet rejects the whole workbook. To avoid buffering rows, the sheet
    is streamed twice: once to validate it and once to emit its rows.
    """
    try:
        sheet = xlsx.FirstSheet(content or b"")
        header, last_positions = _validate_sheet(sheet)
    except xlsx.READ_ERRORS:
        yield {"status": MISNAMED if content is None else UNREADABLE, "product_rows": 0}
        return

    column_by_header = {
        text: column for column, text in sorted(header.items(), reverse=True)
    }
    if missing := [
        name for name in PARCEL_HEADERS.values() if name not in column_by_header
    ]:
        yield {"status": MISSING_COLUMNS, "missing_columns": missing, "product_rows": 0}
        return

    parcel_count = 0
    for position, (row_no, cells) in enumerate(sheet.rows()):
        values = {
            name: cells.get(column_by_header[header])
            for name, header in PARCEL_HEADERS.items()
        }
        if (
            row_no > 1
            and last_positions.get(row_no, position) == position
            and any(values.values())
        ):
            parcel_count += 1
            if with_parcels:
                yield {"row_no": row_no, **values}
    yield {"status": OK, "missing_columns": [], "product_rows": parcel_count}


def _validate_sheet(sheet: xlsx.FirstSheet) -> tuple[dict[int, str], dict[int, int]]:
    """Scan the sheet and return its header and the last position of each out-of-order row number.

    If a row number is duplicated, the last occurrence is used. Sheets written by spreadsheet
    applications have no such rows.
    """
    header, last_positions, max_row_no = {}, {}, 0
    for position, (row_no, cells) in enumerate(sheet.rows()):
        if row_no == 1:
            header = cells
        if row_no <= max_row_no:
            last_positions[row_no] = position
        max_row_no = max(max_row_no, row_no)
    return header, last_positions
