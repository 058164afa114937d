"""Derive IDs for uploaded files and restore uploads from an archive table."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64

from loadline import files
from loadline.functions.basics import ColumnOrName
from loadline.task_files import task_uri


def upload_id(file_name: ColumnOrName) -> Column:
    """Return an upload's ID: the numeric stem (17 for "17.xlsx"), or else a hash of the name."""
    numeric_stem = regexp_extract(file_name, r"^(0|-?[1-9][0-9]*)\.[^.]+$", 1)
    return coalesce(numeric_stem.try_cast("bigint"), xxhash64(file_name))


def restore_uploads(
    archive: DataFrame, key_column: str, content_column: str, folder: str, suffix: str
) -> int:
    """Write archived uploads to ``<key><suffix>`` files for replay and return the file count.

    Executors write directly to the folder through PyArrow file systems. Writes are idempotent, so
    task retries are safe.
    """
    files.make_folder(archive.sparkSession, folder)
    uri = task_uri(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, data in zip(batch[key_column].to_pylist(), batch[content_column]):
                with file_system.open_output_stream(f"{root}/{name}{suffix}") as stream:
                    stream.write(data.as_buffer())
            yield batch.select([key_column])

    uploads = archive.select(key_column, col(content_column).cast("binary"))
    return uploads.mapInArrow(write_files, f"{key_column} bigint").count()
