"""List, read and write files inside Spark tasks using PyArrow file systems.

Spark's built-in readers list folders on the driver and silently skip empty and hidden files.
"""

import itertools
import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from loadline import files
from loadline.frames import create_small_df, union_by_name
from loadline.session import parallelism
from loadline.workspace import materialize

_NAMES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "millis": pa.int64(),
    }
)


def task_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's URI in the format ``FileSystem.from_uri`` expects."""
    return (
        quote(files.uri(spark, folder), safe="%/:@")
        .replace("s3a:", "s3:", 1)
        .rstrip("/")
    )


def list_folder(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """List a folder as ``file_name``, ``is_folder``, ``length`` and ``millis`` (modification time).

    Subfolders are replaced by their contents up to ``depth`` levels, with names relative to
    ``folder``. Tasks list each level's folders in parallel, and the result is materialized.
    """
    uri = task_uri(spark, folder)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        names = (name for batch in batches for name in batch["file_name"].to_pylist())
        file_infos = (
            info
            for name in names
            for info in _iter_children(file_system, f"{root}/{name}")
        )
        while chunk := list(itertools.islice(file_infos, _NAMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                [_file_info_to_record(info, root) for info in chunk], _LISTING_SCHEMA
            )

    def list_children(folders: DataFrame) -> DataFrame:
        return materialize(
            folders.mapInArrow(list_partition, from_arrow_schema(_LISTING_SCHEMA))
        )

    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    files_by_level = []
    level = list_children(
        create_small_df(spark, "file_name string", [{"file_name": ""}])
    )
    for _ in range(depth):
        files_by_level.append(level.where(~col("is_folder")))
        level = list_children(
            level.where("is_folder").repartition(parallelism(spark), "file_name")
        )
    return union_by_name(*files_by_level, level)


def _iter_children(file_system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries, lazily if it is local. PyArrow can only list others eagerly."""
    folder = folder.rstrip("/")
    if not isinstance(file_system, LocalFileSystem):
        yield from file_system.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        yield from (
            file_system.get_file_info(f"{folder}/{entry.name}") for entry in entries
        )


def _file_info_to_record(info: FileInfo, root: str) -> dict:
    return {
        "file_name": info.path[len(root) + 1 :],
        "is_folder": info.type == FileType.Directory,
        "length": info.size or 0,
        "millis": (info.mtime_ns or 0) // 10**6,
    }
