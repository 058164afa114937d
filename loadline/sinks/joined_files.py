"""Write one sorted CSV file per key, distributing the sorting and formatting across tasks."""

import re
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame

from loadline.frames import create_small_df
from loadline.functions.basics import column
from loadline.session import parallelism
from loadline.task_files import list_folder, task_uri
from loadline.workspace import scratch_path, scratch_scope

_COPY_BUFFER_BYTES = 2**22


def write_file_per_key(
    df: DataFrame,
    path: str,
    key: str,
    order: str,
    fields: Sequence[Column | str],
    file_name: str,
    head: bytes,
    options: Mapping[str, object],
) -> None:
    """Overwrite ``path`` with one file per ``key=...`` partition, each starting with ``head``.

    Spark range-partitions and sorts the rows, then writes part files in parallel. Each key's parts
    are then concatenated in order as raw bytes by a single task. The output goes to a temporary
    file that is renamed on completion, so failed or duplicate task attempts are safe.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        parts_path = scratch_path(spark, "parts")
        sorted_df = df.repartitionByRange(key, order).sortWithinPartitions(key, order)
        # Alias the fields, as Spark would omit one that shares the partition column's name.
        aliased_cols = (
            column(field).alias(f"field_{i}") for i, field in enumerate(fields)
        )
        sorted_df.select(*aliased_cols, key).write.partitionBy(key).csv(
            parts_path, **options
        )
        # Overwrite with an empty DataFrame to clear the previous export.
        create_small_df(spark, df.schema).write.partitionBy(key).csv(
            path, mode="overwrite"
        )
        source_uri = task_uri(spark, parts_path)
        target_uri = task_uri(spark, path)

        def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            source_fs, source_root = FileSystem.from_uri(source_uri)
            target_fs, target_root = FileSystem.from_uri(target_uri)
            for batch in batches:
                for partition_dir in batch["file_name"].to_pylist():
                    target_fs.create_dir(f"{target_root}/{partition_dir}")
                    temp_path = f"{target_root}/{partition_dir}/.{uuid.uuid4().hex}"
                    with target_fs.open_output_stream(temp_path) as output:
                        output.write(head)
                        _copy_parts(source_fs, f"{source_root}/{partition_dir}", output)
                    target_fs.move(
                        temp_path, f"{target_root}/{partition_dir}/{file_name}"
                    )
                yield batch

        dirs = list_folder(spark, parts_path).filter("is_folder").select("file_name")
        merged = dirs.repartition(parallelism(spark), "file_name").mapInArrow(
            merge_parts, dirs.schema
        )
        merged.write.save(format="noop", mode="append")


def _copy_parts(file_system: FileSystem, folder: str, output: pa.NativeFile) -> None:
    """Append Spark part files to ``output``, ordered by task number and per-task file counter."""
    entries = file_system.get_file_info(FileSelector(folder))
    parts = filter(
        None, (re.fullmatch(r"part-(\d+)-.*c(\d+)\.csv", f.base_name) for f in entries)
    )
    for part in sorted(parts, key=lambda part: (int(part[1]), int(part[2]))):
        with file_system.open_input_stream(f"{folder}/{part[0]}") as stream:
            shutil.copyfileobj(stream, output, _COPY_BUFFER_BYTES)
