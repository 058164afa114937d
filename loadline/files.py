"""Small-file I/O and directory listings on any Hadoop file system (HDFS, S3, local, ...)."""

import contextlib
import json
import os
import uuid
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, as Spark reports it for input files."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/loadline-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextlib.contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` that is deleted when the context exits."""
    path = f"{parent}/scope-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    write_bytes(spark, path, json.dumps(record, ensure_ascii=False, indent=2).encode())


def publish_json(spark: SparkSession, path: str, record: dict) -> bool:
    """Publish a complete JSON record via a temporary file. Return False if ``path`` exists.

    The existence check and publish are atomic on HDFS and on mounted file systems that support
    hard links. On object stores there is a race window between the two.
    """
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, record)
    (fs, target), (_, source) = _resolve(spark, path), _resolve(spark, temp_path)
    parsed_uris = [urlparse(uri(spark, p)) for p in (temp_path, path)]
    if parsed_uris[0].scheme == "file":
        # A local rename would silently overwrite a concurrent writer's file; a hard link fails.
        with contextlib.suppress(OSError):
            os.link(*(unquote(parsed.path) for parsed in parsed_uris))
            fs.delete(source, False)
            return True
    return not fs.exists(target) and fs.rename(source, target)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON record at ``path``, or None if the file is missing or partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError:
        return None
