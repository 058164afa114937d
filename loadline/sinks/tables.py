"""Result table writers. A job writes each table to a fixed path under its output folder."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from loadline import files
from loadline.frames import create_small_df, struct_type
from loadline.operators.ordered import get_latest_per_key

_COMPLETE = "_COMPLETE"
_RECENT = "_RECENT"


def prepare_overwrite_path(rows: DataFrame, folder: str, name: str) -> str:
    """Return the output path for ``rows`` after checking that it is safe to overwrite.

    An existing path must be previous job output, identified by a hidden marker file next to it.
    It also must not be an input of ``rows``, because Spark clears the target before reading.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    marker = f"{folder}/.{name}.loadline"
    if not files.exists(spark, path):
        files.write_bytes(spark, marker, b"")
        return path
    if not files.exists(spark, marker):
        raise FileExistsError(
            f"{path} was not written by Loadline; choose another output folder"
        )
    target = PurePosixPath(urlparse(files.uri(spark, path)).path)
    if any(
        PurePosixPath(urlparse(file).path).is_relative_to(target)
        for file in rows.inputFiles()
    ):
        raise FileExistsError(
            f"{path} is an input of this job; choose another output folder"
        )
    return path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files."""
    path = prepare_overwrite_path(rows, folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_counted(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> int:
    """Write a table to a new path and return the row count observed during the write."""
    metrics = Observation()
    rows.observe(metrics, count("*").alias("rows")).write.parquet(
        path, partitionBy=partition_by
    )
    return metrics.get["rows"]


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that stores each write in its own ``version=N`` partition.

    Rewriting a version overwrites it, so micro-batch replays and job reruns are idempotent. Partial
    writes are invisible to readers. Without a ``key``, the table is the union of its versions. With
    one, reads return the latest row per key: an upsert writes only its own rows, and every
    ``snapshot_every``-th version is a full snapshot to limit read amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    snapshot_every: int = 50

    def versions(self) -> list[int]:
        """Return the completed versions that a read or replay may still need."""
        recent = files.read_json(self.spark, f"{self.path}/{_RECENT}")
        return self._complete(recent["versions"] if recent else ["*"])

    def write(
        self,
        rows: DataFrame,
        version: int,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write the schema's columns of ``rows`` as a version. ``prune`` filters full snapshots."""
        rows = rows.select(*struct_type(self.schema).names)
        if self._is_snapshot(version):
            previous_df = self.read(before=version).withColumn(
                "version", lit(version - 1)
            )
            rows = self._newest(
                previous_df.union(rows.withColumn("version", lit(version)))
            )
            # Sort by key so reads can skip row groups using Parquet statistics.
            rows = (prune(rows) if prune else rows).orderBy(*self.key)
        if self.key:
            later_versions = [v for v in self.versions() if v > version]
            recent_versions = [*self._needed(before=version), version, *later_versions]
            files.write_json(
                self.spark, f"{self.path}/{_RECENT}", {"versions": recent_versions}
            )
        write_table(rows, self.path, f"version={version}")
        files.write_bytes(self.spark, f"{self.path}/version={version}/{_COMPLETE}", b"")

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to versions below ``before`` and keys in ``among``."""
        folders = [f"{self.path}/version={version}" for version in self._needed(before)]
        if not folders:
            return create_small_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if among is not None:
            keys = among.select(*self.key).distinct()
            key_col = col(self.key[0])
            df = df.filter(
                key_col.between(*among.agg(F.min(key_col), F.max(key_col)).first())
            )
            df = df.join(keys, list(self.key), "semi").select(*df.columns)
        return self._newest(df) if self.key and len(folders) > 1 else df.drop("version")

    def _needed(self, before: int | None) -> list[int]:
        """Return the versions to read, starting from the latest applicable snapshot.

        Falls back to a full listing if no recent version precedes ``before``.
        """
        versions = self.versions()
        if before is not None and versions and before <= versions[0]:
            versions = self._complete(["*"])
        versions = [
            version for version in versions if before is None or version < before
        ]
        snapshot_version = max(filter(self._is_snapshot, versions), default=0)
        return [version for version in versions if version >= snapshot_version]

    def _complete(self, candidates: Sequence[int | str]) -> list[int]:
        patterns = ",".join(f"version={version}/{_COMPLETE}" for version in candidates)
        markers = files.glob(self.spark, f"{self.path}/{{{patterns}}}")
        return sorted(
            int(re.findall(r"version=(\d+)", marker)[-1]) for marker in markers
        )

    def _is_snapshot(self, version: int) -> bool:
        return bool(self.key) and version > 0 and version % self.snapshot_every == 0

    def _newest(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.key, ["version"]).select(
            *rows.drop("version").columns
        )
