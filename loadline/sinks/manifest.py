"""Atomic multi-table commits that overwrite rows by key.

    commits/N.json                         metadata for commit N; published last, atomically
    manifest/V/                            the keys that version V replaced
    versions/<table>/version=V/            immutable data files for those keys

The manifest maps each key to its current version. A key with no rows in that version is empty, so
deleting the rows of a million keys is an ordinary write. A failed write leaves only orphan files,
and readers continue to see the last commit across all tables. A reader that tracks its last commit
can read changes incrementally. Many small commits can be compacted into one version without
blocking concurrent readers or writers.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from loadline import files
from loadline.frames import create_small_df, union_by_name
from loadline.operators.ordered import get_latest_per_key
from loadline.session import run_concurrently, map_concurrently
from loadline.sinks.tables import write_counted
from loadline.workspace import materialize

ADDED, WITHDRAWN = "added", "withdrawn"

# Beyond this many parts, a commit compacts the manifest into a single part.
MANIFEST_PARTS = 32

_MANIFEST = "manifest"
_BUCKETS = 1024


class ConcurrentCommitError(RuntimeError):
    """A concurrent commit replaced one of the same keys. Nothing was published; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a folder's tables as of commit ``number``.

    ``written`` holds the number of rows that this commit wrote to each table.
    """

    spark: SparkSession
    folder: str
    number: int = 0
    key: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    schemas: dict[str, dict] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    folder_per_key: bool = True

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, number: int | None = None
    ) -> "Snapshot":
        """Load commit ``number``, or the latest by default. Commit 0 is the initial empty state."""
        number = _find_last_commit(spark, folder) if number is None else number
        metadata = (
            files.read_json(spark, _commit_path(folder, number)) if number else {}
        )
        if metadata is None:
            raise FileNotFoundError(f"{folder} has no commit {number}")
        return cls(spark, folder, number, **metadata)

    def manifest(self, among: DataFrame | None = None) -> DataFrame:
        """Return each key with its current ``version`` and any writer-supplied metadata.

        ``among`` restricts the result to the given values of the first key column. Range and hash
        bucket filters let Parquet skip row groups that cannot match.
        """
        schema = self._schema(_MANIFEST)
        df = self._manifest_parts()
        if among is not None:
            key_col = self.key[0]
            key_stats = F.min(key_col), F.max(key_col), collect_set(_bucket(key_col))
            low, high, buckets = among.agg(*key_stats).first()
            pruned_df = df.filter(
                col(key_col).between(low, high) & col("bucket").isin(buckets)
            )
            df = pruned_df.join(among, key_col, "semi")
        if len(self.parts) > 1:
            df = get_latest_per_key(df, self.key, ["commit"])
        return df.select(*schema.names).drop("bucket")

    def read(self, table: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally for the keys or key prefixes in ``among``."""
        schema = self._schema(table)
        entries = self.manifest(among)
        if among is not None:
            entries = entries.join(
                among, [c for c in self.key if c in among.columns], "semi"
            )
        key_col = col(self.key[0])
        # Safe to collect: the version count is bounded by the commit count, not by data size.
        manifest_stats = collect_set("version"), F.min(key_col), F.max(key_col)
        versions, low, high = entries.agg(*manifest_stats).first()
        if not versions:
            return create_small_df(self.spark, schema)
        root = f"{self.folder}/versions/{table}"
        reader = self.spark.read.schema(
            StructType(schema.fields[:]).add("version", "string")
        )
        df = reader.option("basePath", root).parquet(
            *(f"{root}/version={v}" for v in versions)
        )
        pruned_df = df.filter(key_col.between(low, high))
        return pruned_df.join(entries, [*self.key, "version"], "semi").select(
            *schema.names
        )

    def changes(self, table: str, since: int) -> DataFrame:
        """Return rows added or withdrawn after commit ``since``, labeled by a ``change`` column.

        Only keys modified by later commits are read. The result is the net change: rows that were
        added and then removed, or rewritten unchanged, are omitted. Duplicates count individually.
        """
        if not since:
            return self.read(table).withColumn("change", lit(ADDED))
        keys = materialize(self._named_since(since).distinct())
        columns = self._schema(table).names
        snapshots = {1: self, -1: Snapshot.open(self.spark, self.folder, since)}
        signed = (
            s.read(table, keys).withColumn("_sign", lit(n))
            for n, s in snapshots.items()
        )
        delta = F.sum("_sign").cast("int")
        change = array_repeat(when(delta > 0, ADDED).otherwise(WITHDRAWN), F.abs(delta))
        return (
            union_by_name(*signed)
            .groupBy(*columns)
            .agg(explode(change).alias("change"))
        )

    def commit(
        self,
        keys: DataFrame,
        key: list[str],
        tables: Mapping[str, DataFrame],
        folder_per_key: bool = False,
    ) -> "Snapshot":
        """Atomically replace the rows for ``keys`` in all ``tables``, preserving other keys.

        ``keys`` has one row per non-null ``key``; its other columns are stored as metadata. If a
        row supplies its current ``version``, only its metadata is updated. Every commit to a folder
        must use the same key columns and tables.

        If other jobs have committed since this snapshot, the commit is rebased onto the latest one
        without rewriting its tables. It conflicts only if they replaced one of its ``keys``.
        """
        self._check_kind(key, tables)
        version = self._next_name()
        existing_version = col("version") if "version" in keys.columns else lit(None)
        entries = keys.withColumn("version", coalesce(existing_version, lit(version)))

        def write(name: str) -> int:
            path = f"{self.folder}/versions/{name}/version={version}"
            return write_counted(tables[name], path, key if folder_per_key else None)

        (parts, manifest_df), counts = run_concurrently(
            self.spark,
            lambda: self._write_manifest(entries, key),
            lambda: map_concurrently(self.spark, write, tables),
        )
        outputs = {**tables, _MANIFEST: manifest_df}
        base = self
        metadata = {
            "key": key,
            "parts": parts,
            "schemas": {name: df.schema.jsonValue() for name, df in outputs.items()},
            "written": dict(zip(tables, counts)),
            "folder_per_key": folder_per_key,
        }
        while not base._publish_next(metadata):
            base = base._overtaken(keys, key, tables)
            metadata["parts"], _ = base._write_manifest(entries, key)
        return Snapshot(self.spark, self.folder, base.number + 1, **metadata)

    def compact(self, since: int = 0) -> "Snapshot":
        """Compact the rows of keys modified after commit ``since`` into one version, sorted by key.

        Reads then open a few large files instead of several per commit. Keys keep their ``commit``
        number, so senders see no changes and other writers do not conflict. Concurrent updates to a
        key are preserved. Earlier commits remain readable.
        """
        modified_keys = self._named_since(since)
        if self.folder_per_key:
            raise ValueError(
                f"{self.folder} has a folder per key, and needs no compaction"
            )
        keys = materialize(modified_keys.distinct())
        version = self._next_name()
        tables = [name for name in self.schemas if name != _MANIFEST]

        def write(name: str) -> int:
            df = self.read(name, keys)
            # Also sort by the non-key columns so a skewed key can span several tasks.
            sorted_df = df.orderBy(*self.key, *df.drop(*self.key).columns)
            return write_counted(
                sorted_df, f"{self.folder}/versions/{name}/version={version}"
            )

        row_counts = dict(zip(tables, map_concurrently(self.spark, write, tables)))
        base = self
        is_compacted = col("commit").between(since + 1, self.number)
        new_version = when(is_compacted, version).otherwise(col("version"))
        while True:
            part = base._next_name()
            entries = base.manifest().withColumn("version", new_version)
            base._write_part(
                part, entries.orderBy(_bucket(self.key[0]), *self.key), self.key
            )
            metadata = {
                "key": self.key,
                "parts": [part],
                "schemas": base.schemas,
                "written": row_counts,
                "folder_per_key": False,
            }
            if base._publish_next(metadata):
                return Snapshot(self.spark, self.folder, base.number + 1, **metadata)
            base = base._overtaken(keys.limit(0), self.key, tables)

    def _check_kind(self, key: list[str], tables: Iterable[str]) -> None:
        if self.number and (key, {*tables, _MANIFEST}) != (self.key, set(self.schemas)):
            raise FileExistsError(
                f"{self.folder} belongs to another job; choose another folder"
            )

    def _next_name(self) -> str:
        return f"{self.number + 1}-{uuid.uuid4().hex}"

    def _write_manifest(
        self, updates: DataFrame, key: list[str]
    ) -> tuple[list[str], DataFrame]:
        """Write the next commit's manifest part; return all part names and the rows written."""
        part = self._next_name()
        entries = updates.withColumn("commit", lit(self.number + 1))
        parts = [*self.parts, part]
        if len(parts) > MANIFEST_PARTS:
            unchanged = self.manifest().join(updates, key, "anti")
            entries = entries.unionByName(unchanged).orderBy(_bucket(key[0]), *key)
            parts = [part]
        return parts, self._write_part(part, entries, key)

    def _write_part(self, part: str, listed: DataFrame, key: list[str]) -> DataFrame:
        listed = listed.withColumn("bucket", _bucket(key[0]))
        listed.write.parquet(f"{self.folder}/{_MANIFEST}/{part}")
        return listed

    def _publish_next(self, metadata: dict) -> bool:
        return files.publish_json(
            self.spark, _commit_path(self.folder, self.number + 1), metadata
        )

    def _overtaken(
        self, keys: DataFrame, key: list[str], tables: Iterable[str]
    ) -> "Snapshot":
        """Return the latest snapshot after checking newer commits for conflicts on ``keys``."""
        latest = Snapshot.open(self.spark, self.folder)
        if latest.number == self.number:
            raise OSError(
                f"Commit {self.number + 1} could not be stored in {self.folder}"
            )
        latest._check_kind(key, tables)
        if not latest._named_since(self.number).join(keys, key, "semi").isEmpty():
            raise ConcurrentCommitError(
                f"Another job replaced the same keys in {self.folder}"
            )
        return latest

    def _named_since(self, number: int) -> DataFrame:
        if not 0 <= number <= self.number:
            raise ValueError(
                f"Commit {number} does not lie between 0 and {self.number}"
            )
        return self._manifest_parts().filter(col("commit") > number).select(*self.key)

    def _manifest_parts(self) -> DataFrame:
        paths = (f"{self.folder}/{_MANIFEST}/{part}" for part in self.parts)
        return self.spark.read.schema(self._schema(_MANIFEST)).parquet(*paths)

    def _schema(self, table: str) -> StructType:
        if table not in self.schemas:
            raise FileNotFoundError(
                f"No table {table} has been committed to {self.folder}"
            )
        return StructType.fromJson(self.schemas[table])


def _bucket(key_col: str) -> Column:
    """Compute a key's hash bucket, casting to string so int and bigint values hash identically."""
    return pmod(F.hash(col(key_col).cast("string")), lit(_BUCKETS))


def _commit_path(folder: str, number: int) -> str:
    return f"{folder}/commits/{number}.json"


def _find_last_commit(spark: SparkSession, folder: str) -> int:
    """Find the latest commit number by exponential search.

    Commit numbers are contiguous, so no directory listing is needed.
    """
    latest, step = 0, 1
    while files.exists(spark, _commit_path(folder, latest + step)):
        latest, step = latest + step, 2 * step
    while step := step // 2:
        latest += step * files.exists(spark, _commit_path(folder, latest + step))
    return latest
