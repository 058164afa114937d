"""Scratch space on shared storage, so intermediate results survive executor loss."""

import contextlib
import contextvars
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadline import files
from loadline.session import overriding, map_concurrently

SHARED_FOLDER = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)
_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the cluster's shared folder."""
    parent = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = files.make_temporary_folder(spark, parent)
        return _application_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path tied to the active scratch scope, or to the application if none."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch paths and materialized tables created within the scope."""
    with files.short_lived_folder(spark, application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to scratch storage and reading it back.

    Besides truncating lineage, Parquet enables downstream column pruning and gives the optimizer
    actual sizes. A checkpoint would retain the size estimates, which blow up in iterative jobs.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect small aggregate metrics without a second job."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized, observation.get


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return map_concurrently(tables[0].sparkSession, materialize, tables)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate data.

    Shuffle files are removed as soon as each table is written; Spark would otherwise keep them
    until the next garbage collection. A long job thus only needs disk space for its largest step.
    """
    path = scratch_path(spark, "table")
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS), scratch_scope(spark):
        return _write_and_reload(build_df(), path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
