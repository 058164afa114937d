"""Spark session setup for the CLI, plus configuration and concurrency helpers for any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS = "spark.loadline.sliceRows"
BLOCK_ENTRIES = "spark.loadline.blockEntries"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A file stream launches one listing task per new file, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for Loadline jobs; ``settings`` override the defaults."""
    config = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("loadline").config(map=config).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Overrides are visible to other threads, so they must not affect query results.
    """
    previous = {
        key: old for key, new in settings.items() if (old := spark.conf.get(key)) != new
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, old in previous.items():
            spark.conf.set(key, old)


def split_codegen_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of generated methods for jobs with long expressions.

    The JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return overriding(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "65536"))


def get_max_block_entries(spark: SparkSession) -> int:
    """Return the maximum number of roster entries an allocation task holds in memory."""
    return int(spark.conf.get(BLOCK_ENTRIES, "100000"))


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to a few items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread gets its own copy of the caller's scratch scope and Spark job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
