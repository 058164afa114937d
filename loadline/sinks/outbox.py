"""Outbox tables of JSON requests that a sender posts to the parcel service.

Each row holds the request's key columns and its body in ``payload``. Requests are committed
atomically with their accompanying reports; see ``manifest``.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, to_json

from loadline.frames import create_small_df
from loadline.operators.skew import SLICE_COLUMN, with_even_slice
from loadline.schemas import PARCEL_HEADERS
from loadline.session import parallelism
from loadline.sinks.manifest import Snapshot
from loadline.workspace import materialize

REQUESTS = "requests"


def _payload(json_keys: dict[str, str]) -> Column:
    body = struct(*(col(name).alias(json_key) for name, json_key in json_keys.items()))
    return to_json(body, {"ignoreNullFields": "false"}).alias("payload")


def create_payload() -> Column:
    return _payload(PARCEL_HEADERS)


def assignment_payload() -> Column:
    return _payload({"product_id": "productId", "driver_id": "driverId"})


def parse_parcel_payload(create_requests: DataFrame) -> DataFrame:
    """Parse the JSON payload of create requests and replace it with the six parcel columns."""
    body = from_json(
        "payload", ", ".join(f"{key} string" for key in PARCEL_HEADERS.values())
    )
    fields = {name: col("payload")[key] for name, key in PARCEL_HEADERS.items()}
    return (
        create_requests.withColumn("payload", body).withColumns(fields).drop("payload")
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read an outbox's requests as of its latest commit."""
    return Snapshot.open(spark, folder).read(REQUESTS)


def enqueue_new_requests(requests: DataFrame, folder: str, key: list[str]) -> int:
    """Enqueue requests whose key is not yet in the manifest and return the number written."""
    snapshot = Snapshot.open(requests.sparkSession, folder)
    if snapshot.key == key:
        requests = materialize(
            requests.join(snapshot.manifest(among=requests), key, "anti")
        )
    return snapshot.commit(requests.select(*key), key, {REQUESTS: requests}).written[
        REQUESTS
    ]


def date_key(spark: SparkSession, plan_date: datetime.date) -> DataFrame:
    return create_small_df(spark, "plan_date date", [{"plan_date": plan_date}])


def replace_date(
    tables: Mapping[str, DataFrame],
    folder: str,
    plan_date: datetime.date,
    based_on: int | None = None,
) -> Snapshot:
    """Atomically overwrite one date partition in all tables. An empty input clears the partition.

    If ``based_on`` is given, the write fails if a later commit has replaced the same date.
    """
    snapshot = Snapshot.open(tables[REQUESTS].sparkSession, folder, based_on)
    keys = date_key(snapshot.spark, plan_date)
    outputs = {
        name: df.withColumn("plan_date", lit(plan_date)) for name, df in tables.items()
    }
    return snapshot.commit(keys, ["plan_date"], outputs, folder_per_key=True)


def replace_runs(
    tables: Mapping[str, DataFrame], folder: str, runs: DataFrame
) -> Snapshot:
    """Atomically overwrite only the given runs in all tables, clearing those with no input rows.

    Runs share files to avoid the overhead of many small files. An outbox created with one folder
    per run keeps that layout.
    """
    snapshot = Snapshot.open(runs.sparkSession, folder)
    return snapshot.commit(
        runs, ["run_id"], tables, snapshot.number > 0 and snapshot.folder_per_key
    )


def partition_by_run(df: DataFrame, order: str) -> DataFrame:
    """Repartition and sort rows by run to produce a small number of output files.

    ``order`` names the column holding the 1-based row number within each run.
    """
    return (
        with_even_slice(df, order)
        .repartition(parallelism(df.sparkSession), "run_id", SLICE_COLUMN)
        .drop(SLICE_COLUMN)
        .sortWithinPartitions("run_id", order)
    )
