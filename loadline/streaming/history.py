"""Streaming job over the daily history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, count, inline

from loadline.frames import create_small_df
from loadline.operators.features import (
    STATISTICS,
    select_dated_readings,
    compute_recent_workload,
)
from loadline.sinks.tables import VersionedTable
from loadline.streaming.job import StreamJob


def trailing_features(history: DataFrame, folder: str) -> StreamJob:
    """Maintain each courier's workload statistics over a trailing window of their latest rows.

    The table stores the rows in the window. Each micro-batch is merged with them and the window is
    recomputed, so late rows are ordered by date and rows outside the window are never needed again.
    """
    spark = history.sparkSession
    readings = select_dated_readings(history)
    schema = compute_recent_workload(
        create_small_df(spark, readings.schema)
    ).schema.add("records", "long")
    table = VersionedTable(spark, f"{folder}/table", schema, ["driver_id"])

    def commit(batch: DataFrame, version: int) -> None:
        batch_counts = batch.groupBy("driver_id").agg(count("*").alias("records"))
        existing = table.read(before=version, among=batch_counts)
        grouped_counts = (
            existing.select(*batch_counts.columns)
            .union(batch_counts)
            .groupBy("driver_id")
        )
        merged_readings = existing.select("driver_id", inline("recent")).unionByName(
            batch
        )
        totals = grouped_counts.agg(F.sum("records").alias("records"))
        table.write(
            compute_recent_workload(merged_readings).join(totals, "driver_id"), version
        )

    def read_result() -> DataFrame:
        return table.read().select(
            "driver_id",
            "records",
            array_min("recent.work_date").alias("first_date"),
            array_max("recent.work_date").alias("last_date"),
            *STATISTICS,
        )

    return StreamJob(readings, folder, commit, read_result)
