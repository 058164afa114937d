"""Generic DataFrame utilities with no domain logic."""

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadline.session import parallelism


def struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict] = ()
) -> DataFrame:
    """Create a small or empty DataFrame, using Arrow to avoid starting Python workers."""
    spark_schema = struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition before expensive per-row work if there are too few partitions for the cluster."""
    num_partitions = parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= num_partitions
        else df.repartition(num_partitions, key)
    )


def order_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort by a unique key so that floating-point sums are exactly reproducible."""
    return df.repartition(parallelism(df.sparkSession), key).sortWithinPartitions(key)
