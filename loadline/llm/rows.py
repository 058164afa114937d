"""Helpers to key, group and enrich rows whose ids may be null, duplicated or heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    nullif,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from loadline.operators.ordered import number_rows
from loadline.operators.skew import SLICE_COLUMN
from loadline.workspace import materialize

BROADCAST_ROWS = 500_000

# Nullable to match keys read from a table; a mismatch would add a shuffle when joining the two.
ROW_KEY_TYPE = "struct<id:long,digest:long>"

_MAX_ID = 2**63 - 1


def build_document_key() -> Column:
    """Build a composite key from a document's id and text hash. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(coalesce(doc_id, lit(_MAX_ID)), xxhash64(doc_id, "text")).cast(
        ROW_KEY_TYPE
    )


def extract_doc_id(key: Column) -> Column:
    return nullif(key["id"], lit(_MAX_ID))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow, fixed-width rows if it is small."""
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def add_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add ``build_columns(expr)``, evaluating the expensive ``expr`` only once per row.

    The expression is wrapped in ``explode`` because the optimizer would otherwise inline it into
    every downstream filter.
    """
    temp_col = get_unused_column_name(df, "record")
    evaluated = df.withColumn(temp_col, explode(array(expr)))
    return evaluated.withColumns(build_columns(col(temp_col))).drop(temp_col)


def add_lookup_columns(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``table`` on ``key`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. ``table``
    must be unique on its ``key`` column. If it is materialized, Spark broadcasts it when its actual
    size allows, and otherwise splits hot keys across tasks.
    """
    temp_col = get_unused_column_name(df, "found")
    joined = df.join(
        table.select(struct("*").alias(temp_col)), key == col(temp_col)["key"], "left"
    )
    return joined.withColumns(build_columns(col(temp_col))).drop(temp_col)


def collect_in_chunks(
    df: DataFrame, keys: Sequence[str], value_col: str, size: int
) -> DataFrame:
    """Collect each key's values into sorted arrays of up to roughly ``size``, salting hot keys."""
    hot_keys = materialize(df.groupBy(*keys).count().filter(col("count") > size))
    salt = pmod(xxhash64(value_col), ceil(col("count") / size))
    return (
        df.join(broadcast_if_small(hot_keys), list(keys), "left")
        .groupBy(*keys, salt.alias("tile"))
        .agg(sort_array(collect_list(value_col)).alias(value_col))
        .drop("tile")
    )


def disambiguate_hashes(
    df: DataFrame, name: str, duplicate_hashes: DataFrame
) -> DataFrame:
    """Assign a distinct hash to each row whose hash column ``name`` is in ``duplicate_hashes``.

    Identical rows are numbered partition by partition. They are interchangeable, so the result
    does not depend on partitioning.
    """
    duplicate_hashes = broadcast_if_small(duplicate_hashes.toDF(name))
    colliding_rows = materialize(
        df.join(duplicate_hashes, name, "left_semi")
        .select(struct("*").alias("row"), spark_partition_id().alias(SLICE_COLUMN))
        .withColumn("content", xxhash64(to_json("row")))
    )
    numbered = number_rows(colliding_rows, ["content"], ["content"], "number")
    rehashed = col("row").withField(name, xxhash64("content", "number"))
    unchanged_rows = df.join(duplicate_hashes, name, "left_anti")
    return unchanged_rows.union(numbered.select(rehashed.alias("row")).select("row.*"))
