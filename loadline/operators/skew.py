"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

A shared account, a central district or one depot may account for a third of a table. Data collected
to the Spark driver is bounded by the constants below, regardless of table size.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from loadline.session import parallelism, slice_rows

SLICE_COLUMN = "_slice"

MAX_HOT_KEYS = 4096
MAX_SLICES = 50_000


def find_hot_keys(
    df: DataFrame, key: str, threshold: int | None = None
) -> dict[object, int]:
    """Return row counts for the most frequent non-null keys with more than ``threshold`` rows.

    A key excluded only by the MAX_HOT_KEYS limit accounts for less than 1/MAX_HOT_KEYS of the
    table. Callers treat it as non-skewed, which does not affect results.
    """
    top_keys = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .filter(col("count") > (threshold or slice_rows(df.sparkSession)))
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return dict(top_keys)


def compute_slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of slices. If splitting is needed, use several per task to balance load."""
    min_slices = math.ceil(row_count / slice_rows(spark))
    return 1 if min_slices <= 1 else max(min_slices, 4 * parallelism(spark))


def with_slice(
    df: DataFrame, position: str, num_slices: int, among: Column | None = None
) -> DataFrame:
    """Add SLICE_COLUMN, the index of the row's quantile bucket on ``position``.

    Quantiles keep the slices balanced regardless of the distribution, and the slice index is
    non-decreasing in ``position``. If ``among`` is given, only rows matching that condition are
    bucketed; all others get slice 0.
    """
    among = lit(True) if among is None else among
    num_slices = min(max(num_slices, 2), MAX_SLICES)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = df.filter(among).approxQuantile(
        position, probabilities, relativeError=0.2 / num_slices
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol=position,
        outputCol=SLICE_COLUMN,
    )
    return bucketizer.transform(df).withColumn(
        SLICE_COLUMN, when(among, col(SLICE_COLUMN).cast("int")).otherwise(0)
    )


def with_even_slice(df: DataFrame, position: str) -> DataFrame:
    """Add SLICE_COLUMN from a 1-based row number per key, without computing quantiles."""
    return df.withColumn(
        SLICE_COLUMN, floor(col(position) / slice_rows(df.sparkSession))
    )


def salted_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the hot keys in ``df``.

    Adaptive query execution splits a skewed join only if neither side is already partitioned by the
    join key, so a join next to an aggregation on that key needs explicit salting. The salt is derived
    from ``spread_by``, a column that should vary within each key.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(table, key, how)
    num_salts = when(
        col(key).isin(*hot_keys), 4 * parallelism(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
