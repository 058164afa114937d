"""Skew-safe ordered operations per key that avoid sorting a hot key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from loadline.functions.basics import ColumnOrName, column
from loadline.operators.skew import (
    SLICE_COLUMN,
    find_hot_keys,
    compute_slice_count,
    with_slice,
)

OFFSET_COLUMN = "_offset"


def exclusive_prefix_sum(
    weight: ColumnOrName, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the window sum of ``weight`` over preceding rows. Use only for small groups."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - column(weight)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows with the same non-null keys.

    A table too large for one task is range-partitioned on the first order column, which must be
    numeric. Each slice is summed independently, then offset by the totals of the preceding
    slices. Callers may supply precomputed slices in SLICE_COLUMN.
    """
    if SLICE_COLUMN not in df.columns:
        num_slices = compute_slice_count(df.sparkSession, df.count())
        if num_slices == 1:
            return df.withColumn(output_col, exclusive_prefix_sum(weight, keys, order))
        df = with_slice(df, order[0], num_slices)
    slice_keys = [*keys, SLICE_COLUMN]
    return (
        df.withColumn(output_col, exclusive_prefix_sum(weight, slice_keys, order))
        .join(compute_slice_offsets(df, keys, weight), slice_keys)
        .select(
            *df.drop(SLICE_COLUMN).columns,
            (col(output_col) + col(OFFSET_COLUMN)).alias(output_col),
        )
    )


def compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], weight: ColumnOrName
) -> DataFrame:
    """Compute OFFSET_COLUMN per key and slice: the total weight of the key's preceding slices."""
    totals = df.groupBy(*keys, SLICE_COLUMN).agg(F.sum(weight).alias("_total"))
    return totals.select(
        *keys,
        SLICE_COLUMN,
        exclusive_prefix_sum("_total", keys, [SLICE_COLUMN]).alias(OFFSET_COLUMN),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key."""
    return with_exclusive_prefix_sum(df, keys, order, lit(1), output_col).withColumn(
        output_col, col(output_col) + 1
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = struct(*order) if len(order) > 1 else order[0]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), sort_key).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*")


def get_last_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key. Spark also applies this limit before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked_df = df.withColumn("_age", row_number().over(newest_first))
    return ranked_df.filter(col("_age") <= n).drop("_age")


def with_lookback_columns(
    df: DataFrame,
    key: str,
    period: str,
    position: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns, keeping only rows with at least ``lookback`` preceding rows for their key.

    Rows are ordered by ``period``, then by the unique numeric ``position``. These columns and ``key``
    must be non-null. ``build_columns`` receives that window and may look back ``lookback`` rows.

    A non-skewed key uses one window partition. A hot key is split into chunks by period and position
    range, and each chunk includes a copy of the rows just before it so it can be computed independently.
    """
    partition_cols = [key]
    df = df.withColumn("_borrowed", lit(False))
    if hot_keys := find_hot_keys(df, key):
        is_hot = col(key).isin(*hot_keys)
        num_slices = compute_slice_count(df.sparkSession, sum(hot_keys.values()))
        df = (
            with_slice(df, position, num_slices, among=is_hot)
            .withColumn("_chunk", when(is_hot, struct(period, SLICE_COLUMN)))
            .drop(SLICE_COLUMN)
        )
        df = df.unionByName(
            _build_overlap_rows(df.filter(is_hot), key, [period, position], lookback)
        )
        partition_cols.append("_chunk")
    window = Window.partitionBy(*partition_cols).orderBy(period, position)
    return (
        df.withColumns({**build_columns(window), "_place": row_number().over(window)})
        .filter((col("_place") > lookback) & ~col("_borrowed"))
        .drop("_place", "_borrowed", "_chunk")
    )


def _build_overlap_rows(
    df: DataFrame, key: str, order: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the ``lookback`` rows preceding each chunk, labelled with that chunk.

    Only a chunk's last rows can be needed by later chunks. Among those rows, each is copied to every
    other chunk that appears within the next ``lookback`` rows, which also handles short chunks.
    """
    lookahead_window = Window.partitionBy(key).orderBy(*order).rowsBetween(1, lookback)
    return (
        get_last_n_per_key(df, [key, "_chunk"], order, lookback)
        .withColumn("_borrowers", collect_set("_chunk").over(lookahead_window))
        .withColumn("_chunk", explode(array_except("_borrowers", array("_chunk"))))
        .withColumn("_borrowed", lit(True))
        .drop("_borrowers")
    )
