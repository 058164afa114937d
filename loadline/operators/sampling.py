"""Reproducible random splits and batches of exact size.

Randomness comes from a seeded hash of ``record_id``, so results are independent of partitioning
and task retries. xxhash64 is a bijection on 64-bit integers, so distinct ids never collide.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadline.frames import repartition_if_needed
from loadline.operators.ordered import number_rows
from loadline.operators.skew import SLICE_COLUMN, with_slice
from loadline.session import slice_rows

SEED = 42
EPOCHS = 15
BATCH_SIZE = 64

TRAIN = "train"
VALIDATION = "validation"

_DIGIT_BITS = 8
_FIRST_SHIFT = 64 - _DIGIT_BITS


def fifth_rounded_up(count: int) -> int:
    return (count + 4) // 5


def fifth_rounded_down(count: int) -> int:
    return count // 5


def draw(epoch: Column | int = 0, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash per sample. Epoch 0 is used for the holdout split."""
    return xxhash64(lit(seed), lit(epoch), "record_id")


def with_holdout_split(
    df: DataFrame,
    size_fn: Callable[[int], int],
    output_col: str = "split",
    seed: int = SEED,
) -> DataFrame:
    """Add a split column that assigns exactly ``size_fn(row count)`` random rows to validation.

    Only the cutoff hash is needed, so the rows are neither shuffled nor sorted. Finding the cutoff
    scans the input several times, so pass a materialized DataFrame.
    """
    hashes = df.select(draw(seed=seed).alias("draw"))
    prefix_counts = _counts_by_prefix(hashes, _FIRST_SHIFT)
    holdout_size = size_fn(sum(count for _, count in prefix_counts))
    if holdout_size == 0:
        return df.withColumn(output_col, lit(TRAIN))
    cutoff = _radix_select(hashes, holdout_size, prefix_counts, _FIRST_SHIFT)
    return df.withColumn(
        output_col, when(draw(seed=seed) <= cutoff, VALIDATION).otherwise(TRAIN)
    )


def _counts_by_prefix(hashes: DataFrame, shift: int) -> list[Row]:
    return sorted(hashes.groupBy(shiftright("draw", shift)).count().collect())


def _radix_select(
    hashes: DataFrame, rank: int, prefix_counts: list[Row], shift: int
) -> int:
    """Return the ``rank``-th smallest hash, narrowing by prefix until a top-k fits in one task."""
    while rank > slice_rows(hashes.sparkSession):
        for prefix, count in prefix_counts or _counts_by_prefix(hashes, shift):
            if rank <= count:
                hashes = hashes.filter(shiftright("draw", shift) == prefix)
                break
            rank -= count
        prefix_counts, shift = [], shift - _DIGIT_BITS
    return hashes.orderBy("draw").limit(rank).agg(F.max("draw")).first()[0]


def build_training_batches(
    samples: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Build batches per epoch and split, reshuffling training samples and ordering validation by id."""
    num_slices = math.ceil(samples.count() / slice_rows(samples.sparkSession))
    train_df, validation_df = (
        samples.filter(col("split") == split).select("record_id")
        for split in (TRAIN, VALIDATION)
    )
    all_epochs = sequence(lit(1), lit(epochs))

    # Hashes are uniform, so their leading bits give balanced slices without computing quantiles.
    shuffled_df = (
        repartition_if_needed(train_df, "record_id")
        .withColumn("epoch", explode(all_epochs))
        .withColumn("position", draw(col("epoch"), seed))
        .withColumn(
            SLICE_COLUMN,
            shiftright("position", 63 - num_slices.bit_length()).cast("int"),
        )
    )
    # Build the validation batches once, as epoch 0, then replicate them for every epoch.
    ordered_df = with_slice(validation_df, "record_id", num_slices).withColumns(
        {"epoch": lit(0), "position": col("record_id")}
    )
    is_train = col("epoch") > 0
    return _group_into_batches(shuffled_df.unionByName(ordered_df), batch_size).select(
        explode(when(is_train, array("epoch")).otherwise(all_epochs)).alias("epoch"),
        when(is_train, TRAIN).otherwise(VALIDATION).alias("split"),
        "batch_no",
        size("record_ids").alias("samples"),
        "record_ids",
    )


def _group_into_batches(sliced_df: DataFrame, batch_size: int) -> DataFrame:
    batch_no = expr(f"(place - 1) div {batch_size} + 1").alias("batch_no")
    record_ids = sort_array(collect_list(struct("place", "record_id")))["record_id"]
    numbered_df = number_rows(sliced_df, ["epoch"], ["position"], "place")
    return numbered_df.groupBy("epoch", batch_no).agg(record_ids.alias("record_ids"))
