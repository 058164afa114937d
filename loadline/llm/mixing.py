"""Resample sources to target mixture weights, with a cap on the epochs per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    try_subtract,
    unhex,
    when,
    xxhash64,
)

from loadline.llm.rows import (
    add_lookup_columns,
    broadcast_if_small,
    disambiguate_hashes,
    get_unused_column_name,
)
from loadline.llm.text import WORD_PATTERN, count_matches, document_text
from loadline.operators.ordered import number_rows, exclusive_prefix_sum
from loadline.operators.skew import SLICE_COLUMN
from loadline.workspace import materialize

# Each source's sampling hashes are binned into 2 ** _BIN_BITS ranges, so only one needs sorting.
_BIN_BITS = 12


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources get zero weight."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    return lit(list(weights))[(col("source_rank") - 1) % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``epochs`` times the corpus word count.

    ``weight`` is evaluated on a per-source table with ``source``, ``source_size`` and
    ``source_rank`` (1-based rank by name, nulls last). Also adds the word counts of the row
    (``size``) and its source (``source_size``), and the source's ``target`` word count.

    Every row is repeated once per full epoch of its source. For the remainder, rows are sampled in
    seeded hash order until the target is met, to within half a document. The hash depends only on
    content, so reruns are deterministic. Duplicate rows are sampled individually.

    A null source is treated as a separate source, and null text has zero words. Sources with no
    words, or with a null, zero or negative weight, get no copies. Documents are never split or
    truncated, and empty input returns no rows.
    """
    word_count = count_matches(document_text(), WORD_PATTERN).cast("long")
    source_key = unhex(md5(to_json(struct("source"))))
    hash_col = get_unused_column_name(docs, "draw")

    def compute_doc_sizes(hashed_docs: DataFrame) -> DataFrame:
        projected = hashed_docs.select(source_key, "source", hash_col, word_count)
        return materialize(projected.toDF("key", "source", "draw", "size"))

    docs = docs.withColumn(hash_col, xxhash64(lit(seed), "doc_id", "source", "text"))
    doc_sizes = compute_doc_sizes(docs)
    duplicate_hashes = (
        doc_sizes.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if not duplicate_hashes.isEmpty():
        docs = disambiguate_hashes(docs, hash_col, materialize(duplicate_hashes))
        doc_sizes = compute_doc_sizes(docs)

    sources = materialize(
        _rank_sources(doc_sizes).withColumn("weight", greatest(weight, lit(0.0)))
    )
    quotas = _with_sampling_cutoff(
        water_fill(sources.drop("source"), epochs, max_epochs), doc_sizes
    )

    def build_plan_columns(quota: Column) -> dict[str, Column]:
        extra_copy = when(col(hash_col) <= quota["last_draw"], 1).otherwise(0)
        return {
            "size": word_count,
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": quota["whole"] + extra_copy,
        }

    return add_lookup_columns(
        docs, source_key, broadcast_if_small(materialize(quotas)), build_plan_columns
    ).drop(hash_col)


def mix(
    docs: DataFrame,
    weight: Column,
    epochs: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Repeat each row as many times as ``plan_mix`` specifies, preserving the input columns."""
    packed = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    planned = plan_mix(packed, weight, epochs, max_epochs, seed)
    return planned.select(inline(array_repeat("row", "copies")))


def water_fill(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, computed from its ``weight`` and ``source_size``.

    Clamp sources that exceed their cap and redistribute the remaining budget by weight until none
    does. If the budget exceeds the combined caps, every source with a positive weight gets its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, num_clamped = 0.0, -1
    while True:
        exceeds_cap = weight * level > cap
        state = sources.agg(
            count_if(exceeds_cap).alias("clamped"),
            F.sum(
                col("source_size") * epochs - when(exceeds_cap, cap).otherwise(0)
            ).alias("rest"),
            F.sum(when(~exceeds_cap, weight)).alias("weight"),
        ).first()
        if state.clamped <= num_clamped or not state.weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = state.rest / state.weight
        num_clamped = state.clamped


def _rank_sources(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's size and rank. Distributed, as there may be one source per website."""
    partitioned = materialize(
        doc_sizes.groupBy("key", "source", isnull("source").alias("unnamed"))
        .agg(F.sum("size").alias("source_size"))
        .repartitionByRange("unnamed", "source")
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )
    return number_rows(partitioned, [], ["unnamed", "source"], "source_rank").drop(
        "unnamed"
    )


def _with_sampling_cutoff(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's full epochs (``whole``) and the highest hash that gets an extra copy."""
    full_epochs = floor(col("target") / greatest("source_size", lit(1))).cast("int")
    targets = targets.withColumn("whole", full_epochs)
    remaining_words = col("target") - col("whole") * col("source_size")

    binned = doc_sizes.select(
        "key", "draw", "size", shiftright("draw", 64 - _BIN_BITS).alias("bin")
    )
    cutoff_bins = materialize(
        binned.groupBy("key", "bin")
        .agg(F.sum("size").alias("size"))
        .join(targets, "key")
        .withColumn(
            "wanted", remaining_words - exclusive_prefix_sum("size", ["key"], ["bin"])
        )
        .filter((col("wanted") > 0) & (col("wanted") <= col("size")))
        .select("key", "bin", "wanted")
    )
    midpoint = exclusive_prefix_sum("size", ["key"], ["draw"]) + col("size") / 2
    max_sampled_hash = F.max(when(col("middle") < col("wanted"), col("draw")))
    cutoffs = (
        binned.join(broadcast_if_small(cutoff_bins), ["key", "bin"])
        .withColumn("middle", midpoint)
        .groupBy("key")
        .agg(
            coalesce(max_sampled_hash, try_subtract(F.min("draw"), lit(1))).alias(
                "last_draw"
            )
        )
    )
    return targets.join(cutoffs, "key", "left")
