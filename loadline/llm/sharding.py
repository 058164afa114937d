"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hashes share a prefix, and splits on the next bit only while it
exceeds the byte limit. Adding data therefore splits some shards without affecting the others.

A prefix is encoded as an integer with a leading 1 bit: 1 is the whole table, and bucket n splits
into 2n and 2n + 1. The directory maps every fixed-length prefix to its bucket. It has multiple
levels so that one deep bucket does not double the entries of all the others.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from loadline.llm.rows import (
    add_lookup_columns,
    broadcast_if_small,
    disambiguate_hashes,
    get_unused_column_name,
)
from loadline.llm.text import document_text
from loadline.workspace import materialize

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
_LEVEL_BITS = 3


def assign_shards(
    df: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id", "text"),
    row_size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard``, along with that shard's hash prefix and size in bytes.

    ``row_size`` defaults to the UTF-8 byte length of the text; null or 0 counts as 1. Null keys are
    hashed like any other. Rows with equal keys share a shard unless their combined size exceeds the
    limit, in which case they are spread across shards. ``max_bytes`` is inclusive and can only be
    exceeded by a single oversized row, which gets its own shard. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_bytes = greatest(
        octet_length(document_text()) if row_size is None else row_size, lit(1)
    )
    hash_col = get_unused_column_name(df, "hash")
    bucket_col = get_unused_column_name(df, "bucket")

    def compute_hash_sizes(hashed: DataFrame) -> DataFrame:
        by_hash = hashed.groupBy(col(hash_col).alias("hash"))
        return materialize(
            by_hash.agg(F.sum(row_bytes).alias("bytes"), count("*").alias("rows"))
        )

    df = df.withColumn(hash_col, xxhash64(*key_cols))
    hash_sizes = compute_hash_sizes(df)
    oversized_hashes = hash_sizes.filter(
        (col("rows") > 1) & (col("bytes") > max_bytes)
    ).select("hash")
    if not oversized_hashes.isEmpty():
        df = disambiguate_hashes(df, hash_col, oversized_hashes)
        hash_sizes = compute_hash_sizes(df)

    df = df.withColumn(bucket_col, lit(None))
    for depth, level in _build_directory_levels(hash_sizes, max_bytes):
        df = add_lookup_columns(
            df,
            _hash_prefix(col(hash_col), depth),
            level,
            lambda entry: {bucket_col: coalesce(bucket_col, entry)},
        )
    shard = col(bucket_col)["bucket"]
    return df.withColumns(
        {
            "shard": shard,
            "shard_prefix": substring(F.bin(shard), 2, _HASH_BITS),
            "shard_bytes": col(bucket_col)["bytes"],
        }
    ).drop(hash_col, bucket_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per ``shard=N`` partition. ``output_dir`` must not already exist."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(output_dir)


def _hash_prefix(digest: Column, depth: int) -> Column:
    with_leading_bit = shiftrightunsigned(digest, 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )
    return shiftright(with_leading_bit, _HASH_BITS - depth)


def _build_directory_levels(
    hash_sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (depth, directory level) pairs. The first level almost always resolves every bucket."""
    total_bytes, num_hashes = hash_sizes.agg(F.sum("bytes"), count("*")).first()
    min_buckets = min(math.ceil((total_bytes or 0) / max_bytes), num_hashes)
    min_depth, depth = 0, min_buckets.bit_length()
    while True:
        depth = min(depth + _LEVEL_BITS, _HASH_BITS)
        level = broadcast_if_small(
            materialize(_build_directory_level(hash_sizes, min_depth, depth, max_bytes))
        )
        yield depth, level
        prefix_matches = _hash_prefix(col("hash"), depth) == col("key")
        hash_sizes = materialize(hash_sizes.join(level, prefix_matches, "left_anti"))
        if hash_sizes.isEmpty():
            return
        min_depth = depth + 1


def _build_directory_level(
    hash_sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Build an entry (``key``) for each ``depth``-bit prefix whose bucket needs no deeper split."""
    candidate_buckets = (
        hash_sizes.groupBy(_hash_prefix(col("hash"), depth).alias("entry"))
        .agg(F.sum("bytes").alias("bytes"), count("*").alias("hashes"))
        .withColumn(
            "width", explode(lit([1 << bits for bits in range(depth - min_depth + 1)]))
        )
        .groupBy(expr("entry div width").alias("bucket"), "width")
        .agg(F.sum("bytes").alias("bytes"), F.sum("hashes").alias("hashes"))
        .filter((col("bytes") <= max_bytes) | (col("hashes") == 1))
    )
    unsplit_parents = candidate_buckets.select(col("bucket").alias("parent"))
    first_entry = col("bucket") * col("width")
    return candidate_buckets.join(
        unsplit_parents, shiftright("bucket", 1) == col("parent"), "left_anti"
    ).select(
        explode(sequence(first_entry, first_entry + (col("width") - 1))).alias("key"),
        "bucket",
        "bytes",
    )
