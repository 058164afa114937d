"""Measure the recall of embedding near-deduplication on a given dataset.

Sign hashing only guarantees its recall in expectation, so this module runs an exact search of
selected queries against all rows. Both sides are split into blocks; each task multiplies a pair of
blocks and emits one count per query. The cost is O(queries * rows), so size the query set for that.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from loadline.llm import hyperplanes
from loadline.llm.embedding_dedup import CosineSearchConfig, as_matrix, content_key
from loadline.llm.rows import add_lookup_columns
from loadline.session import parallelism
from loadline.workspace import materialize, materialize_with_metrics

BLOCK_POINTS = 8192

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Recall:
    """The number of ``queries``, their ``exact`` link count, and the number of links ``found``."""

    queries: int
    exact: int
    found: int

    @property
    def share(self) -> float | None:
        return self.found / self.exact if self.exact else None


def measure_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    is_query: Column,
    cosine: float = CosineSearchConfig.cosine,
) -> Recall:
    """Compare the ``clusters`` from ``near_duplicate_vectors`` with an exact search.

    ``is_query`` is a predicate on ``vec_id``. There are no false positives, so comparing link
    counts is sufficient. ``Recall.share`` is None if the queries have no links.
    """
    total_links = coalesce(F.sum("n_links"), lit(0))
    num_queries, num_exact = (
        exact_links(vectors, is_query, cosine).agg(count("*"), total_links).first()
    )
    return Recall(
        num_queries, num_exact, clusters.filter(is_query).agg(total_links).first()[0]
    )


def exact_links(
    vectors: DataFrame,
    is_query: Column,
    cosine: float = CosineSearchConfig.cosine,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Count the other rows with similarity >= ``cosine``, as ``n_links`` per query ``vec_id``.

    Invalid vectors and duplicate rows are handled as in ``near_duplicate_vectors``, and empty input
    returns no rows. Identical vectors are compared once. ``block_points`` only affects the plan.
    """
    keyed_df = vectors.select(
        "vec_id", "embedding", content_key().alias("key"), is_query.alias("asks")
    )
    points, sizes = materialize_with_metrics(
        keyed_df.filter(isnotnull("key"))
        .groupBy("key", "embedding")
        .agg(count("*").alias("copies"), bool_or("asks").alias("asks")),
        left=count_if("asks"),
        right=count("*"),
    )
    num_blocks = {
        side: max(math.ceil(size / block_points), 1) for side, size in sizes.items()
    }
    num_partitions = max(
        math.prod(num_blocks.values()) // 8, parallelism(vectors.sparkSession)
    )

    def group_by_block_pair(
        df: DataFrame, this_side: str, other_side: str
    ) -> GroupedData:
        blocked = df.withColumn(
            this_side, pmod(F.hash("key"), lit(num_blocks[this_side]))
        )
        replicated = blocked.withColumn(
            other_side, explode(sequence(lit(0), lit(num_blocks[other_side] - 1)))
        )
        return (
            replicated.toDF(*replicated.columns)
            .repartition(num_partitions, *num_blocks)
            .groupBy(*num_blocks)
        )

    def compare_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(
            {
                "key": queries["key"],
                "near": _count_neighbours(queries, candidates, cosine),
            }
        )

    neighbour_counts = materialize(
        group_by_block_pair(points.filter("asks"), "left", "right")
        .cogroup(group_by_block_pair(points, "right", "left"))
        .applyInArrow(compare_blocks, "key struct<a:long,b:long>, near long")
        .groupBy("key")
        .agg(F.sum("near").alias("near"))
    )

    def build_link_columns(lookup: Column) -> dict[str, Column]:
        return {"n_links": coalesce(lookup["near"] - 1, lit(0))}

    return add_lookup_columns(
        keyed_df.filter("asks"), col("key"), neighbour_counts, build_link_columns
    ).select("vec_id", "n_links")


def _count_neighbours(
    queries: pa.Table, candidates: pa.Table, cosine: float
) -> np.ndarray:
    """Count each query's neighbours, with duplicates. A point matches itself despite rounding."""
    dims, digests = [], []
    for side in queries, candidates:
        dims.append(side["embedding"].combine_chunks().value_lengths().to_numpy())
        digests.append(side["key"].combine_chunks().field("a").to_numpy())
    counts = np.zeros(len(queries), np.int64)
    for dim in np.intersect1d(*dims):
        query_idx, candidate_idx = (np.flatnonzero(side == dim) for side in dims)
        matrix = _to_vector_matrix(candidates, candidate_idx)
        copies = candidates["copies"].to_numpy()[candidate_idx]
        for batch_idx in np.array_split(
            query_idx, math.ceil(len(query_idx) / _QUERY_BATCH_SIZE)
        ):
            is_similar = (
                hyperplanes.cosines(_to_vector_matrix(queries, batch_idx), matrix)
                >= cosine
            )
            counts[batch_idx] = (
                is_similar | (digests[0][batch_idx, None] == digests[1][candidate_idx])
            ) @ copies
    return counts


def _to_vector_matrix(points: pa.Table, indices: np.ndarray) -> np.ndarray:
    (batch,) = points.select(["embedding"]).take(indices).combine_chunks().to_batches()
    return as_matrix(batch)
