"""Embedding near-deduplication with hyperplane LSH, exact cosines and connected components.

1. Identical vectors are deduplicated into one point with a count of its copies.
2. Each hash table buckets the points' sketches, without their vectors. An oversized bucket is
   split into tiles, and each tile pair (the ``meeting`` column) is an independent unit of work.
3. A vector is shuffled only to the tile pairs where its sketch has a candidate that no earlier
   table produced. Cosines are computed there, so every link is counted exactly once.
4. A tile pair returns a link count and a local component representative (``leader``) per point,
   never the linked pairs. The representatives are sufficient to find the global components.

A very large cluster of near-duplicates would still need pairwise comparison. However, all points
within half the threshold angle of a centre are guaranteed to link with each other. The links in
such a core are counted in aggregate, and its points are compared only with points outside it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadline.frames import union_by_name
from loadline.llm import hyperplanes
from loadline.llm.arrays import SMALL_BATCH_CONF, rebatch_by_key
from loadline.llm.hyperplanes import SignTables
from loadline.llm.rows import add_lookup_columns, broadcast_if_small
from loadline.operators.components import connected_components, label_local_components
from loadline.operators.ordered import exclusive_prefix_sum
from loadline.session import overriding
from loadline.workspace import materialize, materialize_with_cleanup

MAX_CORES = 256

# More bits per table make smaller buckets, but need more tables. This size balances the two costs.
_BUCKET_POINTS = 128
_TABLES_PER_PASS = 32
_NO_CORE = -1
_ROUNDING_TOLERANCE = 1e-9

# A point's side in a tile pair: its tile is paired with a later tile, itself or an earlier tile.
_LEFT, _BOTH, _RIGHT = -1, 0, 1

_SKETCH_COLUMNS = tuple(f"bits_{word}" for word in range(hyperplanes.WORDS))
_TILE_ASSIGNMENT_COLUMNS = (
    "meeting",
    "table",
    "side",
    "point",
    "core",
    *_SKETCH_COLUMNS,
)
_LINKS_SCHEMA = "point long, links long, leader long"


@dataclass(frozen=True)
class CosineSearchConfig:
    """LSH settings for finding near-duplicate vectors.

    Vectors are linked if their cosine similarity is at least ``cosine``. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs with higher probability. A task
    compares two tiles of ``tile_points`` points at a time.
    """

    cosine: float = 0.9
    recall: float = 0.999
    seed: int = 42
    tile_points: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1 and self.tile_points > 0):
            raise ValueError("Need 0 < cosine <= 1, 0 < recall < 1 and tile_points > 0")

    def tables(self, num_points: int) -> SignTables:
        """Build enough tables to meet the recall, with more bits per table for larger inputs."""
        bits = max(math.ceil(math.log2(max(num_points, 1) / _BUCKET_POINTS)), 4)
        return SignTables.for_recall(self.cosine, self.recall, bits, self.seed)


def near_duplicate_vectors(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows whose ``embedding`` is directly linked; no link is below the
    threshold. ``component_id`` is the smallest id in the connected component, and the row with
    that id is ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows count separately and link with each
    other. A row with a null id links normally, but never supplies a component id and is never kept.
    An empty input produces no rows, and other columns are ignored.
    """
    vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    vector_keys = vectors.select("vec_id", content_key().alias("key"))

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        component_id = coalesce(lookup_row["component_id"], col("vec_id"))
        return {
            "n_links": coalesce(lookup_row["n_links"], lit(0)),
            "component_id": component_id,
            "kept": coalesce(col("vec_id") == component_id, lit(False)),
        }

    return add_lookup_columns(
        vector_keys, col("key"), _cluster_vectors(vectors, config), build_output_columns
    ).drop("key")


def drop_near_duplicates(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return the rows whose id ``near_duplicate_vectors`` keeps, preserving the input schema."""
    kept_ids = (
        near_duplicate_vectors(vectors, config)
        .filter("kept")
        .select(col("vec_id").alias("id"))
    )
    return vectors.join(kept_ids, vectors["vec_id"] == kept_ids["id"], "left_semi")


def content_key() -> Column:
    """Return a 128-bit digest of the embedding, or null if it is invalid for cosine similarity."""
    vector = col("embedding")
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    digest = struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b"))
    return when(is_finite & ((min_value != 0) | (max_value != 0)), digest)


def _cluster_vectors(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each content ``key``."""

    def build_clusters() -> DataFrame:
        points = materialize(
            vectors.withColumn("key", content_key())
            .filter(isnotnull("key"))
            .groupBy("key", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumn("point", monotonically_increasing_id())
        )
        links = _find_links(points, config)
        components = connected_components(
            links.select("point", "leader").toDF("a", "b")
        )
        clustered = materialize(
            points.drop("embedding")
            .join(
                links.groupBy("point").agg(F.sum("links").alias("links")),
                "point",
                "left",
            )
            .join(components.withColumnRenamed("node", "point"), "point", "left")
            .withColumn("component", coalesce("component", "point"))
        )
        component_ids = materialize(
            clustered.groupBy("component").agg(F.min("first_id").alias("name"))
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        return clustered.join(component_ids, "component").select(
            "key", n_links.alias("n_links"), col("name").alias("component_id")
        )

    with overriding(vectors.sparkSession, SMALL_BATCH_CONF):
        return materialize_with_cleanup(vectors.sparkSession, build_clusters)


def _find_links(points: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return partial ``links`` counts per ``point``, each with a ``leader`` from its component."""
    tables = config.tables(points.count())
    sketches = materialize(_sketch_points(points, config, []))
    if centres := _find_dense_bucket_centres(
        points, _assign_buckets(sketches, tables, [0]), config
    ):
        sketches = materialize(_sketch_points(points, config, centres))

    def find_links_in_tables(table_ids: range) -> DataFrame:
        assignments = _assign_tile_pairs(
            _assign_buckets(sketches, tables, table_ids), config.tile_points
        )
        candidates = _map_tile_pairs(
            assignments,
            lambda batch: _filter_candidates(batch, tables),
            assignments.schema,
        )
        candidate_vectors = candidates.join(
            points.select("point", "copies", "embedding"), "point"
        )
        return _map_tile_pairs(
            candidate_vectors,
            lambda batch: _verify_candidates(batch, tables, config.cosine),
            _LINKS_SCHEMA,
        )

    all_table_ids = range(len(tables.masks))
    passes = [
        all_table_ids[start : start + _TABLES_PER_PASS]
        for start in all_table_ids[::_TABLES_PER_PASS]
    ]
    link_dfs = [
        materialize_with_cleanup(
            points.sparkSession, lambda: find_links_in_tables(table_ids)
        )
        for table_ids in passes
    ]
    return (
        union_by_name(*link_dfs, _core_links(sketches))
        if centres
        else union_by_name(*link_dfs)
    )


def _sketch_points(
    points: DataFrame, config: CosineSearchConfig, centres: list[np.ndarray]
) -> DataFrame:
    """Compute each point's sketch and ``core``: the first centre within half the threshold angle."""
    core_threshold = math.cos(math.acos(config.cosine) / 2) + _ROUNDING_TOLERANCE

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dims"].to_numpy()
            for dims in np.unique(lengths):
                sub_batch = batch.filter(lengths == dims)
                vectors = as_matrix(sub_batch)
                core = np.full(len(sub_batch), _NO_CORE, np.int32)
                if centre_ids := [
                    i for i, centre in enumerate(centres) if len(centre) == dims
                ]:
                    similarities = hyperplanes.cosines(
                        vectors, np.array([centres[i] for i in centre_ids])
                    )
                    in_core = (similarities >= core_threshold).any(axis=1)
                    core[in_core] = np.take(
                        centre_ids, (similarities >= core_threshold).argmax(axis=1)
                    )[in_core]
                sketch_words = (
                    hyperplanes.sketches(vectors, config.seed).view(np.int64).T
                )
                passthrough = {
                    name: sub_batch[name] for name in ("point", "copies", "dims")
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        "core": core,
                        **dict(zip(_SKETCH_COLUMNS, sketch_words)),
                    }
                )

    schema_fields = [
        "point long, copies long, dims int, core int",
        *(f"{name} long" for name in _SKETCH_COLUMNS),
    ]
    vectors = points.select(
        "point", "copies", size("embedding").alias("dims"), "embedding"
    )
    return vectors.mapInArrow(sketch_batches, ", ".join(schema_fields))


def _assign_buckets(
    sketches: DataFrame, tables: SignTables, table_ids: range | list[int]
) -> DataFrame:
    """Return one row per point and table, with a ``bucket`` hashed from the table's sketch bits."""
    table = col("table")
    masked_bits = (
        col(name).bitwiseAND(lit(masks.view(np.int64)[table_ids])[table - table_ids[0]])
        for name, masks in zip(_SKETCH_COLUMNS, tables.masks.T)
    )
    exploded = sketches.withColumn("table", explode(lit(list(table_ids))))
    return exploded.withColumn("bucket", xxhash64(table, "dims", *masked_bits))


def _find_dense_bucket_centres(
    points: DataFrame, bucketed: DataFrame, config: CosineSearchConfig
) -> list[np.ndarray]:
    """Return the mean directions of a table's MAX_CORES largest buckets that exceed the tile size.

    Clusters without a centre fall back to tile-by-tile comparison. Summing integers keeps the
    result deterministic.
    """
    sizes = bucketed.groupBy("bucket").count().filter(col("count") > config.tile_points)
    dense_buckets = [
        row.bucket for row in sizes.orderBy(desc("count"), "bucket").take(MAX_CORES)
    ]
    if not dense_buckets:
        return []
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    sums = (
        bucketed.filter(col("bucket").isin(dense_buckets))
        .join(points, "point")
        .select("bucket", "embedding", max_abs.alias("peak"))
        .select("bucket", "peak", posexplode("embedding").alias("axis", "value"))
        .groupBy("bucket", "axis")
        .agg(F.sum((col("value") / col("peak") * 2**20).cast("long")).alias("total"))
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"])
    )
    sums_by_bucket = dict(sums.collect())
    return [
        np.array(sums_by_bucket[bucket], float)
        for bucket in dense_buckets
        if any(sums_by_bucket[bucket])
    ]


def _core_links(sketches: DataFrame) -> DataFrame:
    core_points = sketches.filter(col("core") != _NO_CORE)
    aggregations = F.sum("copies").alias("all"), F.min("point").alias("leader")
    core_stats = core_points.groupBy("core").agg(*aggregations)
    link_count = (col("all") - col("copies")).alias("links")
    return core_points.join(broadcast(core_stats), "core").select(
        "point", link_count, "leader"
    )


def _assign_tile_pairs(bucketed: DataFrame, tile_points: int) -> DataFrame:
    """Replicate each point to every tile pair that includes its tile.

    A bucket within the tile size is a single tile. In an oversized bucket each core gets its own
    tiles, and tiles of the same core are not paired with each other.
    """
    bucket_window = Window.partitionBy("bucket")
    oversized_buckets = materialize(
        bucketed.groupBy("bucket", "core")
        .count()
        .withColumn("total", F.sum("count").over(bucket_window))
        .filter(col("total") > tile_points)
        .withColumn("own", ceil(col("count") / tile_points))
        .withColumn("first", exclusive_prefix_sum("own", ["bucket"], ["core"]))
        .select(
            "bucket",
            "core",
            "own",
            "first",
            F.sum("own").over(bucket_window).alias("tiles"),
        )
    )
    tile, other_tile, first_tile, num_core_tiles = map(
        col, ("tile", "other", "first", "own")
    )
    return (
        bucketed.join(broadcast_if_small(oversized_buckets), ["bucket", "core"], "left")
        .fillna({"first": 0, "own": 1, "tiles": 1})
        .withColumn("tile", first_tile + pmod(xxhash64("point"), num_core_tiles))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(
            (col("core") == _NO_CORE)
            | (col("tiles") == 1)
            | ~other_tile.between(first_tile, first_tile + num_core_tiles - 1)
        )
        .withColumn(
            "meeting",
            xxhash64("bucket", least(tile, other_tile), greatest(tile, other_tile)),
        )
        .withColumn("side", signum(tile - other_tile).cast("int"))
        .select(*_TILE_ASSIGNMENT_COLUMNS)
    )


def _map_tile_pairs(
    assignments: DataFrame, func: Callable, schema: object
) -> DataFrame:
    """Apply ``func`` to Arrow batches without splitting a tile pair across batches."""
    partitioned = assignments.repartition("meeting").sortWithinPartitions(
        "meeting", "point"
    )
    return partitioned.mapInArrow(
        lambda batches: map(func, rebatch_by_key(batches, "meeting")), schema
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tables: SignTables
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice of each tile pair with candidates, and their indices within the slice."""
    tile_pair, table, side, core = (
        batch[name].to_numpy() for name in ("meeting", "table", "side", "core")
    )
    sketch_words = np.column_stack(
        [batch[name].to_numpy() for name in _SKETCH_COLUMNS]
    ).view(np.uint64)
    starts = np.append(0, np.flatnonzero(np.diff(tile_pair)) + 1).tolist()
    for rows in map(slice, starts, [*starts[1:], len(batch)]):
        left = np.flatnonzero(side[rows] != _RIGHT)
        right = np.flatnonzero(side[rows] != _LEFT)
        cores, sketches = core[rows], sketch_words[rows]
        pair_mask = (cores[left, None] != cores[right]) | (cores[right] == _NO_CORE)
        if side[rows.start] == _BOTH:
            pair_mask &= left[:, None] < right
        a, b = tables.new_pairs(
            table[rows.start], sketches[left], sketches[right], pair_mask
        )
        if len(a):
            yield rows, left[a], right[b]


def _filter_candidates(batch: pa.RecordBatch, tables: SignTables) -> pa.RecordBatch:
    is_candidate = np.zeros(len(batch), bool)
    for rows, a, b in _iter_candidate_pairs(batch, tables):
        is_candidate[rows][a] = is_candidate[rows][b] = True
    return batch.filter(is_candidate)


def _verify_candidates(
    batch: pa.RecordBatch, tables: SignTables, threshold: float
) -> pa.RecordBatch:
    point_ids = batch["point"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    representatives = point_ids.copy()
    for rows, a, b in _iter_candidate_pairs(batch, tables):
        vectors = as_matrix(batch[rows])
        is_linked = hyperplanes.cosines(vectors, vectors)[a, b] >= threshold
        a, b = a[is_linked], b[is_linked]
        np.add.at(link_counts[rows], np.append(a, b), copies[rows][np.append(b, a)])
        representatives[rows] = point_ids[rows][
            label_local_components(a, b, len(vectors))
        ]
    return pa.record_batch(
        {"point": point_ids, "links": link_counts, "leader": representatives}
    ).filter(link_counts > 0)


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return a batch's embeddings as a rescaled matrix. All must have the same dimension."""
    return hyperplanes.rescaled(
        batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    )
