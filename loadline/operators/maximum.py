"""Compute claims that maximize assigned parcels under coverage and capacity (bipartite max flow).

Each entry books its full capacity, so a district may have an excess (overbooked) or a deficit
(unbooked parcels). The plan is maximum once no augmenting path leads from an excess to a deficit.

Uses region push-relabel (Shekhovtsov and Hlaváč, 2013). Entries are hash-partitioned into blocks,
which exchange only one summary row per district (``lines``). Each iteration has three steps:

1. Discharge. Each block receives a share of every excess and deficit, and cancels them along local
   augmenting paths of any length. Any remaining excess is pushed down one level.
2. Global relabelling. A breadth-first search across all blocks computes each district's exact level:
   the number of blocks traversed on a path to a deficit. A second search runs alongside it and marks
   the districts reachable from an excess.
3. Pruning. Only districts visited by both searches can still change the plan. The others, including
   entire coverage zones, are pruned, and the active edges are repartitioned into fewer blocks.
"""

import itertools
import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadline.frames import union_by_name
from loadline.functions.basics import or_else
from loadline.operators.blocks import BLOCK_COLUMN
from loadline.operators.bookings import UNREACHED, Bookings
from loadline.operators.ordered import exclusive_prefix_sum, with_exclusive_prefix_sum
from loadline.operators.skew import SLICE_COLUMN
from loadline.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Larger blocks contain longer paths and need fewer iterations. A block this size takes about a second.
REGION_ENTRIES = 50_000

_UNBOUNDED = 2**60
_EDGE_COLUMNS = ("roster_seq", "driver_id", "capacity", "district", "booked")


def compute_maximum_claims(
    entries: DataFrame, pools: DataFrame, region_entries: int = REGION_ENTRIES
) -> DataFrame:
    """Return the claims of a maximum plan, covering the lowest slots in each district.

    The choice among maximum plans depends only on the arguments, never on the cluster.
    """
    booked_edges = _maximize_bookings(entries, pools, region_entries).filter(
        col("booked") > 0
    )
    with_offsets = with_exclusive_prefix_sum(
        booked_edges.withColumnRenamed(BLOCK_COLUMN, SLICE_COLUMN),
        ["district"],
        ["roster_seq"],
        "booked",
        "skipped",
    )
    allocated = least("booked", col("pool_size") - col("skipped"))
    return with_offsets.filter(allocated > 0).select(
        *_EDGE_COLUMNS[:-1], "skipped", allocated.cast("int").alias("parcels")
    )


def compute_district_slack(
    entries: DataFrame, pools: DataFrame, region_entries: int = REGION_ENTRIES
) -> DataFrame:
    """Return shortage and slack flags for each covered ``district`` across all maximum plans.

    ``is_short`` is true if some maximum plan leaves one of the district's parcels unassigned.
    ``has_room`` is true if adding a parcel there would increase the maximum.
    """
    edges = _maximize_bookings(entries, pools, region_entries)
    blocks = _compute_block_count(entries.count(), region_entries)
    lines = _relabel_districts(edges.withColumnRenamed("pool_size", "stock"), blocks)
    flags = isnotnull("level").alias("is_short"), col("reached").alias("has_room")
    return lines.select("district", *flags).distinct()


def _maximize_bookings(
    entries: DataFrame, pools: DataFrame, region_entries: int
) -> DataFrame:
    """Return all edges with their final ``booked`` flow, initial block and ``pool_size``."""
    initial_blocks = blocks = _compute_block_count(entries.count(), region_entries)
    edges = (
        entries.filter(col("capacity") > 0)
        .select("*", posexplode("districts").alias("pos", "district"))
        .withColumn("booked", expr("bigint(if(pos = 0, capacity, 0))"))
        .select(*_EDGE_COLUMNS, _block(blocks))
    )
    lines = _compute_initial_shares(edges, pools)
    pruned_dfs = []
    while True:
        schema = edges.select("*", expr("0L AS pool_size"), expr("0L AS stock")).schema
        edges = materialize(_apply_per_block(edges, lines, blocks, _discharge, schema))
        # With a single block, one discharge exhausts all augmenting paths.
        if blocks == 1:
            break
        labelled_edges, active_count = _judged(edges, _relabel_districts(edges, blocks))
        log.info("%d entries can still improve the plan", active_count)
        if not active_count:
            break
        pruned_dfs.append(labelled_edges.filter("not is_open"))
        blocks = _compute_block_count(active_count, region_entries)
        active_edges = labelled_edges.filter("is_open").withColumn(
            BLOCK_COLUMN, _block(blocks)
        )
        edges = active_edges.select(*_EDGE_COLUMNS, BLOCK_COLUMN)
        lines = _compute_shares(active_edges)
    return union_by_name(*pruned_dfs, edges).select(
        *_EDGE_COLUMNS, "pool_size", _block(initial_blocks)
    )


def _judged(edges: DataFrame, lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the labelled edges, with active ones flagged ``is_open``, and the active entry count.

    An entry is active if it has a booking that can move between two districts visited by both searches.
    """
    entry_window = Window.partitionBy("roster_seq")
    is_visited = isnotnull("level") & col("reached")
    visited_district, booked = (
        when(is_visited, col(name)) for name in ("district", "booked")
    )
    first = F.min(visited_district).over(entry_window)
    last = F.max(visited_district).over(entry_window)
    is_open = is_visited & (first < last) & (F.sum(booked).over(entry_window) > 0)
    labelled_edges, metrics = materialize_with_metrics(
        edges.join(lines.drop("stock"), [BLOCK_COLUMN, "district"]).withColumns(
            {"is_open": is_open, "is_first": col("district") == first}
        ),
        entries=count_if(col("is_open") & col("is_first")),
    )
    return labelled_edges, metrics["entries"]


def _compute_block_count(entries: int, region_entries: int) -> int:
    return max(math.ceil(entries / region_entries), 1)


def _block(blocks: int) -> Column:
    return pmod(xxhash64("roster_seq"), lit(blocks)).alias(BLOCK_COLUMN)


def _apportion(amount: Column, weight: Column) -> Column:
    """Split a district's ``amount`` across blocks into weighted integer shares that sum to it exactly."""
    total = greatest(F.sum(weight).over(Window.partitionBy("district")), lit(1))
    prefix_sum = exclusive_prefix_sum(weight, ["district"], [BLOCK_COLUMN])
    return floor(amount * ((prefix_sum + weight) / total)) - floor(
        amount * (prefix_sum / total)
    )


def _compute_initial_shares(edges: DataFrame, pools: DataFrame) -> DataFrame:
    """Build summary rows that split each pool across blocks in proportion to covering capacity."""
    return (
        edges.groupBy(BLOCK_COLUMN, "district")
        .agg(F.sum("capacity").alias("covering"), F.sum("booked").alias("held"))
        .join(pools, "district", "left")
        .withColumns(dict.fromkeys(("pool_size", "stock"), or_else("pool_size", 0)))
        .withColumn("excess", col("held") - _apportion(col("stock"), col("covering")))
        .select(
            BLOCK_COLUMN,
            "district",
            "pool_size",
            "stock",
            "excess",
            lit(0).alias("level"),
        )
    )


def _compute_shares(edges: DataFrame) -> DataFrame:
    """Build summary rows for active edges, routing excess to blocks with a path to a lower level.

    A district's ``stock`` is its pool size minus the bookings on pruned edges.
    """
    excess = col("excess")
    weight = when(excess < 0, col("capacity")).when(col("leads"), col("booked"))
    return (
        edges.groupBy(BLOCK_COLUMN, "district", "pool_size", "excess", "level")
        .agg(or_else(F.sum(weight), 0).alias("weight"), F.sum("booked").alias("held"))
        .withColumn(
            "stock", F.sum("held").over(Window.partitionBy("district")) - excess
        )
        .withColumn("excess", _apportion(excess, col("weight")))
        .drop("weight", "held")
    )


def _relabel_districts(edges: DataFrame, blocks: int) -> DataFrame:
    """Return summary rows with each district's ``excess``, ``level`` and ``reached`` flag.

    ``reached`` means reachable from an excess. ``level`` is null if there is no path to a deficit,
    and ``leads`` is true if such a path starts in the row's block.
    """
    district_window = Window.partitionBy("district")
    lines = (
        edges.groupBy(BLOCK_COLUMN, "district", "stock")
        .agg(
            (F.sum(F.sum("booked")).over(district_window) - col("stock")).alias(
                "excess"
            )
        )
        .withColumns(
            {"level": expr("if(excess < 0, 0, null)"), "reached": expr("excess > 0")}
        )
        .withColumn("leads", lit(False))
    )
    edges = edges.select(BLOCK_COLUMN, "roster_seq", "district", "booked")
    for level in itertools.count(1):
        sweep_df = _apply_per_block(edges, lines, blocks, _sweep, lines.schema)
        leads, reached = (
            bool_or(name).over(district_window) for name in ("leads", "reached")
        )
        is_frontier = isnull("level") & leads
        needs_propagation = (is_frontier & ~col("leads")) | (reached & ~col("reached"))
        labels = {
            "level": when(is_frontier, level).otherwise(col("level")),
            "reached": reached,
        }
        lines, metrics = materialize_with_metrics(
            sweep_df.withColumns({**labels, "is_news": needs_propagation}),
            news=count_if("is_news"),
        )
        lines = lines.drop("is_news")
        if not metrics["news"]:
            return lines


def _apply_per_block(
    edges: DataFrame,
    lines: DataFrame,
    blocks: int,
    block_fn: Callable,
    schema: StructType,
) -> DataFrame:
    def process_block(edges: pa.Table, lines: pa.Table) -> pa.Table:
        edges = edges.sort_by([("roster_seq", "ascending"), ("district", "ascending")])
        lines = lines.sort_by("district")
        entry_idx = np.unique(edges["roster_seq"].to_numpy(), return_inverse=True)[1]
        district_idx = pc.index_in(edges["district"], lines["district"]).to_numpy()
        return block_fn(
            edges,
            lines,
            Bookings(entry_idx, district_idx, edges["booked"].to_numpy(), len(lines)),
        )

    # Both sides derive from the edges; toDF avoids ambiguous column references in the cogroup.
    left, right = (
        df.toDF(*df.columns).repartition(blocks, BLOCK_COLUMN).groupBy(BLOCK_COLUMN)
        for df in (edges, lines)
    )
    return left.cogroup(right).applyInArrow(process_block, schema.toNullable())


def _discharge(edges: pa.Table, lines: pa.Table, bookings: Bookings) -> pa.Table:
    excess = lines["excess"].to_numpy().copy()
    level = lines["level"].to_numpy()
    bookings.drain(excess)
    for active_level in np.unique(level[(excess > 0) & (level > 0)]):
        excess_to_push = np.where(level == active_level, np.maximum(excess, 0), 0)
        bookings.drain(np.where(level < active_level, -_UNBOUNDED, excess_to_push))
    size_cols = {
        name: lines[name].take(bookings.district) for name in ("pool_size", "stock")
    }
    return _with_columns(edges, booked=bookings.booked, **size_cols)


def _sweep(edges: pa.Table, lines: pa.Table, bookings: Bookings) -> pa.Table:
    has_level = lines["level"].is_valid().to_numpy()
    leads = bookings.distances(has_level, backwards=True) != UNREACHED
    reached = (
        bookings.distances(lines["reached"].to_numpy(), backwards=False) != UNREACHED
    )
    return _with_columns(
        lines,
        leads=np.where(has_level, lines["leads"].to_numpy(), leads),
        reached=reached,
    )


def _with_columns(table: pa.Table, **columns: object) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
