"""Partition a roster into blocks of consecutive entries and simulate allocation within each block.

Allocation works on counts: a block reads its entries and a ledger of parcel counts per district,
never individual parcels. See ``greedy`` for how the blocks converge to a consistent result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, when, xxhash64

from loadline.operators.skew import SLICE_COLUMN, find_hot_keys, with_slice
from loadline.schemas import ddl
from loadline.session import get_max_block_entries, parallelism

BLOCK_COLUMN = "_block"

# A claim covers `parcels` slots in one `lap`, in the district with the entry's preference rank
# `pref`. It is offset by the `skipped` slots that earlier claims take.
CLAIM_SCHEMA = {
    "lap": "int",
    "pref": "int",
    "district": "string",
    "skipped": "bigint",
    "parcels": "int",
}

# Below this size, task startup overhead exceeds the time needed to simulate the block.
_MIN_BLOCK_ENTRIES = 1000


@dataclass(frozen=True)
class Blocks:
    """Entries with block IDs. Large plans span ``ranges`` blocks; small ones share ``packed`` blocks.

    A ledger has one row per block, ``lap`` and pool. It holds the ``pool_size``, the total demand of
    all earlier turns (``asked``), and the block's demand in its latest simulation (``wanted``).
    """

    entries: DataFrame
    scope: tuple[str, ...]
    laps: int
    ranges: int
    packed: int
    tasks: int

    def only(self, condition: Column) -> "Blocks":
        return replace(self, entries=self.entries.filter(condition))

    def replay(self, ledger: DataFrame) -> DataFrame:
        """Recompute ``wanted`` per ledger row, adding its ``change`` and the ``assumed`` prior demand."""
        scope = self.scope

        def simulate_block(entries: pa.Table, block_ledger: pa.Table) -> pa.Table:
            return pa.concat_tables(
                lap.lines for lap in _simulate_laps(entries, block_ledger, scope)
            )

        added_columns = {"assumed": "bigint", "change": "bigint"}
        return self._apply(ledger, simulate_block, dict(ledger.dtypes) | added_columns)

    def claims(self, ledger: DataFrame) -> DataFrame:
        """Return the claims of all blocks, each with the columns of its entry."""
        scope = self.scope
        passthrough_columns = dict(
            self.entries.drop("districts", "laps", "per_lap").dtypes
        )

        def compute_block_claims(entries: pa.Table, block_ledger: pa.Table) -> pa.Table:
            claimants = entries.select(list(passthrough_columns))
            return pa.concat_tables(
                _build_claims(claimants, lap)
                for lap in _simulate_laps(entries, block_ledger, scope)
            )

        return self._apply(
            ledger, compute_block_claims, passthrough_columns | CLAIM_SCHEMA
        ).drop(BLOCK_COLUMN)

    def _apply(
        self, ledger: DataFrame, func: Callable, output_schema: dict[str, str]
    ) -> DataFrame:
        # Both sides share the entries' lineage; toDF avoids ambiguous column references.
        grouped_entries, grouped_ledger = (
            df.toDF(*df.columns)
            .repartition(self.tasks, BLOCK_COLUMN)
            .groupBy(BLOCK_COLUMN)
            for df in (self.entries, ledger)
        )
        return grouped_entries.cogroup(grouped_ledger).applyInArrow(
            func, ddl(output_schema)
        )


def build_plan_key(scope: Sequence[str]) -> Column:
    return xxhash64(lit(0), *scope)


def partition_into_blocks(entries: DataFrame, scope: Sequence[str] = ()) -> Blocks:
    """Range-partition large plans by ``roster_seq``, about one block per core, and pack small plans.

    Range blocks are numbered from 0 in roster order. Small plans share blocks with negative IDs,
    which avoids a separate Python call for each small depot.
    """
    spark = entries.sparkSession
    num_entries, num_laps = entries.agg(
        count("*"), greatest(F.max("laps"), lit(1))
    ).first()
    block_size = min(
        max(math.ceil(num_entries / parallelism(spark)), _MIN_BLOCK_ENTRIES),
        get_max_block_entries(spark),
    )
    plan_key = build_plan_key(scope)
    large_plan_rows = num_entries * (num_entries > block_size)
    is_large = lit(True)
    if scope and large_plan_rows:
        large_plan_sizes = find_hot_keys(
            entries.select(plan_key.alias("plan")), "plan", block_size
        )
        large_plan_rows = sum(large_plan_sizes.values())
        is_large = plan_key.isin(*large_plan_sizes)
    num_ranges = math.ceil(large_plan_rows / block_size)
    num_packed = math.ceil((max(num_entries, 1) - large_plan_rows) / block_size)
    block_id = (-1 - pmod(plan_key, lit(max(num_packed, 1)))).cast("int")
    if num_ranges:
        entries = with_slice(entries, "roster_seq", num_ranges, among=is_large)
        block_id = when(is_large, col(SLICE_COLUMN)).otherwise(block_id)
    num_tasks = max(
        min(2 * (num_ranges + num_packed) - 1, parallelism(spark)),
        num_entries // 100_000,
    )
    entries = entries.withColumn(BLOCK_COLUMN, block_id).drop(SLICE_COLUMN)
    return Blocks(entries, (*scope,), num_laps, num_ranges, num_packed, num_tasks)


class _Lap(NamedTuple):
    """The result of one lap: its updated ledger rows and its entry-to-pool edges in turn order."""

    number: int
    lines: pa.Table
    entry: np.ndarray
    pref: np.ndarray
    pool: np.ndarray
    wanted: np.ndarray
    available: np.ndarray


def _simulate_laps(
    entries: pa.Table, ledger: pa.Table, scope: Sequence[str]
) -> Iterator[_Lap]:
    """Simulate each lap in a vectorized pass, repeating until no further pool is exhausted.

    Simulation starts at the first lap in the ledger; any earlier laps are final.
    """
    ledger = ledger.sort_by(
        [(name, "ascending") for name in ("lap", *scope, "district")]
    )
    first_lap, last_lap = (
        lap or 1 for lap in pc.min_max(ledger["lap"]).as_py().values()
    )
    pools = ledger.filter(pc.field("lap") == first_lap)
    roster_order = pc.sort_indices(entries["roster_seq"]).to_numpy()
    district_lists = entries["districts"].take(roster_order).combine_chunks()
    turn_idx = pc.list_parent_indices(district_lists).to_numpy()
    entry_idx, pref = (
        roster_order[turn_idx],
        np.arange(len(turn_idx)) - np.searchsorted(turn_idx, turn_idx) + 1,
    )
    covered_keys = _build_pool_keys(
        entries.select(scope).take(entry_idx), district_lists.flatten()
    )
    pool_idx = pc.index_in(
        covered_keys, _build_pool_keys(pools.select(scope), pools["district"])
    )
    has_pool = pool_idx.is_valid().to_numpy(zero_copy_only=False)
    entry_idx, pref, pool_idx = (
        entry_idx[has_pool],
        pref[has_pool],
        pool_idx.drop_null().to_numpy(),
    )

    entry_prefix_sum = _make_grouped_prefix_sum(entry_idx)
    pool_prefix_sum = _make_grouped_prefix_sum(pool_idx)
    laps, per_lap = (
        entries[name].to_numpy()[entry_idx] for name in ("laps", "per_lap")
    )
    cumulative_delta = np.zeros(len(pools), np.int64)
    for lap_number in range(first_lap, last_lap + 1):
        lap_ledger = ledger.slice((lap_number - first_lap) * len(pools), len(pools))
        prior_demand = lap_ledger["asked"].to_numpy() + cumulative_delta
        available = initial_supply = np.maximum(
            lap_ledger["pool_size"].to_numpy() - prior_demand, 0
        )[pool_idx]
        while True:
            demand = np.maximum(
                per_lap * (laps >= lap_number) - entry_prefix_sum(available), 0
            )
            tentative_claims = np.minimum(demand, available)
            available = np.maximum(initial_supply - pool_prefix_sum(demand), 0)
            if (tentative_claims <= available).all():
                break
        pool_demand = _sum_by_group(pool_idx, demand, len(pools))
        delta = pool_demand - lap_ledger["wanted"].to_numpy()
        updated_columns = {
            "wanted": pool_demand,
            "assumed": prior_demand,
            "change": delta,
        }
        lap_ledger = pa.table(
            dict(zip(lap_ledger.column_names, lap_ledger.columns)) | updated_columns
        )
        yield _Lap(lap_number, lap_ledger, entry_idx, pref, pool_idx, demand, available)
        cumulative_delta += delta


def _build_claims(entries: pa.Table, lap: _Lap) -> pa.Table:
    parcel_counts = np.minimum(lap.wanted, lap.available)
    active_edges = np.flatnonzero(parcel_counts)
    claimants = entries.take(lap.entry[active_edges])
    pools = lap.lines.take(lap.pool[active_edges])
    return pa.table(
        {
            **dict(zip(claimants.column_names, claimants.columns)),
            "lap": np.full(len(active_edges), lap.number, np.int32),
            "pref": lap.pref[active_edges].astype(np.int32),
            "district": pools["district"],
            "skipped": pools["pool_size"].to_numpy() - lap.available[active_edges],
            "parcels": parcel_counts[active_edges].astype(np.int32),
        }
    )


def _make_grouped_prefix_sum(
    group_ids: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes an exclusive prefix sum within each group."""
    order = np.argsort(group_ids, kind="stable")
    group_starts = np.searchsorted(group_ids[order], group_ids[order])
    inverse_order = np.argsort(order)

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        running_total = np.cumsum(values[order]) - values[order]
        return (running_total - running_total[group_starts])[inverse_order]

    return prefix_sum


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def _build_pool_keys(scope: pa.Table, districts: pa.Array) -> pa.Array:
    """Build composite keys that distinguish the same district across plans."""
    prefixes = (column.cast(pa.string()) for column in scope.columns)
    return pc.binary_join_element_wise(*prefixes, districts, "/")
