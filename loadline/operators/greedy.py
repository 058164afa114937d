"""Exact, parallel computation of first-come, first-served claims on the district pools.

Entries are processed in roster order, each claiming from its districts in order of preference. An
entry's allocation depends on all earlier entries across districts, so no single window function can
express it. Instead, the roster is partitioned into consecutive blocks that are simulated in
parallel, each using an estimate of the prior demand on every pool. A turn is one block in one lap.

The estimates are then corrected by delta iteration. Changes in a block's demand are propagated to
later turns on the same pool. A block is stale only if this changes its allocation from some pool,
and only stale blocks are recomputed. Turns before the first stale turn, and plans with no stale
turns, are final and leave the loop; a plan that fits in one block never enters it.

Each iteration corrects at least the first stale turn, which guarantees termination. Once no
allocation changes, the result is identical to a sequential run.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from loadline.frames import union_by_name
from loadline.operators.blocks import (
    BLOCK_COLUMN,
    Blocks,
    partition_into_blocks,
    build_plan_key,
)
from loadline.operators.ordered import exclusive_prefix_sum
from loadline.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

_TURN_COLUMNS = ("lap", BLOCK_COLUMN)


def compute_greedy_claims(
    entries: DataFrame,
    pools: DataFrame,
    scope: Sequence[str] = (),
    laps: Column | int = 1,
    per_lap: Column | None = None,
) -> DataFrame:
    """Return one claim per entry, lap and district from which the entry takes parcels.

    ``entries`` is read several times, so materialize it first. It needs ``capacity``, distinct
    ``districts`` and a ``roster_seq`` that is unique within the scope; other columns are passed
    through. An entry takes part in ``laps`` passes over the roster and claims up to ``per_lap``
    parcels in each, defaulting to its capacity.
    """
    per_lap = col("capacity") if per_lap is None else per_lap
    eligible_entries = entries.filter((col("capacity") > 0) & (size("districts") > 0))
    blocks = partition_into_blocks(
        eligible_entries.withColumns({"laps": lit(laps), "per_lap": per_lap}), scope
    )
    is_packed, ledgers = col(BLOCK_COLUMN) < 0, []
    if blocks.packed:
        ledgers.append(_initialize_ledger(blocks.only(is_packed), pools))
    if blocks.ranges:
        range_blocks = blocks.only(~is_packed)
        ledgers.append(
            _converge_ledger(range_blocks, _initialize_ledger(range_blocks, pools))
        )
    return blocks.claims(union_by_name(*ledgers))


def _initialize_ledger(blocks: Blocks, pools: DataFrame) -> DataFrame:
    """Build the initial ledger, assuming each entry requests only its first choice in every lap."""
    pool_keys = [*blocks.scope, "district"]
    return (
        blocks.entries.select("*", posexplode("districts").alias("pos", "district"))
        .groupBy(BLOCK_COLUMN, *pool_keys)
        .agg(F.sum(expr("if(pos = 0 and laps > 0, per_lap, 0)")).alias("wanted"))
        .join(pools, pool_keys)
        .withColumn("lap", explode(sequence(lit(1), lit(blocks.laps))))
        .withColumn("asked", exclusive_prefix_sum("wanted", pool_keys, _TURN_COLUMNS))
    )


def _converge_ledger(blocks: Blocks, ledger: DataFrame) -> DataFrame:
    """Iterate until ``asked`` in every ledger row is the actual demand before that row's turn."""

    def compute_allocation(prior_demand_column: str) -> Column:
        return least(
            "wanted", greatest(col("pool_size") - col(prior_demand_column), lit(0))
        )

    turn = struct(*_TURN_COLUMNS)
    plan_key = build_plan_key(blocks.scope)
    columns = ledger.columns
    prior_demand = col("asked") + exclusive_prefix_sum(
        "change", [*blocks.scope, "district"], _TURN_COLUMNS
    )
    allocation_changed = compute_allocation("assumed") != compute_allocation("asked")
    converged_parts = []
    active_rows = blocks.replay(ledger)
    while True:
        ledger, stale = materialize_with_metrics(
            active_rows.withColumn("asked", prior_demand).drop("change"),
            blocks=collect_set(when(allocation_changed, col(BLOCK_COLUMN))),
            plans=collect_set(when(allocation_changed, plan_key)),
            first=F.min(when(allocation_changed, turn)),
        )
        log.info(
            "%d of %d blocks have a changed share", len(stale["blocks"]), blocks.ranges
        )
        # No other turn depends on the last one, so its demand does not need to be recomputed.
        if not stale["blocks"] or tuple(stale["first"]) == (
            blocks.laps,
            blocks.ranges - 1,
        ):
            return union_by_name(*converged_parts, ledger).select(*columns)

        first_stale_turn = struct(
            *(lit(stale["first"][name]).alias(name) for name in _TURN_COLUMNS)
        )
        is_active = (turn >= first_stale_turn) & plan_key.isin(stale["plans"])
        is_stale = col(BLOCK_COLUMN).isin(stale["blocks"])
        converged_parts.append(ledger.filter(~is_active))
        active_rows = union_by_name(
            ledger.filter(is_active & ~is_stale).withColumn("change", lit(0)),
            blocks.only(is_stale).replay(
                ledger.filter(is_active & is_stale).select(*columns)
            ),
        )
