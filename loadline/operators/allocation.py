"""Allocate parcels to roster entries under several policies.

Each policy takes ``entries`` with ``roster_seq``, ``driver_id``, ``capacity`` and ordered
``districts``, and ``parcels`` with ``product_seq``, ``product_id`` and ``district``. It returns
claims (parcel counts per entry and district), which are sufficient for many reports. Both inputs
are read more than once, so pass materialized DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from loadline.functions.basics import or_else
from loadline.operators.greedy import compute_greedy_claims
from loadline.operators.maximum import compute_maximum_claims
from loadline.operators.ordered import with_exclusive_prefix_sum
from loadline.operators.pools import (
    explode_claimed_slots,
    assign_parcels,
    join_parcels_to_slots,
    compute_pool_sizes,
)
from loadline.operators.skew import salted_join
from loadline.workspace import materialize, materialize_all

ENTRY_COLUMNS = ("roster_seq", "driver_id", "capacity", "districts")
PLANNING_DAYS = 7

Policy = Callable[[DataFrame, DataFrame], DataFrame]


def with_base_capacity(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Set each entry's capacity to the ``base`` for its career, for planning without models."""
    return entries.withColumn("capacity", col("base")).select(*scope, *ENTRY_COLUMNS)


def roster_order_claims(
    entries: DataFrame, parcels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Greedily fill each entry to capacity, in roster order, from its districts' FIFO queues."""
    return compute_greedy_claims(
        entries.select(*scope, *ENTRY_COLUMNS),
        compute_pool_sizes(parcels, scope),
        scope,
    )


def round_robin_claims(entries: DataFrame, parcels: DataFrame) -> DataFrame:
    """Claim one parcel per entry per round (``lap``), so later roster entries are not starved."""
    pools = compute_pool_sizes(parcels)
    return compute_greedy_claims(
        entries.select(*ENTRY_COLUMNS), pools, laps=col("capacity"), per_lap=lit(1)
    )


def largest_claims(entries: DataFrame, parcels: DataFrame) -> DataFrame:
    """Maximise the number of assigned parcels, ignoring roster order and preferences."""
    return compute_maximum_claims(
        entries.select(*ENTRY_COLUMNS), compute_pool_sizes(parcels)
    )


POLICIES: dict[str, Policy] = {
    "roster_order": roster_order_claims,
    "round_robin": round_robin_claims,
    "largest": largest_claims,
}


def plan(
    entries: DataFrame, parcels: DataFrame, policy: Policy = roster_order_claims
) -> DataFrame:
    """Return one row per parcel assigned by ``policy``, with its slot and roster entry."""
    return assign_parcels(policy(entries, parcels), parcels)


def allocate_first_district(entries: DataFrame, parcels: DataFrame) -> DataFrame:
    """Allocate from each entry's first district only, using a prefix sum per district."""
    demand = entries.filter(size("districts") > 0).select(
        "roster_seq",
        "driver_id",
        get("districts", 0).alias("district"),
        col("capacity").alias("parcels"),
    )
    claims = with_exclusive_prefix_sum(
        demand, ["district"], ["roster_seq"], "parcels", "skipped"
    )
    pick_no = (col("slot") - col("skipped")).cast("int")
    return assign_parcels(claims.filter(col("parcels") > 0), parcels).withColumn(
        "pick_no", pick_no
    )


def allocate_over_days(
    entries: DataFrame, parcels: DataFrame, days: int = PLANNING_DAYS
) -> DataFrame:
    """Allocate the backlog in roster order each day. Unassigned parcels have a null ``day_no``."""
    claims = compute_greedy_claims(
        entries.select(*ENTRY_COLUMNS), compute_pool_sizes(parcels), laps=days
    )
    return assign_parcels(claims, parcels, how="left").withColumnRenamed(
        "lap", "day_no"
    )


def allocate_remaining(
    entries: DataFrame, parcels: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Allocate the remaining parcels, given distinct ``accepted`` (product_id, driver_id) pairs.

    Accepted parcels are removed from the pools and deducted from the capacity of their courier's
    entries in roster order.
    """
    accepted_counts = accepted.groupBy("driver_id").agg(count("*").alias("accepted"))
    accepted_ids = accepted.select("product_id").distinct()
    unassigned = salted_join(
        parcels, accepted_ids, "product_id", spread_by="product_seq", how="anti"
    )
    roster, unassigned = materialize_all(entries.select(*ENTRY_COLUMNS), unassigned)
    cumulative = with_exclusive_prefix_sum(
        roster, ["driver_id"], ["roster_seq"], "capacity", "capacity_before"
    )
    deduction = greatest(or_else("accepted", 0) - col("capacity_before"), lit(0))
    adjusted_entries = salted_join(
        cumulative, accepted_counts, "driver_id", spread_by="roster_seq"
    ).withColumn("capacity", greatest(col("capacity") - deduction, lit(0)).cast("int"))
    return plan(materialize(adjusted_entries), unassigned)


def diff_plan_after_withdrawals(
    entries: DataFrame, parcels: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return parcels whose assignment changes when replanning without the ``withdrawn`` couriers.

    Both plans are computed together, and only the slots that differ are joined to parcels.
    """
    plans = when(isnull("withdrawn"), lit(["old", "new"])).otherwise(lit(["old"]))
    withdrawn_flags = withdrawn.select("driver_id", lit(True).alias("withdrawn"))
    plan_entries = entries.join(withdrawn_flags, "driver_id", "left").select(
        explode(plans).alias("plan"), *ENTRY_COLUMNS
    )
    assignee_cols = (
        F.max(when(col("plan") == version, col(name))).alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in ("roster_seq", "driver_id")
    )
    pools = compute_pool_sizes(parcels).withColumn("plan", explode(lit(["old", "new"])))
    outcome = (
        when(isnull("new_roster_seq"), "dropped")
        .when(isnull("old_roster_seq"), "added")
        .otherwise("moved")
    )
    changed_slots = (
        explode_claimed_slots(compute_greedy_claims(plan_entries, pools, ["plan"]))
        .groupBy("slot", "district")
        .agg(*assignee_cols)
        .filter(~col("old_roster_seq").eqNullSafe(col("new_roster_seq")))
    )
    return join_parcels_to_slots(changed_slots, parcels).withColumn("outcome", outcome)
