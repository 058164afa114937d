"""Incremental updates to a published plan that preserve all assignments that are still valid.

Replanning without one courier shifts every later slot in their districts, which reassigns many
parcels. An amendment instead retains every valid assignment. Only the released parcels return to
their queues, where entries with spare capacity claim them in roster order. Late-arriving parcels
are appended to the same queues, and cancelled parcels free up capacity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
)

from loadline.frames import union_by_name
from loadline.functions.basics import or_else
from loadline.operators.allocation import ENTRY_COLUMNS, roster_order_claims
from loadline.operators.ordered import number_rows, with_exclusive_prefix_sum
from loadline.operators.pools import assign_parcels
from loadline.operators.skew import salted_join
from loadline.workspace import materialize, materialize_all

PARCEL_COLUMNS = ("product_seq", "product_id", "district")

_ASSIGNEE_COLUMNS = ["roster_seq", "driver_id"]


@dataclass(frozen=True)
class Amendment:
    """Retained assignments (``kept``), all other parcels (``waiting``) and ``claims`` on the latter."""

    kept: DataFrame
    waiting: DataFrame
    claims: DataFrame

    def plan(self) -> DataFrame:
        """Return one row per assigned parcel with its entry; ``kept`` flags retained assignments."""
        new_assignments = assign_parcels(self.claims, self.waiting).select(
            *self.kept.columns
        )
        parts = {True: self.kept, False: new_assignments}
        return union_by_name(
            *(df.withColumn("kept", lit(is_kept)) for is_kept, df in parts.items())
        )


def apply_capacity_limits(entries: DataFrame, limits: DataFrame) -> DataFrame:
    """Cap each courier's total capacity across entries at their ``max_parcels``.

    Entries consume the limit in roster order. The lowest of several limits applies, null means no
    limit, and 0 or less removes the courier from the plan. Capacities are never increased.
    """
    min_limits = limits.groupBy("driver_id").agg(F.min("max_parcels").alias("_limit"))
    cumulative = with_exclusive_prefix_sum(
        entries, ["driver_id"], ["roster_seq"], "capacity", "_before"
    )
    capped_capacity = greatest(
        least("capacity", col("_limit") - col("_before")), lit(0)
    )
    joined = salted_join(cumulative, min_limits, "driver_id", spread_by="roster_seq")
    return joined.withColumn("capacity", capped_capacity.cast("int")).select(
        *entries.columns
    )


def append_new_parcels(parcels: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append the ``incoming`` parcels with a new ``product_id`` to the stored ``parcels``.

    Positions are only valid within one list, so new parcels get a new ``product_seq`` in list order.
    Parcels missing from ``incoming`` are retained, because the service stops listing assigned ones.
    """
    valid_parcels = incoming.select(*PARCEL_COLUMNS).filter(isnotnull("product_id"))
    new_parcels = number_rows(
        materialize(exclude_parcels(valid_parcels, parcels)),
        [],
        ["product_seq"],
        "place",
    )
    (max_seq,) = parcels.agg(or_else(F.max("product_seq"), 0)).first()
    return union_by_name(
        parcels, new_parcels.withColumn("product_seq", col("place") + max_seq)
    ).select(*PARCEL_COLUMNS)


def exclude_parcels(parcels: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``parcels`` to ``excluded`` on ``product_id``. Either side may contain duplicates."""
    excluded_ids = excluded.select("product_id").distinct()
    return salted_join(
        parcels, excluded_ids, "product_id", spread_by="product_seq", how="anti"
    )


def amend(
    entries: DataFrame, parcels: DataFrame, previous_plan: DataFrame
) -> Amendment:
    """Reconcile the ``previous_plan`` for ``parcels`` with the current, materialized ``entries``.

    Each entry retains its parcels in pick order, up to its capacity, if it still covers their
    districts. Removed entries retain none. Released parcels return to their original queue positions.
    """
    entries = entries.select(*ENTRY_COLUMNS)
    pick_order = Window.partitionBy(*_ASSIGNEE_COLUMNS).orderBy("pref", "product_seq")
    retained = materialize(
        previous_plan.select(*PARCEL_COLUMNS, *_ASSIGNEE_COLUMNS)
        .join(entries, _ASSIGNEE_COLUMNS)
        .withColumn("pref", array_position("districts", col("district")))
        .filter(col("pref") > 0)
        .withColumn("pick_no", row_number().over(pick_order))
        .filter(col("pick_no") <= col("capacity"))
        .select(*PARCEL_COLUMNS, *_ASSIGNEE_COLUMNS)
    )
    entries_with_counts = entries.join(
        retained.groupBy("roster_seq").count(), "roster_seq", "left"
    )
    remaining_capacity, unassigned = materialize_all(
        entries_with_counts.withColumn(
            "capacity", (col("capacity") - or_else("count", 0)).cast("int")
        ),
        parcels.join(retained, "product_seq", "anti"),
    )
    return Amendment(
        retained,
        unassigned,
        materialize(roster_order_claims(remaining_capacity, unassigned)),
    )
