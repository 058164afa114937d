"""Apply courier and parcel changes to the published fleet plan for a date."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from loadline.frames import union_by_name
from loadline.jobs.fleet_plan import ASSIGNMENT_COLUMNS, ENTRIES, IDLE, LEFTOVERS
from loadline.jobs.result import JobResult, finish_job
from loadline.operators.amendment import (
    PARCEL_COLUMNS,
    amend,
    append_new_parcels,
    apply_capacity_limits,
    exclude_parcels,
)
from loadline.reports.outcomes import (
    explain_entries,
    idle_entries,
    find_unassigned_parcels,
)
from loadline.session import map_concurrently
from loadline.sinks import outbox
from loadline.sinks.manifest import Snapshot
from loadline.workspace import materialize, materialize_with_metrics

WITHDRAWN = "withdrawn"
LIMITS_SCHEMA = "driver_id bigint, max_parcels int"


def amend_plan(
    limits: DataFrame,
    outbox_dir: str,
    plan_date: datetime.date,
    arrivals: DataFrame | None = None,
    cancellations: DataFrame | None = None,
) -> JobResult:
    """Apply ``limits`` (``driver_id``, ``max_parcels``) to a published plan.

    Unaffected assignments are preserved. ``arrivals`` is a newer list of waiting parcels; those not
    yet in the plan are added. Parcels in ``cancellations`` are removed from the plan and queues
    until a later amendment adds them again.

    Only the published tables are read, so neither models nor the original inputs are needed.
    Requests and reports are replaced in one commit, which fails if the date was replanned
    concurrently. Rerunning with the same inputs is idempotent.
    """
    spark = limits.sparkSession
    snapshot = Snapshot.open(spark, outbox_dir)
    date_key = outbox.date_key(spark, plan_date)
    if snapshot.key != date_key.columns or snapshot.manifest(among=date_key).isEmpty():
        raise FileNotFoundError(f"{outbox_dir} holds no fleet plan for {plan_date}")
    entry_report, idle_report, unassigned_parcels, requests = map_concurrently(
        spark,
        lambda name: snapshot.read(name, date_key),
        (ENTRIES, IDLE, LEFTOVERS, outbox.REQUESTS),
    )
    # For entries with no district, capacity is only recorded in the idle entries table.
    idle_capacity = idle_report.select("roster_seq", col("capacity").alias("unused"))
    original_entries = (
        entry_report.join(idle_capacity, "roster_seq", "left")
        .withColumn("capacity", coalesce("capacity", "unused"))
        .drop("unused", "parcels")
    )
    entries = materialize(apply_capacity_limits(materialize(original_entries), limits))
    parcels = union_by_name(requests, unassigned_parcels).select(*PARCEL_COLUMNS)
    if arrivals is not None:
        parcels = materialize(append_new_parcels(parcels, arrivals))
    if cancellations is not None:
        parcels = exclude_parcels(parcels, cancellations)
        requests = exclude_parcels(requests, cancellations)
    amendment = amend(entries, parcels, requests)
    plan, metrics = materialize_with_metrics(
        amendment.plan(), kept_requests=count_if("kept")
    )
    loads = plan.select("roster_seq", lit(1).alias("parcels"))
    outputs = {
        ENTRIES: _mark_withdrawn(explain_entries(entries, loads), "outcome"),
        IDLE: _mark_withdrawn(idle_entries(entries, loads), "reason"),
        LEFTOVERS: find_unassigned_parcels(
            entries.filter("capacity > 0"), amendment.claims, amendment.waiting
        ),
        outbox.REQUESTS: plan.select(*ASSIGNMENT_COLUMNS, outbox.assignment_payload()),
    }
    new_snapshot = outbox.replace_date(
        outputs, outbox_dir, plan_date, based_on=snapshot.number
    )
    return finish_job(
        "Plan amendment",
        plan,
        commit=new_snapshot.number,
        **new_snapshot.written,
        **metrics,
    )


def _mark_withdrawn(report: DataFrame, status_col: str) -> DataFrame:
    is_withdrawn = col("capacity") == 0
    return report.withColumn(
        status_col, when(is_withdrawn, WITHDRAWN).otherwise(col(status_col))
    )
