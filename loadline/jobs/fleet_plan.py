"""Build a single plan for the whole fleet and parcel backlog from the stored tables."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from loadline.functions.districts import DistrictRule, district_of
from loadline.jobs.result import JobResult, finish_job
from loadline.models.scoring import EXPLANATION_COLUMNS, CapacityModels
from loadline.operators import allocation
from loadline.operators.entries import (
    build_roster_entries,
    fill_health_defaults,
    with_recent_history,
    with_serving_features,
)
from loadline.operators.features import WINDOW
from loadline.operators.pools import assign_parcels, select_waiting_parcels
from loadline.reports.outcomes import (
    explain_entries,
    idle_entries,
    find_unassigned_parcels,
)
from loadline.session import run_concurrently
from loadline.sinks import outbox
from loadline.sinks.tables import write_table
from loadline.sources.receipts import latest_plan_pairs
from loadline.sources.tables import Tables
from loadline.workspace import materialize, materialize_with_metrics

ENTRIES = "entries"
IDLE = "idle_drivers"
LEFTOVERS = "leftover_products"
RESUMED = "resumed_requests"

COURIER_TABLES = ("roster", "driver_profiles", "driver_health")
INPUTS = (*COURIER_TABLES, "unassigned_products")
ASSIGNMENT_COLUMNS = (
    "product_seq",
    "product_id",
    "district",
    "roster_seq",
    "driver_id",
)


def read_fleet_entries(tables: Tables, rule: DistrictRule = district_of) -> DataFrame:
    return build_roster_entries(
        tables.read("roster"), tables.read("driver_profiles"), rule=rule
    )


def build_fleet_features(
    tables: Tables, window: int = WINDOW, rule: DistrictRule = district_of
) -> DataFrame:
    roster, profiles, health = map(tables.read, COURIER_TABLES)
    entries = build_roster_entries(
        roster, profiles, fill_health_defaults(health), rule=rule
    )
    return with_serving_features(entries, window)


def read_fleet_parcels(tables: Tables, rule: DistrictRule = district_of) -> DataFrame:
    return select_waiting_parcels(tables.read("unassigned_products"), rule)


def day_after_backlog(tables: Tables) -> datetime.date:
    """Return the day after the latest unassigned parcel was created, or tomorrow if there is none."""
    latest_date = (
        tables.read("unassigned_products")
        .agg(F.max("created_at").cast("date"))
        .first()[0]
    )
    return (latest_date or datetime.date.today()) + datetime.timedelta(days=1)


def plan_fleet(
    tables: Tables,
    models: CapacityModels,
    folder: str,
    plan_date: datetime.date,
    use_history: bool = False,
    rule: DistrictRule = district_of,
    policy: allocation.Policy = allocation.roster_order_claims,
) -> JobResult:
    """Write the requests, load explanations, idle couriers and unassigned parcels for a date.

    The full plan is materialized before any output is written, and all four tables are published
    in a single commit that replaces only this date. ``use_history`` scores couriers on their
    actual history for the last week.
    """
    tables.check_columns(*INPUTS)
    features = build_fleet_features(tables, models.window, rule)
    if use_history:
        features = with_recent_history(
            features, tables.read("driver_history"), models.window
        )
    scored = models.score(features).select(
        *allocation.ENTRY_COLUMNS, *EXPLANATION_COLUMNS, "fallback"
    )
    (entries, fallback_metrics), parcels = run_concurrently(
        tables.spark,
        lambda: materialize_with_metrics(scored, model_fallbacks=count_if("fallback")),
        lambda: materialize(read_fleet_parcels(tables, rule)),
    )
    claims = materialize(policy(entries, parcels))
    plan, unassigned_parcels = run_concurrently(
        tables.spark,
        lambda: materialize(
            assign_parcels(claims, parcels).select(*ASSIGNMENT_COLUMNS, "capacity")
        ),
        lambda: find_unassigned_parcels(entries, claims, parcels),
    )
    outputs = {
        ENTRIES: explain_entries(entries, claims),
        IDLE: idle_entries(entries, claims),
        LEFTOVERS: unassigned_parcels,
        outbox.REQUESTS: plan.select(*ASSIGNMENT_COLUMNS, outbox.assignment_payload()),
    }
    counts = outbox.replace_date(outputs, folder, plan_date).written | fallback_metrics
    return finish_job("Fleet planning", plan, plan_date=plan_date.isoformat(), **counts)


def resume_plan(tables: Tables, folder: str) -> JobResult:
    """Queue the latest plan's remaining assignments, using career base capacities.

    Accepted assignments are left unchanged. The queue overwrites the one from the previous
    restart, so repeated restarts do not send duplicate requests.
    """
    accepted = materialize(latest_plan_pairs(tables.read("api_receipts")))
    entries = allocation.with_base_capacity(read_fleet_entries(tables))
    plan = allocation.allocate_remaining(entries, read_fleet_parcels(tables), accepted)
    queued = write_table(
        plan.select(*ASSIGNMENT_COLUMNS, outbox.assignment_payload()), folder, RESUMED
    )
    counts = {"accepted": accepted.count(), "requests": queued.count()}
    return finish_job("Resumed planning", queued.drop("payload"), **counts)
