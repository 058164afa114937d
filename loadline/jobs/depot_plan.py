"""Build the next-day plan for each depot run from the raw API responses that the run fetched."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadline.frames import union_by_name
from loadline.functions.basics import or_else
from loadline.jobs.result import JobResult, finish_job
from loadline.models.scoring import EXPLANATION_COLUMNS, CapacityModels
from loadline.operators.allocation import ENTRY_COLUMNS, roster_order_claims
from loadline.operators.entries import build_roster_entries, with_serving_features
from loadline.operators.features import WINDOW
from loadline.operators.ordered import with_exclusive_prefix_sum
from loadline.operators.pools import assign_parcels, select_waiting_parcels
from loadline.operators.skew import with_even_slice
from loadline.reports.outcomes import explain_entries
from loadline.session import run_concurrently
from loadline.sinks import outbox
from loadline.sinks.tables import write_table
from loadline.sources import responses as fetched
from loadline.workspace import materialize, materialize_with_metrics

RUNS = "runs"
QUARANTINE = "quarantined_responses"
ENTRIES = "entries"

_RUN_KEY = ("run_id",)
_REQUEST_COLUMNS = (*_RUN_KEY, "request_no", "product_seq", "product_id", "driver_id")


@dataclass(frozen=True)
class DepotPlans(JobResult):
    """The parcel assignments, plus a report explaining each roster entry's load."""

    entries: DataFrame


def validate_runs(responses: DataFrame, folder: str) -> JobResult:
    """Record which runs are valid for planning and quarantine the unusable responses."""
    return _record_runs(
        responses, materialize(fetched.get_effective_responses(responses)), folder
    )


def build_run_features(
    responses: DataFrame, runs: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Build model features for the roster entries of the given runs, using each run's own responses."""
    return with_serving_features(
        _build_entries(responses, runs, fetched.health_snapshots(responses)), window
    )


def plan_depots(
    responses: DataFrame, models: CapacityModels | None, folder: str
) -> DepotPlans:
    """Plan each valid run independently and queue its assignment requests in allocation order.

    Without models, each courier gets the base capacity for their career. The requests and the
    per-entry report are written after the full plan is materialized, and published in a single
    commit that replaces only the planned runs. The run validation and quarantine tables reflect
    this call only.
    """
    spark = responses.sparkSession
    effective_responses = materialize(fetched.get_effective_responses(responses))
    validation = _record_runs(responses, effective_responses, folder)
    runs = validation.rows.filter("ok")
    run_responses = materialize(
        fetched.get_responses_for_runs(responses, effective_responses, runs)
    )
    scored = _score_entries(run_responses, runs, models).select(
        *_RUN_KEY, *ENTRY_COLUMNS, *EXPLANATION_COLUMNS, "fallback"
    )
    (entries, fallback_metrics), parcels = run_concurrently(
        spark,
        lambda: materialize_with_metrics(scored, model_fallbacks=count_if("fallback")),
        lambda: materialize(
            select_waiting_parcels(
                fetched.parse_parcel_lists(run_responses), scope=_RUN_KEY
            )
        ),
    )
    claims = materialize(roster_order_claims(entries, parcels, _RUN_KEY))
    explanations = explain_entries(entries, claims, _RUN_KEY)
    is_idle = col("parcels") == 0
    plan, (report, idle_metrics) = run_concurrently(
        spark,
        lambda: materialize(_build_numbered_plan(claims, parcels)),
        lambda: materialize_with_metrics(explanations, idle_entries=count_if(is_idle)),
    )
    requests = outbox.partition_by_run(plan.select(*_REQUEST_COLUMNS), "request_no")
    outputs = {
        outbox.REQUESTS: requests.select("*", outbox.assignment_payload()),
        ENTRIES: outbox.partition_by_run(report, "roster_seq"),
    }
    loads_by_run = union_by_name(
        runs.select(*_RUN_KEY), claims.select(*_RUN_KEY, "parcels")
    ).groupBy(*_RUN_KEY)
    planned_runs = loads_by_run.agg(or_else(F.sum("parcels"), 0).alias("requests"))
    request_count = outbox.replace_runs(outputs, folder, planned_runs).written[
        outbox.REQUESTS
    ]
    summary = {
        **validation.summary,
        "requests": request_count,
        **idle_metrics,
        **fallback_metrics,
    }
    result = finish_job("Depot planning", plan.drop("request_no"), **summary)
    return DepotPlans(result.rows, result.summary, report)


def _record_runs(
    responses: DataFrame, effective_responses: DataFrame, folder: str
) -> JobResult:
    unusable = effective_responses.filter("not usable").drop("usable", "total_pages")
    runs, _ = run_concurrently(
        responses.sparkSession,
        lambda: write_table(
            fetched.validate_runs(responses, effective_responses), folder, RUNS
        ),
        lambda: write_table(unusable, folder, QUARANTINE),
    )
    counts = runs.agg(
        count("*").alias("runs"), count_if(~col("ok")).alias("failed_runs")
    )
    return finish_job("Run check", runs, **counts.first().asDict())


def _build_entries(
    responses: DataFrame, runs: DataFrame, health: DataFrame | None = None
) -> DataFrame:
    roster = fetched.parse_rosters(responses, runs)
    profiles = fetched.parse_profiles(responses)
    return build_roster_entries(roster, profiles, health, on=("run_id", "driver_id"))


def _score_entries(
    responses: DataFrame, runs: DataFrame, models: CapacityModels | None
) -> DataFrame:
    if models:
        return models.score(build_run_features(responses, runs, models.window))
    return _build_entries(responses, runs).selectExpr(
        "*",
        *(
            "base AS capacity",
            "false AS has_health",
            "false AS fallback",
            "string(null) AS wish",
        ),
        *("double(null) AS forest_pred", "double(null) AS sequence_pred"),
    )


def _build_numbered_plan(claims: DataFrame, parcels: DataFrame) -> DataFrame:
    claims = with_even_slice(claims, "roster_seq")
    parcels = with_even_slice(parcels, "product_seq")
    with_offsets = with_exclusive_prefix_sum(
        claims, _RUN_KEY, ["roster_seq", "pref"], "parcels", "taken_before"
    )
    return assign_parcels(with_offsets, parcels, _RUN_KEY).select(
        "run_id",
        (col("taken_before") + col("slot") - col("skipped")).alias("request_no"),
        "product_seq",
        "product_id",
        "district",
        "roster_seq",
        "driver_id",
        "capacity",
    )
