"""Queries on the raw API responses fetched by depot runs."""

from pyspark.sql import DataFrame, SparkSession

from loadline import schemas
from loadline.jobs import depot_plan
from loadline.jobs.profiles import update_profiles
from loadline.operators.entries import SERVING_COLUMNS
from loadline.operators.pools import with_district
from loadline.sinks.outbox import read_requests
from loadline.sources import responses as fetched
from loadline.sources.tables import Tables
from loadline.workspace import materialize, scratch_path


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("api_responses")


def _answers(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return fetched.get_usable_responses(_read_responses(spark, data_dir), endpoint)


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which runs fetched all their data without errors and can be planned."""
    return depot_plan.validate_runs(
        _read_responses(spark, data_dir), scratch_path(spark, "run-check")
    ).rows


def roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered courier list for each run with a complete set of roster pages."""
    pages = _read_responses(spark, data_dir).filter("endpoint = 'roster'")
    effective_pages = materialize(fetched.get_effective_responses(pages))
    complete_runs = materialize(fetched.find_last_pages(effective_pages))
    return fetched.parse_rosters(
        fetched.get_responses_for_runs(pages, effective_pages, complete_runs),
        complete_runs,
    )


def profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's profiles, recording which fields were present in the response."""
    profiles = fetched.parse_profiles(_answers(spark, data_dir, "profile"))
    return profiles.select("run_id", "driver_id", *schemas.PROFILE, "stated")


def health_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's health snapshots, treating 404 as no data and defaulting missing keys."""
    return fetched.health_snapshots(_answers(spark, data_dir, "health"))


def unassigned_product_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's ordered list of waiting parcels and add their districts."""
    return with_district(
        fetched.parse_parcel_lists(_answers(spark, data_dir, "products"))
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched profiles, preserving stored values for keys missing from a response."""
    stored_profiles, responses = map(
        Tables(spark, data_dir).read, ("driver_profiles", "api_responses")
    )
    return update_profiles(
        stored_profiles, responses, scratch_path(spark, "profile-merge")
    ).rows


def serving_features_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models' serving features for every roster entry in each valid run."""
    responses = _read_responses(spark, data_dir)
    effective_responses = materialize(fetched.get_effective_responses(responses))
    valid_runs = materialize(
        fetched.validate_runs(responses, effective_responses).filter("ok")
    )
    run_responses = materialize(
        fetched.get_responses_for_runs(responses, effective_responses, valid_runs)
    )
    return depot_plan.build_run_features(run_responses, valid_runs).select(
        "run_id", *SERVING_COLUMNS
    )


def assignment_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each valid run's assignment requests from career base capacities, without models."""
    output_dir = scratch_path(spark, "depot-plan")
    depot_plan.plan_depots(_read_responses(spark, data_dir), None, output_dir)
    return read_requests(spark, output_dir)
