"""Streaming jobs for health reports. Reports without a device timestamp are ignored."""

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    struct,
    try_divide,
    when,
)

from loadline import schemas
from loadline.functions.basics import nullify_non_finite, or_else
from loadline.functions.health import has_health
from loadline.functions.times import hour_start, seconds_between
from loadline.functions.vocabulary import CONDITION_DANGER, FATIGUE_SEVERE
from loadline.models.scoring import CAPACITY_COLUMNS, CapacityModels
from loadline.operators.entries import (
    build_roster_entries,
    fill_health_defaults,
    with_serving_features,
)
from loadline.streaming.job import StreamJob, deduplicate_stream, build_upsert_job
from loadline.workspace import materialize

SESSION_GAP_SECONDS = 3600


def _clean_reports(reports: DataFrame) -> DataFrame:
    return nullify_non_finite(reports.filter(isnotnull("reported_at")))


def _latest_values(reports: DataFrame) -> DataFrame:
    """Return the latest non-null value and its timestamp for each courier and field."""
    aggregates = [F.max("reported_at").alias("latest_at")]
    for name in schemas.HEALTH:
        timestamped = struct("reported_at", "report_id", col(name).alias("value"))
        aggregates.append(
            F.max(when(isnotnull(name), timestamped)).alias(f"latest_{name}")
        )
    return _clean_reports(reports).groupBy("driver_id").agg(*aggregates)


def _build_snapshots(merged: DataFrame) -> DataFrame:
    columns = ("driver_id", *schemas.HEALTH, "reported_at")
    return merged.select(*columns, has_health().alias("has_health"))


def _merge_with_stored(latest: DataFrame, stored_snapshots: DataFrame) -> DataFrame:
    """Build snapshots for the couriers in ``latest``, preferring stored values only if newer."""
    values = {}
    for name in schemas.HEALTH:
        reported = col(f"latest_{name}")
        stored_if_newer = when(col("reported_at") > reported["reported_at"], col(name))
        values[name] = coalesce(stored_if_newer, reported["value"], name)
    values["reported_at"] = greatest("reported_at", "latest_at")
    return _build_snapshots(
        latest.join(
            nullify_non_finite(stored_snapshots), "driver_id", "left"
        ).withColumns(values)
    )


def health_snapshots(
    reports: DataFrame, stored_snapshots: DataFrame, folder: str
) -> StreamJob:
    """Update each courier's snapshot field by field, starting from the stored snapshots."""
    return build_upsert_job(
        _latest_values(reports),
        folder,
        ["driver_id"],
        finish=lambda latest: _merge_with_stored(latest, stored_snapshots),
        seed=_build_snapshots(nullify_non_finite(stored_snapshots)),
    )


def capacity_updates(
    reports: DataFrame,
    roster: DataFrame,
    profiles: DataFrame,
    stored_snapshots: DataFrame,
    models: CapacityModels,
    folder: str,
) -> StreamJob:
    """Update each roster entry's capacity, rescoring only couriers with new reports."""

    def score_capacities(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
        entries = build_roster_entries(
            listings, profiles, fill_health_defaults(snapshots)
        )
        return models.score(with_serving_features(entries, models.window)).select(
            *CAPACITY_COLUMNS
        )

    def rescore(latest: DataFrame) -> DataFrame:
        snapshots = materialize(_merge_with_stored(latest, stored_snapshots))
        return score_capacities(
            materialize(roster.join(snapshots, "driver_id", "semi")), snapshots
        )

    initial_capacities = score_capacities(roster, stored_snapshots)
    return build_upsert_job(
        _latest_values(reports), folder, ["roster_seq"], rescore, initial_capacities
    )


def work_sessions(reports: DataFrame, folder: str) -> StreamJob:
    """Sessionize each courier's reports, starting a new session after a gap of more than an hour.

    Such a gap cannot occur within a clock hour, so the stream keeps one aggregate per courier and
    hour, and sessions are derived from those. A late report that merges two sessions therefore
    needs no retraction, and a high-volume shared account is pre-aggregated before the shuffle.
    """
    readings = _clean_reports(reports).select(
        "report_id", "driver_id", "reported_at", "heart_rate"
    )
    hourly_stats = (
        deduplicate_stream(readings, "report_id")
        .groupBy("driver_id", hour_start("reported_at").alias("hour"))
        .agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("ended_at"),
            count("*").alias("reports"),
            count("heart_rate").alias("pulses"),
            F.sum("heart_rate").alias("pulse_total"),
            F.max("heart_rate").alias("max_heart_rate"),
        )
    )
    job = build_upsert_job(hourly_stats, folder, ["driver_id", "hour"])
    return dataclasses.replace(job, result=lambda: _sessionize(job.result()))


def _sessionize(hourly_stats: DataFrame) -> DataFrame:
    courier_window = Window.partitionBy("driver_id").orderBy("hour")
    gap_seconds = seconds_between(lag("ended_at").over(courier_window), "started_at")
    started_at = F.min("started_at")
    ended_at = F.max("ended_at")
    return (
        hourly_stats.withColumn("after_break", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("after_break").over(courier_window))
        .groupBy("driver_id", "session")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            (seconds_between(started_at, ended_at) / 60).alias("work_minutes"),
            F.sum("reports").alias("reports"),
            try_divide(F.sum("pulse_total"), F.sum("pulses")).alias("mean_heart_rate"),
            F.max("max_heart_rate").alias("max_heart_rate"),
        )
        .drop("session")
    )


def risk_alerts(reports: DataFrame, roster: DataFrame, folder: str) -> StreamJob:
    """Maintain one alert for each courier and day with a report of danger or severe fatigue."""
    risk_reports = (
        _clean_reports(reports)
        .select(
            "report_id",
            "driver_id",
            "reported_at",
            or_else(col("condition_status") == CONDITION_DANGER, False).alias("danger"),
            or_else(col("finish2") == FATIGUE_SEVERE, False).alias("fatigue"),
        )
        .filter(col("danger") | col("fatigue"))
    )
    alerts = (
        deduplicate_stream(risk_reports, "report_id")
        .groupBy("driver_id", col("reported_at").cast("date").alias("alert_date"))
        .agg(
            F.min("reported_at").alias("first_at"),
            count_if("danger").alias("danger_reports"),
            count_if("fatigue").alias("fatigue_reports"),
        )
    )
    listings = roster.groupBy("driver_id").agg(F.min("roster_seq").alias("roster_seq"))
    upsert_key = ["driver_id", "alert_date"]
    return build_upsert_job(
        alerts,
        folder,
        upsert_key,
        lambda batch: batch.join(listings, "driver_id", "left"),
    )
