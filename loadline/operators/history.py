"""Cleaning, labelling and merging the daily history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    when,
)

from loadline import schemas
from loadline.frames import union_by_name
from loadline.functions import labels
from loadline.functions.basics import all_present, nullify_non_finite
from loadline.functions.capacity import base_capacity

DAY_KEY = ("driver_id", "work_date")


def latest_work_date(history: DataFrame) -> DataFrame:
    """Return the latest ``work_date`` as a single row, for use as a scalar subquery."""
    return history.agg(F.max("work_date"))


def deduplicate_courier_days(history: DataFrame, *columns: str) -> DataFrame:
    """Return one row per courier and date, with the latest record's values and the record count."""
    return (
        history.filter(all_present(*DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("records"),
            *(max_by(name, "record_id").alias(name) for name in columns),
        )
    )


def label_days(history: DataFrame) -> DataFrame:
    """Clamp the readings and overwrite the survey answers and label with values derived from them.

    Days with null deliveries or work hours cannot be labelled and get nulls.
    """
    labelled = (
        nullify_non_finite(history)
        .withColumns({**labels.clamped_readings(), "base": base_capacity()})
        .withColumn("finish1", labels.implied_volume("deliveries", "base"))
        .withColumn(
            "finish2", labels.implied_fatigue("deliveries", "work_hours", "base")
        )
        .withColumn("finish3", labels.implied_wish("finish1", "finish2"))
        .withColumn("condition_status", labels.implied_condition("finish2"))
        .withColumn("capacity_label", labels.capacity_label("deliveries", "finish3"))
    )
    has_label_inputs = all_present("deliveries", "work_hours")
    return labelled.withColumns(
        {
            name: when(has_label_inputs, col(name))
            for name in (*schemas.SURVEY_ANSWERS, "capacity_label")
        }
    ).select(*history.columns)


def upsert_days(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert uploaded rows into the stored history, returning one row per courier and date.

    Uploaded rows take precedence over stored rows. Uploads are ranked by upload time, file ID and
    line number, and stored rows by ``record_id``, all descending. The top-ranked row supplies all
    values, so the upsert is idempotent and independent of processing order. Existing days keep their
    stored ``record_id``; it is null for inserts.
    """
    candidates = (
        union_by_name(stored, uploaded)
        .filter(all_present(*DAY_KEY))
        .withColumn("from_upload", isnotnull("file_id"))
        .withColumn("received_at", coalesce("uploaded_at", "received_at"))
    )
    precedence = struct("from_upload", "uploaded_at", "file_id", "line_no", "record_id")
    outcome = (
        when(bool_and("from_upload"), "insert")
        .when(bool_or("from_upload"), "update")
        .otherwise("keep")
    )
    merged = candidates.groupBy(*DAY_KEY).agg(
        F.max("record_id").alias("record_id"),
        max_by(struct(*schemas.DAILY_VALUES, "received_at"), precedence).alias(
            "winner"
        ),
        outcome.alias("outcome"),
    )
    return nullify_non_finite(
        merged.select("record_id", *DAY_KEY, "winner.*", "outcome")
    )
