"""Backfill the daily history from the live health feed where no team submitted a day or value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    timestamp_diff,
    try_divide,
    when,
)

from loadline import schemas
from loadline.functions.basics import any_of, nullify_non_finite, null_if_zero, or_else
from loadline.operators.history import DAY_KEY

_MICROS_PER_HOUR = 3_600_000_000
_PROFILE_COLUMNS = ("career", "height", "weight")


def aggregate_feed_by_day(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate deduplicated, timestamped reports to one row per courier and calendar day.

    Takes the maximum step count, the mean heart rate and the latest non-null value of each answer.
    Work hours are the sum of gaps of at most an hour between reports. Gaps within a clock hour always
    qualify, so reports are pre-aggregated by hour, leaving at most 24 rows to sort per day.
    """
    midnight = col("work_date").cast("timestamp_ntz")
    timestamped_reports = (
        nullify_non_finite(reports.filter(isnotnull("reported_at")).distinct())
        .withColumn("work_date", col("reported_at").cast("date"))
        .withColumn("time", timestamp_diff("MICROSECOND", midnight, col("reported_at")))
    )
    hourly = timestamped_reports.groupBy(*DAY_KEY, hour("reported_at")).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.sum("heart_rate").alias("beats"),
        count("heart_rate").alias("readings"),
        *(F.max(name).alias(name) for name in ("step", "received_at")),
        *(
            F.max(_timestamped_answer(name)).alias(name)
            for name in schemas.SURVEY_ANSWERS
        ),
    )
    gap = col("first") - lag("last").over(Window.partitionBy(*DAY_KEY).orderBy("first"))
    worked_micros = (
        col("last") - col("first") + when(gap <= _MICROS_PER_HOUR, gap).otherwise(0)
    )
    daily = (
        hourly.withColumn("worked", worked_micros)
        .groupBy(*DAY_KEY)
        .agg(
            F.max("step").try_cast("int").alias("steps"),
            try_divide(F.sum("beats"), F.sum("readings"))
            .try_cast("int")
            .alias("avg_hr"),
            (null_if_zero(F.sum("worked")) / _MICROS_PER_HOUR).alias("work_hours"),
            *(F.max(name)[name].alias(name) for name in schemas.SURVEY_ANSWERS),
            F.max("received_at").alias("received_at"),
        )
    )
    courier_attributes = nullify_non_finite(
        profiles.select("driver_id", *_PROFILE_COLUMNS)
    )
    return daily.join(courier_attributes, "driver_id", "left")


def backfill_history(history: DataFrame, daily_feed: DataFrame) -> DataFrame:
    """Fill nulls and missing days in ``history`` (one row per courier and date) from ``daily_feed``.

    ``outcome`` is insert, filled or keep for days present in the feed, and null for all other days.
    """
    value_columns = [name for name in daily_feed.columns if name not in DAY_KEY]
    feed = col("feed")
    stored = history.withColumn("is_stored", lit(True))
    has_fillable_nulls = any_of(
        isnull(name) & feed[name].isNotNull()
        for name in value_columns
        if name in schemas.DAILY_VALUES
    )
    outcome = (
        when(~or_else("is_stored", False), "insert")
        .when(has_fillable_nulls, "filled")
        .otherwise("keep")
    )
    filled_columns = {name: coalesce(name, feed[name]) for name in value_columns}
    return (
        stored.join(
            daily_feed.select(*DAY_KEY, struct(*value_columns).alias("feed")),
            [*DAY_KEY],
            "full",
        )
        .withColumns({**filled_columns, "outcome": when(feed.isNotNull(), outcome)})
        .select(*history.columns, "outcome")
    )


def _timestamped_answer(answer_column: str) -> Column:
    return when(isnotnull(answer_column), struct("time", "report_id", answer_column))
