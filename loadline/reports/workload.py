"""Reports on courier workload, activity and fatigue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from loadline.functions.basics import nullify_non_finite, is_valid_driver_id, or_else
from loadline.functions.capacity import MAX_BASE_MULTIPLE, base_capacity
from loadline.functions.labels import expected_readings
from loadline.functions.sketches import distinct_estimate, distinct_sketch
from loadline.functions.times import is_weekend, week_start
from loadline.functions.vocabulary import CONDITION_DANGER, FATIGUE_SEVERE, FATIGUES
from loadline.operators.features import CHANNELS, SAMPLE_KEYS
from loadline.operators.history import deduplicate_courier_days, latest_work_date

CALENDAR_DAYS = 90
PERCENTILES = (5, 25, 50, 75, 95, 99)
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# Bounds the rank error of a percentile by 0.1 percentage points.
_PERCENTILE_ACCURACY = 1000


def driver_calendar(
    roster: DataFrame, history: DataFrame, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build a date spine per rostered courier for the last ``days`` days of the history.

    Days on which the courier did not work are included.
    """
    last_date = lit(latest_work_date(history).first()[0]).cast("date")
    first_date = date_sub(last_date, days - 1)
    age = datediff(last_date, "work_date")
    day_entry = struct(age.alias("age"), struct("records", "deliveries"))
    activity_df = (
        deduplicate_courier_days(history, "deliveries")
        .groupBy("driver_id")
        .agg(
            map_from_entries(collect_list(when(age < days, day_entry))).alias("by_age"),
            F.max(when(age >= days, col("work_date"))).alias("worked_before"),
        )
    )
    date_window = Window.partitionBy("driver_id").orderBy("calendar_date")
    last_worked = F.max(when(isnotnull("day"), col("calendar_date"))).over(date_window)
    return (
        roster.filter(is_valid_driver_id())
        .select("driver_id")
        .distinct()
        .join(activity_df, "driver_id", "left")
        .withColumn("calendar_date", explode(sequence(first_date, last_date)))
        .withColumn(
            "day", try_element_at("by_age", datediff(last_date, "calendar_date"))
        )
        .select(
            "driver_id",
            "calendar_date",
            is_weekend("calendar_date").alias("is_weekend"),
            or_else("day.records", 0).alias("records"),
            "day.deliveries",
            datediff("calendar_date", coalesce(last_worked, "worked_before")).alias(
                "days_since_worked"
            ),
        )
    )


def expected_workload(history: DataFrame) -> DataFrame:
    """Compare each day's readings with the expected values for the career level and weekday."""
    expected = expected_readings("base", "work_date", "deliveries")
    observed = {
        "deliveries": "deliveries",
        "hours": "work_hours",
        "steps": "steps",
        "hr": "avg_hr",
    }
    ratios = (
        try_divide(observed_col, f"expected_{name}").alias(f"{name}_ratio")
        for name, observed_col in observed.items()
    )
    return (
        nullify_non_finite(history)
        .withColumn("base", base_capacity())
        .withColumns(expected)
        .select(*SAMPLE_KEYS, "base", *expected, *ratios)
    )


def _with_severe_fatigue_flag(history: DataFrame) -> DataFrame:
    return history.withColumn("severe", col("finish2") == FATIGUE_SEVERE)


def weekly_workload(history: DataFrame) -> DataFrame:
    """Aggregate workload per courier and week, with the week-over-week change in deliveries."""
    daily_df = deduplicate_courier_days(
        _with_severe_fatigue_flag(nullify_non_finite(history)),
        "deliveries",
        "work_hours",
        "avg_hr",
        "severe",
    )
    weekly_df = daily_df.groupBy(
        "driver_id", week_start("work_date").alias("week_start")
    ).agg(
        count("*").cast("int").alias("days_worked"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("work_hours").alias("work_hours"),
        avg("avg_hr").alias("mean_hr"),
        count_if("severe").cast("int").alias("severe_days"),
    )
    week_window = Window.partitionBy("driver_id").orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    change = col("deliveries") - lag("deliveries").over(week_window)
    return weekly_df.withColumn("deliveries_change", when(is_consecutive, change))


def fatigue_streaks(history: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive dates on which a courier reported severe fatigue."""
    # Deduplication leaves one row per courier and date, so shared accounts don't skew the window.
    row_number = F.row_number().over(
        Window.partitionBy("driver_id").orderBy("work_date")
    )
    return (
        deduplicate_courier_days(
            _with_severe_fatigue_flag(history), "severe", "deliveries"
        )
        .filter("severe")
        .withColumn("streak", unix_date("work_date") - row_number)
        .groupBy("driver_id", "streak")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("deliveries").alias("deliveries"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )


def fatigue_by_load(history: DataFrame) -> DataFrame:
    """Compute danger counts and same-day and next-day severe fatigue rates by load bucket.

    Load is bucketed in steps of 10% of base capacity and capped at the safety limit.
    """
    load_bucket = least(expr("10L * deliveries div base"), lit(10 * MAX_BASE_MULTIPLE))
    metrics = {
        "load_pct": when(col("deliveries") >= 0, 10 * load_bucket).cast("int"),
        "danger": col("condition_status") == CONDITION_DANGER,
        "severe": when(col("finish2").isin(*FATIGUES), col("severe").cast("int")),
    }
    metrics_df = (
        _with_severe_fatigue_flag(history)
        .withColumn("base", base_capacity())
        .withColumns(metrics)
    )
    date_window = Window.partitionBy("driver_id").orderBy("work_date")
    works_next_day = datediff(lead("work_date").over(date_window), "work_date") == 1
    return (
        deduplicate_courier_days(metrics_df, "base", *metrics)
        .withColumn(
            "next_severe", when(works_next_day, lead("severe").over(date_window))
        )
        .filter(isnotnull("load_pct"))
        .groupBy("base", "load_pct")
        .agg(
            count("*").alias("driver_days"),
            count_if("danger").alias("danger_days"),
            count("severe").alias("answered_days"),
            avg("severe").alias("severe_rate"),
            count("next_severe").alias("next_answered_days"),
            avg("next_severe").alias("next_severe_rate"),
        )
    )


def workload_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each metric per career level in a single pass."""
    quantiles = [pct / 100 for pct in PERCENTILES]
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("n_values"),
            percentile_approx(
                col(metric).cast("double"), quantiles, _PERCENTILE_ACCURACY
            ).alias("estimate"),
        )
        for metric in CHANNELS
    )
    return (
        nullify_non_finite(history)
        .groupBy(base_capacity().alias("base"))
        .agg(array(*summaries).alias("metrics"))
        .select("base", inline("metrics"), lit(list(PERCENTILES)).alias("pct"))
        .filter(col("n_values") > 0)
        .select("base", "metric", "n_values", inline(arrays_zip("pct", "estimate")))
        .select("base", "metric", "pct", "n_values", "estimate")
    )


def active_drivers(history: DataFrame) -> DataFrame:
    """Estimate distinct couriers over trailing windows by merging daily HLL sketches."""
    daily_df = (
        history.filter(is_valid_driver_id() & isnotnull("work_date"))
        .groupBy("work_date")
        .agg(count("*").alias("records"), distinct_sketch("driver_id").alias("sketch"))
    )
    age = col("age")
    distinct_counts = (
        distinct_estimate(hll_union_agg(when(age < window_days, col("sketch")))).alias(
            f"drivers_{window_days}d"
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    )
    return (
        daily_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
        )
        .withColumn("work_date", date_add("work_date", age))
        .groupBy("work_date")
        .agg(F.sum(when(age == 0, col("records"))).alias("records"), *distinct_counts)
        .filter(isnotnull("records"))
    )
