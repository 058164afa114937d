"""Data quality checks on the history and roster used by the models and the plan."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from loadline.frames import union_by_name
from loadline.functions import vocabulary as words
from loadline.functions.basics import (
    all_present,
    any_of,
    nullify_non_finite,
    is_valid_driver_id,
    names_where,
    null_if_zero,
    or_else,
)
from loadline.functions.capacity import base_capacity
from loadline.functions.labels import clamped_readings
from loadline.operators.entries import build_roster_entries, fill_health_defaults
from loadline.operators.features import CHANNELS
from loadline.operators.history import deduplicate_courier_days, label_days
from loadline.operators.skew import salted_join


def check_history_quality(history: DataFrame) -> DataFrame:
    """Count the failing rows and affected couriers for each data quality check."""
    row_checks = {
        "no_driver": ~is_valid_driver_id(),
        "no_date": isnull("work_date"),
        "late": datediff(col("received_at").cast("date"), "work_date") >= 2,
        "no_bmi": isnull(null_if_zero("height")) | isnull(null_if_zero("weight")),
        "missing_reading": ~all_present(*CHANNELS),
        "out_of_range": any_of(
            col(name) != value for name, value in clamped_readings().items()
        ),
        "uncoded_career": ~or_else(col("career").isin(*words.CAREERS), False),
        "unknown_answer": any_of(
            ~col(question).isin(*answers)
            for question, answers in words.QUESTIONS.items()
        ),
        "no_label": isnull("capacity_label"),
    }
    failure_counts = (
        nullify_non_finite(history)
        .groupBy("driver_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in row_checks.items())
        )
    )
    duplicate_counts = (
        deduplicate_courier_days(history)
        .filter(col("records") > 1)
        .groupBy("driver_id")
        .agg(F.sum(col("records") - 1).alias("repeated_day"))
    )
    check_totals = (
        struct(
            lit(name).alias("check_name"),
            or_else(F.sum(name), 0).alias("failing_rows"),
            count_if((col(name) > 0) & isnotnull("driver_id")).alias("drivers"),
        )
        for name in (*row_checks, "repeated_day")
    )
    return (
        union_by_name(failure_counts, duplicate_counts)
        .agg(array(*check_totals).alias("checks"))
        .select(inline("checks"))
    )


def rule_agreement(history: DataFrame) -> DataFrame:
    """Cross-tabulate the survey answers derived by the labelling rules against those reported."""
    reported_columns = {
        f"reported_{question}": when(col(question).isin(*answers), col(question))
        .when(isnull(question), "missing")
        .otherwise("other")
        for question, answers in words.QUESTIONS.items()
    }
    answer_pairs = (
        struct(
            lit(question).alias("question"),
            col(question).alias("derived"),
            col(f"reported_{question}").alias("reported"),
        )
        for question in words.QUESTIONS
    )
    derived_answer_window = Window.partitionBy("question", "derived")
    return (
        label_days(
            history.withColumns(reported_columns).filter(isnotnull("deliveries"))
        )
        .select(inline(array(*answer_pairs)))
        .filter(isnotnull("derived"))
        .groupBy("question", "derived", "reported")
        .agg(count("*").alias("records"))
        .withColumn(
            "share", col("records") / F.sum("records").over(derived_answer_window)
        )
    )


def find_roster_problems(
    roster: DataFrame, profiles: DataFrame, health: DataFrame
) -> DataFrame:
    """Find roster rows the plan would skip, repeat or fill with defaults, one row per problem."""
    duplicate_drivers = (
        roster.filter(is_valid_driver_id())
        .groupBy("driver_id")
        .agg(F.min("roster_seq").alias("first_seq"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    known_careers = itertools.chain(*words.CAREERS_BY_BASE.values())
    row_checks = {
        "repeated_driver": col("roster_seq") > col("first_seq"),
        "no_profile": ~col("has_profile"),
        "no_health": ~or_else("has_health", False),
        "no_district": size("districts") == 0,
        "unknown_career": ~or_else(col("career").isin(*known_careers), False),
        "career_conflict": all_present("roster_career", "profile_career")
        & (base_capacity("roster_career") != base_capacity("profile_career")),
    }
    entries = build_roster_entries(roster, profiles, fill_health_defaults(health))
    problems = salted_join(
        entries, duplicate_drivers, "driver_id", spread_by="roster_seq"
    ).select(
        "roster_seq", "driver_id", explode(names_where(row_checks)).alias("problem")
    )
    invalid_ids = roster.filter(~is_valid_driver_id()).select(
        "roster_seq", "driver_id", lit("invalid_id")
    )
    return problems.union(invalid_ids)
