"""Build roster entries for eligible couriers, with their districts and model features.

An entry is one listing of a courier on a roster; a courier listed twice has two entries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from loadline.functions.basics import (
    nullify_non_finite,
    is_valid_driver_id,
    null_if_empty,
    null_if_zero,
    or_else,
)
from loadline.functions.capacity import (
    ASSUMED_DELIVERIES_TODAY,
    base_capacity,
    ensemble_minimum,
    adjust_for_preference,
    clamp_capacity,
)
from loadline.functions.districts import DistrictRule, covered_districts, district_of
from loadline.functions.encoding import bmi, codes
from loadline.functions.health import HEALTH_DEFAULTS, has_health
from loadline.operators.features import (
    CHANNELS,
    FEATURES,
    STATISTICS,
    WINDOW,
    select_dated_readings,
    compute_recent_workload,
)
from loadline.operators.skew import salted_join

# Defaults for missing profile values and for features that can only be computed from history.
DEFAULT_BMI = 23.0
DEFAULT_WORK_HOURS = 4.0
ASSUMED_DELIVERIES_MEAN = 15.0
ASSUMED_DELIVERIES_STD = 2.0

SERVING_COLUMNS = (
    "roster_seq",
    "driver_id",
    "base",
    "has_health",
    "wish",
    *FEATURES,
    "seq",
)


def build_roster_entries(
    roster: DataFrame,
    profiles: DataFrame,
    health: DataFrame | None = None,
    on: Sequence[str] = ("driver_id",),
    rule: DistrictRule = district_of,
) -> DataFrame:
    """Enrich valid roster rows with profile, health, ``career``, ``base`` and ordered ``districts``.

    The profile's career overrides the roster's if it is set. Fetched profiles list their explicitly
    set fields in ``stated``, so even a null can override; in a stored profile, null means unset.
    """
    is_fetched = "stated" in profiles.columns
    is_career_set = (
        array_contains("stated", "career") if is_fetched else isnotnull("career")
    )
    shared_columns = ("career", "regions", "residence")
    valid_roster = roster.filter(is_valid_driver_id()).withColumnsRenamed(
        {c: f"roster_{c}" for c in shared_columns}
    )
    courier_attributes = (
        nullify_non_finite(profiles)
        .withColumns({"states_career": is_career_set, "has_profile": lit(True)})
        .withColumnsRenamed({c: f"profile_{c}" for c in shared_columns})
    )
    if health is not None:
        # Join health to the profiles first so the roster is joined only once. If a courier is a hot
        # key, adaptive execution can split one skewed join, but not two in a row on the same key.
        courier_attributes = courier_attributes.join(health, list(on), "full")
    career = expr("if(states_career, profile_career, roster_career)")
    residence = coalesce(null_if_empty("profile_residence"), "roster_residence")
    derived_columns = {
        "has_profile": or_else("has_profile", False),
        "base": base_capacity(),
        "districts": covered_districts(
            "roster_regions", "profile_regions", residence, rule
        ),
    }
    return (
        valid_roster.join(courier_attributes, list(on), "left")
        .withColumn("career", career)
        .withColumns(derived_columns)
        .drop("stated", "states_career")
    )


def fill_health_defaults(health: DataFrame) -> DataFrame:
    """Add ``has_health`` to stored snapshots and fill missing values with defaults."""
    return nullify_non_finite(health).select(
        "driver_id",
        has_health().alias("has_health"),
        *(
            or_else(name, default).alias(name)
            for name, default in HEALTH_DEFAULTS.items()
        ),
    )


def with_serving_features(entries: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add the features for both models, using a single day as a proxy for the whole window.

    Health snapshots already have defaults applied; entries without a snapshot get all defaults here.
    """
    is_snapshot_missing = isnull("has_health")
    imputed_columns = {
        name: when(is_snapshot_missing, default).otherwise(col(name))
        for name, default in {**HEALTH_DEFAULTS, "has_health": False}.items()
    }
    features = {
        "wish": col("finish3"),
        "today_deliveries": lit(ASSUMED_DELIVERIES_TODAY),
        "bmi": or_else(bmi("height", null_if_zero("weight")), DEFAULT_BMI),
        **codes(),
        "steps_mean_7": col("step"),
        "work_hours_mean_7": or_else(
            null_if_zero("work_duration_minutes") / 60, DEFAULT_WORK_HOURS
        ),
        "deliveries_mean_7": lit(ASSUMED_DELIVERIES_MEAN),
        "deliveries_std_7": lit(ASSUMED_DELIVERIES_STD),
    }
    current_readings = array(
        "step", "heart_rate", "work_hours_mean_7", "deliveries_mean_7"
    )
    return (
        entries.withColumns(imputed_columns)
        .withColumns(features)
        .withColumn("seq", array_repeat(current_readings, window))
    )


def with_recent_history(
    features: DataFrame, history: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Replace the single-day proxy features with recent history for couriers with a full window.

    Values missing from the history fall back to the proxy, so no feature becomes null.
    """
    recent_workload = (
        compute_recent_workload(select_dated_readings(history), window)
        .filter(size("recent") == window)
        .select("driver_id", "recent", struct(*STATISTICS).alias("observed"))
    )
    has_history = isnotnull("recent")
    observed_seq = zip_with(
        "recent",
        "seq",
        lambda day, fallback: array(
            *(
                coalesce(day[channel], fallback[index])
                for index, channel in enumerate(CHANNELS)
            )
        ),
    )
    latest_deliveries = get("recent", window - 1)["deliveries"]
    updated_columns = {
        "from_history": has_history,
        **{name: coalesce(f"observed.{name}", name) for name in STATISTICS},
        "seq": coalesce(observed_seq, "seq"),
        "today_deliveries": coalesce(latest_deliveries, "today_deliveries"),
    }
    joined = salted_join(features, recent_workload, "driver_id", spread_by="roster_seq")
    return joined.withColumns(updated_columns).drop("recent", "observed")


def with_capacity(predictions: DataFrame) -> DataFrame:
    """Derive a safe ``capacity`` from ``forest_pred`` and ``sequence_pred``, keeping intermediates."""
    return (
        predictions.withColumn(
            "raw_capacity", ensemble_minimum("base", "forest_pred", "sequence_pred")
        )
        .withColumn(
            "adjusted",
            adjust_for_preference("raw_capacity", "wish", "base", "today_deliveries"),
        )
        .withColumn(
            "capacity",
            when(col("has_health"), clamp_capacity("adjusted", "base")).otherwise(
                col("base")
            ),
        )
    )
