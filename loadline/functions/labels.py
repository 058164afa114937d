"""Labelling rules for daily records: plausible ranges, implied answers and the capacity label."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnotnull, least, lit, when

from loadline.functions import vocabulary as words
from loadline.functions.basics import ColumnOrName, column
from loadline.functions.capacity import MIN_CAPACITY, select_by_preference
from loadline.functions.times import is_weekend

# Plausible (min, max) bounds for each reading; None means unbounded.
PLAUSIBLE_RANGES = {
    "steps": (2000, None),
    "work_hours": (2.0, 10.0),
    "deliveries": (4, None),
}

# Thresholds for deriving survey answers, in hours or as multiples of the base capacity.
MODERATE_FATIGUE_HOURS = 5
SEVERE_FATIGUE_HOURS = 7
SEVERE_FATIGUE_LOAD_RATIO = 1.3
LOW_VOLUME = 0.8
HIGH_VOLUME = 1.2

# Next-day load as a multiple of today's deliveries, by workload preference.
LABEL_FACTORS = {"less": 0.7, "usual": 1.0, "more": 1.2}

WEEKEND_VOLUME = 0.8


def clamped_readings() -> dict[str, Column]:
    """Return expressions that clamp each reading to its plausible range, preserving nulls."""
    return {
        name: when(isnotnull(name), least(greatest(name, lit(low)), lit(high)))
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }


def implied_volume(deliveries: ColumnOrName, base: ColumnOrName) -> Column:
    return (
        when(column(deliveries) < column(base) * LOW_VOLUME, words.VOLUME_LOWER)
        .when(column(deliveries) > column(base) * HIGH_VOLUME, words.VOLUME_HIGHER)
        .otherwise(words.VOLUME_SIMILAR)
    )


def implied_fatigue(
    deliveries: ColumnOrName, hours: ColumnOrName, base: ColumnOrName
) -> Column:
    is_overloaded = column(deliveries) > column(base) * SEVERE_FATIGUE_LOAD_RATIO
    return (
        when(
            is_overloaded | (column(hours) > SEVERE_FATIGUE_HOURS), words.FATIGUE_SEVERE
        )
        .when(column(hours) > MODERATE_FATIGUE_HOURS, words.FATIGUE_SOME)
        .otherwise(words.FATIGUE_NONE)
    )


def implied_condition(fatigue: ColumnOrName) -> Column:
    is_severe = column(fatigue) == words.FATIGUE_SEVERE
    return when(is_severe, words.CONDITION_UNEASY).otherwise(words.CONDITION_GOOD)


def implied_wish(volume: ColumnOrName, fatigue: ColumnOrName) -> Column:
    has_spare_capacity = (column(volume) == words.VOLUME_LOWER) & (
        column(fatigue) == words.FATIGUE_NONE
    )
    return (
        when(column(fatigue) == words.FATIGUE_SEVERE, words.WISH_LESS)
        .when(has_spare_capacity, words.WISH_MORE)
        .otherwise(words.WISH_USUAL)
    )


def capacity_label(deliveries: ColumnOrName, preference: ColumnOrName) -> Column:
    """Compute the next-day capacity label. The cast truncates a double, so 90 × 0.7 gives 62."""
    scaled = column(deliveries) * select_by_preference(preference, **LABEL_FACTORS)
    return greatest(scaled.cast("bigint"), lit(MIN_CAPACITY))


def expected_readings(
    base: ColumnOrName, day: ColumnOrName, deliveries: ColumnOrName
) -> dict[str, Column]:
    """Estimate daily volume and hours from base capacity, steps and heart rate from deliveries."""
    day_factor = when(is_weekend(day), WEEKEND_VOLUME).when(isnotnull(day), 1.0)
    return {
        "expected_deliveries": column(base) * day_factor,
        "expected_hours": 4 + column(base) / 10,
        "expected_steps": 8000 + column(deliveries) * 200.0,
        "expected_hr": 80 + column(deliveries) / 2,
    }
