"""Presence check and default values for health data."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull

from loadline.functions import vocabulary as words
from loadline.functions.basics import any_of

# Values for a typical day, used to impute fields that a courier did not report.
HEALTH_DEFAULTS = {
    "step": 8000.0,
    "heart_rate": 80.0,
    "finish1": words.VOLUME_SIMILAR,
    "finish2": words.FATIGUE_NONE,
    "finish3": words.WISH_USUAL,
    "condition_status": words.CONDITION_GOOD,
}


def has_health() -> Column:
    """Check for any non-null health field before imputation. 0 and empty strings count as data."""
    return any_of(isnotnull(name) for name in HEALTH_DEFAULTS)
