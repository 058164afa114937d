"""Compute a courier's safe parcel capacity from their career level and two model predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, when

from loadline.functions import vocabulary
from loadline.functions.basics import ColumnOrName, column, finite, or_else

# Capacity rule parameters, as parcel counts or multipliers.
MIN_CAPACITY = 4
MAX_BASE_MULTIPLE = 2
WORKLOAD_REDUCTION = 3
WORKLOAD_INCREASE_FACTOR = 1.2
ASSUMED_DELIVERIES_TODAY = 10


def base_capacity(career: ColumnOrName = "career") -> Column:
    """Map a career level or alias to parcels per day, defaulting to the middle level."""
    cases = (
        when(column(career).isin(*aliases), base)
        for base, aliases in vocabulary.CAREERS_BY_BASE.items()
    )
    return or_else(coalesce(*cases), vocabulary.DEFAULT_BASE)


def safety_limit(base: ColumnOrName) -> Column:
    return column(base) * MAX_BASE_MULTIPLE


def ensemble_minimum(base: ColumnOrName, *predictions: ColumnOrName) -> Column:
    """Return the minimum of the base capacity and all non-null, finite predictions."""
    return least(column(base).cast("double"), *map(finite, predictions))


def select_by_preference(
    wish: ColumnOrName, less: object, usual: object, more: object
) -> Column:
    """Select a value by next-day workload preference, defaulting to ``usual`` if unknown."""
    return (
        when(column(wish).isin(*vocabulary.PREFERENCES_FOR_LESS), less)
        .when(column(wish).isin(*vocabulary.PREFERENCES_FOR_MORE), more)
        .otherwise(usual)
    )


def adjust_for_preference(
    estimate: ColumnOrName,
    wish: ColumnOrName,
    base: ColumnOrName,
    deliveries_today: ColumnOrName,
) -> Column:
    """Adjust a capacity estimate for the courier's workload preference.

    "Less" caps it at ``WORKLOAD_REDUCTION`` below the lower of today's deliveries and the base
    capacity. "More" increases it by 20%, up to the safety limit.
    """
    reduced_load = least(deliveries_today, base).cast("double") - WORKLOAD_REDUCTION
    return select_by_preference(
        wish,
        less=least(estimate, reduced_load),
        usual=column(estimate),
        more=least(column(estimate) * WORKLOAD_INCREASE_FACTOR, safety_limit(base)),
    )


def clamp_capacity(estimate: ColumnOrName, base: ColumnOrName) -> Column:
    """Round half to even, then clamp between ``MIN_CAPACITY`` and the safety limit."""
    capacity = greatest(rint(estimate), lit(MIN_CAPACITY))
    return least(capacity, safety_limit(base)).cast("int")
