"""Training tables from the daily history: rolling statistics, sequences and incremental upserts.

Each courier's rows are ordered by date (nulls last), then by arrival. Windows are row-based rather
than date-based: rows with duplicate dates all count, and gaps between dates are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    isnotnull,
    lag,
    lit,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
)

from loadline.functions.basics import all_present, nullify_non_finite, or_else
from loadline.functions.capacity import base_capacity
from loadline.functions.encoding import bmi, codes
from loadline.operators.ordered import get_last_n_per_key, with_lookback_columns
from loadline.operators.skew import salted_join
from loadline.workspace import materialize

WINDOW = 7
CHANNELS = ("steps", "avg_hr", "work_hours", "deliveries")
TARGET = "target_capacity"

# Forest features in model input order. The statistics keep their names for any window length.
STATISTICS = (
    "steps_mean_7",
    "work_hours_mean_7",
    "deliveries_mean_7",
    "deliveries_std_7",
)
FEATURES = (
    "bmi",
    "career_enc",
    "finish1_enc",
    "finish2_enc",
    "finish3_enc",
    "condition_enc",
    *STATISTICS,
)

SAMPLE_KEYS = ("record_id", "driver_id", "work_date")
DAY_ORDER = ("work_date", "record_id")

FEATURE_TABLE = {
    "record_id": "bigint",
    "driver_id": "bigint",
    "work_date": "date",
    **{name: "int" if name.endswith("_enc") else "double" for name in FEATURES},
    TARGET: "int",
}

_NULL_DATE_SENTINEL = 2**31 - 1


def workload_statistics() -> dict[str, Column]:
    """Return the four workload aggregates for a window frame or a group. Nulls are ignored."""
    aggregates = (
        avg("steps"),
        avg("work_hours"),
        avg("deliveries"),
        stddev_samp("deliveries"),
    )
    return dict(zip(STATISTICS, aggregates))


def _day_number() -> Column:
    return or_else(unix_date("work_date"), _NULL_DATE_SENTINEL)


def _lagged_readings(window_spec: WindowSpec, window: int) -> Column:
    """Return the channel values of the preceding rows, oldest first, with nulls kept in position.

    Lagging scalar columns means the arrays are built after the shuffle and do not add to its size.
    """

    def readings_at_lag(offset: int) -> Column:
        return array(
            *(lag(name, offset).over(window_spec).cast("double") for name in CHANNELS)
        )

    return array(*map(readings_at_lag, range(window, 0, -1)))


def samples(
    history: DataFrame,
    window: int = WINDOW,
    extra: Callable[[WindowSpec], dict[str, Column]] | None = None,
) -> DataFrame:
    """Return the history rows that have a full lookback window, with all derived model features.

    Both training tables and the backtests select from this single shuffle; Catalyst prunes unused
    window columns. ``extra`` adds further columns over the same window spec.
    """

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(-window, -1)
        return {
            **{
                name: aggregate.over(frame)
                for name, aggregate in workload_statistics().items()
            },
            "seq": _lagged_readings(window_spec, window),
            "seq_complete": F.min(all_present(*CHANNELS)).over(frame),
            **(extra(window_spec) if extra else {}),
        }

    row_level_columns = {
        "_day": _day_number(),
        "bmi": bmi("height", "weight"),
        **codes(),
        "base": base_capacity(),
        TARGET: col("capacity_label"),
    }
    encoded = nullify_non_finite(history.filter(isnotnull("driver_id"))).withColumns(
        row_level_columns
    )
    return with_lookback_columns(
        encoded, "driver_id", "_day", "record_id", window, build_window_columns
    ).drop("_day")


def is_valid_forest_sample() -> Column:
    """Check that all ten features and the target are non-null."""
    return all_present(*FEATURES, TARGET)


def is_valid_sequence_sample() -> Column:
    """Check that every reading in the window and the target are non-null."""
    return col("seq_complete") & isnotnull(TARGET)


def feature_dataset(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Build the forest's training table: each day's BMI, encoded categories and prior workload."""
    return samples(history, window).select(*SAMPLE_KEYS, *FEATURES, TARGET)


def build_sequence_dataset(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Build the sequence model's training table: the readings preceding each day, oldest first."""
    return samples(history, window).select(*SAMPLE_KEYS, "seq", TARGET)


def select_dated_readings(history: DataFrame) -> DataFrame:
    """Select the readings from rows with a non-null courier and date."""
    valid_rows = history.filter(all_present("driver_id", "work_date"))
    return nullify_non_finite(valid_rows.select("driver_id", *DAY_ORDER, *CHANNELS))


def compute_recent_workload(readings: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each courier's latest rows (``recent``, oldest first) and their workload statistics."""
    return (
        get_last_n_per_key(readings, ["driver_id"], DAY_ORDER, window)
        .groupBy("driver_id")
        .agg(
            sort_array(collect_list(struct(*DAY_ORDER, *CHANNELS))).alias("recent"),
            *(
                aggregate.alias(name)
                for name, aggregate in workload_statistics().items()
            ),
        )
    )


def compute_feature_upserts(
    history: DataFrame, is_new: Column, stored_features: DataFrame
) -> DataFrame:
    """Return the feature rows to insert or update as a result of new history rows.

    A late-arriving row also affects subsequent days and can complete an existing row's window. Each
    courier is therefore recomputed from the date of their earliest new row, with one lookback window.
    """
    flagged = history.withColumns({"is_new": is_new, "day": _day_number()})
    first_new_days = (
        flagged.filter("is_new")
        .groupBy("driver_id")
        .agg(F.min("day").alias("first_day"))
    )
    joined = salted_join(
        flagged, first_new_days, "driver_id", spread_by="record_id", how="inner"
    )
    is_earlier = col("day") < col("first_day")
    lookback_rows = get_last_n_per_key(
        joined.filter(is_earlier), ["driver_id"], ["day", "record_id"], WINDOW
    )
    affected = samples(
        materialize(lookback_rows.union(joined.filter(~is_earlier))),
        extra=lambda window_spec: {
            "touched": F.max("is_new").over(window_spec.rowsBetween(-WINDOW, 0))
        },
    ).filter("touched")
    existing_ids = stored_features.select("record_id", lit("update").alias("outcome"))
    return affected.join(existing_ids, "record_id", "left").select(
        *SAMPLE_KEYS, or_else("outcome", "insert").alias("outcome"), *FEATURES, TARGET
    )
