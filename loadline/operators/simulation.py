"""Generate synthetic history for a real roster, so models can be trained before real data exists."""

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from loadline import schemas
from loadline.functions import labels
from loadline.functions.basics import is_valid_driver_id
from loadline.functions.capacity import base_capacity
from loadline.functions.vocabulary import CAREERS
from loadline.operators.history import DAY_KEY, label_days
from loadline.operators.ordered import number_rows
from loadline.operators.sampling import SEED
from loadline.session import parallelism, slice_rows
from loadline.workspace import materialize

DAYS = 90
START = datetime.date(2025, 1, 1)

# Inclusive integer ranges for courier height (cm) and weight (kg).
BODY_RANGES = {"height": (160, 184), "weight": (55, 89)}

# Standard deviations of daily readings. The value for deliveries is a fraction of base capacity.
DELIVERIES_SPREAD = 0.2
HOURS_SPREAD = 0.5
STEPS_SPREAD = 1500
PULSE_SPREAD = 5


def simulate_days(
    roster: DataFrame,
    num_days: int = DAYS,
    start_date: datetime.date = START,
    seed: int = SEED,
) -> DataFrame:
    """Generate a labelled row per rostered courier and day, assigning careers round-robin by id.

    Random values are hashes of courier, day and reading, so they are independent of partitioning.
    """
    if num_days < 1:
        raise ValueError("At least one day has to be simulated")

    def sample_uniform(salt: str, *keys: str) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(f"{seed} {salt}"), *keys), 12)
        return (bits + 0.5) / 2**52

    def sample_normal(name: str, mean: Column, stddev: Column | float) -> Column:
        radius = sqrt(-2 * log(sample_uniform(f"{name} radius", *DAY_KEY)))
        value = mean + stddev * radius * cos(
            math.tau * sample_uniform(f"{name} angle", *DAY_KEY)
        )
        return value.cast(schemas.DAILY_VALUES[name])

    spark = roster.sparkSession
    couriers = materialize(
        roster.filter(is_valid_driver_id()).select("driver_id").distinct()
    )
    num_partitions = max(
        parallelism(spark), couriers.count() * num_days // (16 * slice_rows(spark))
    )
    body_cols = {
        name: floor(low + (high + 1 - low) * sample_uniform(name, "driver_id")).cast(
            "double"
        )
        for name, (low, high) in BODY_RANGES.items()
    }
    capacity = base_capacity()
    expected = labels.expected_readings(capacity, "work_date", "deliveries")
    deliveries = sample_normal(
        "deliveries", expected["expected_deliveries"], capacity * DELIVERIES_SPREAD
    )
    activity_cols = {
        "work_hours": sample_normal(
            "work_hours", expected["expected_hours"], HOURS_SPREAD
        ),
        "steps": sample_normal("steps", expected["expected_steps"], STEPS_SPREAD),
        "avg_hr": sample_normal("avg_hr", expected["expected_hr"], PULSE_SPREAD),
    }
    unlabelled_df = (
        number_rows(couriers, [], ["driver_id"], "place")
        .repartitionByRange(num_partitions, "driver_id")
        .withColumns(
            {"career": lit(list(CAREERS))[(col("place") - 1) % 3], **body_cols}
        )
        .withColumn(
            "work_date",
            explode(sequence(lit(start_date), lit(start_date) + (num_days - 1))),
        )
        .withColumn("deliveries", deliveries)
        .withColumn("deliveries", labels.clamped_readings()["deliveries"])
        .withColumns(
            activity_cols
            | dict.fromkeys((*schemas.SURVEY_ANSWERS, "capacity_label"), lit(None))
        )
    )
    output_cols = (col(name).cast(dtype) for name, dtype in schemas.HISTORY_DAY.items())
    return label_days(unlabelled_df).select(*output_cols)
