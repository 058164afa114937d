"""Date and time arithmetic on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, hour, lit, make_dt_interval, weekday

from loadline.functions.basics import ColumnOrName, column


def is_weekend(day: ColumnOrName) -> Column:
    return weekday(day) >= 5


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    midnight = column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(20, 6)").cast("double")
