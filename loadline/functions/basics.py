"""Common column expressions used by the business rules."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), column(value))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def null_if_zero(value: ColumnOrName) -> Column:
    """Replace 0, the service's sentinel for "unknown", with null."""
    return when(column(value) != 0, column(value))


def null_if_empty(value: ColumnOrName) -> Column:
    return when(column(value) != "", column(value))


def or_else(value: ColumnOrName, default: object) -> Column:
    return coalesce(value, lit(default))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot inline it at every use."""
    return explode(array(value))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def all_present(*names: str) -> Column:
    return all_of(isnotnull(name) for name in names)


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def is_valid_driver_id(driver_id: ColumnOrName = "driver_id") -> Column:
    """Check that a driver id is not a placeholder (null or 0)."""
    return isnotnull(driver_id) & (column(driver_id) != 0)


def is_accepted(http_status: ColumnOrName = "http_status") -> Column:
    """Check for a 2xx HTTP status. A null status (no response) evaluates to false."""
    return isnotnull(http_status) & column(http_status).between(200, 299)
