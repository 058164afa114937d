"""Helpers for running named queries on test tables and checking against hand-computed rows."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from loadline import schemas
from loadline.plans.catalog import discover_queries
from tests.support import append_file, assert_same_rows


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build records from shared defaults and tuples, which may omit trailing columns."""
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def run_cases(
    spark: SparkSession,
    folder: Path,
    tables: dict[str, list[dict]],
    cases: dict[str, object],
) -> dict[str, Future]:
    """Run each case, given as a query name optionally followed by " where " and a row filter."""
    for name in schemas.TABLES:
        append_file(folder, name, tables.get(name, []))

    def run_case(case: str) -> pa.Table:
        name, _, condition = case.partition(" where ")
        return (
            discover_queries()[name](spark, str(folder))
            .filter(condition or "true")
            .toArrow()
        )

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def assert_rows(result: Future, expected: list[tuple]) -> None:
    actual = result.result()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))
