"""Helpers for building small tables and comparing results."""

import contextlib
import datetime
import io
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadline import schemas
from loadline.frames import create_small_df

NOON = datetime.datetime(2026, 6, 1, 12)
MONDAY = NOON.date()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: int) -> datetime.date:
    return MONDAY + datetime.timedelta(days=offset)


def minutes_after_noon(offset: float) -> datetime.datetime:
    return NOON + datetime.timedelta(minutes=offset)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    schema = pa.schema(
        {c: _ARROW_TYPES[dtype] for c, dtype in schemas.TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, schemas.ddl(schemas.TABLES[name]), list(rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(spark, schema, [dict(zip(columns, row)) for row in rows])


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def append_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append rows to a stored table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_stored_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    sort_columns = sorted(
        actual.column_names, key=lambda c: "double" in str(actual[c].type)
    )
    actual_rows, expected_rows = (
        sorted(t.to_pylist(), key=lambda row: _sort_key([row[c] for c in sort_columns]))
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
