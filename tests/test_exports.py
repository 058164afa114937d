"""Tests for byte-exact spreadsheet exports and simulated training files."""

import datetime
import math
from pathlib import Path

import pytest

from loadline.jobs import history
from loadline.plans.history.queries import simulate_history, spreadsheet_history_export
from loadline.session import overriding
from loadline.sinks import joined_files
from loadline.sources import history_csv
from loadline.sources.history_csv import (
    HEADER_LINE,
    read_training_csv,
    read_training_history,
)
from tests.support import day, table, collect_sorted_tuples

# Synthetic career values mapped to their expected CSV-escaped fields.
FIELDS = {
    None: "",
    "": "",
    " 초보\t": " 초보\t",
    "#a\\b\x00;": "#a\\b\x00;",
    "a,b": '"a,b"',
    'a "b"': '"a ""b"""',
    '"': '""""',
    '""a': '"""""a"',
    "a\rb": '"a\rb"',
    "a\r\nb\n": '"a\r\nb\n"',
}


def test_exports_one_file_per_date_with_bom(spark, tmp_path, empty_dir):
    rows = [
        dict(
            driver_id=index - 3,
            work_date=day(offset),
            career=career,
            height=170.5,
            steps=7,
        )
        for offset in (0, 1)
        for index, career in reversed(list(enumerate(FIELDS)))
    ]
    stale_rows = [dict(rows[0], work_date=day(5))]
    history.export_by_date(table(spark, "driver_history", stale_rows), str(tmp_path))
    result = history.export_by_date(table(spark, "driver_history", rows), str(tmp_path))
    assert result.summary == {"files": 2, "exported": len(rows)}

    lines = [
        f"{n - 3},{day(1)},{text},170.5,,7,,,,,,,,"
        for n, text in enumerate(FIELDS.values())
    ]
    lines.insert(0, "\ufeff" + HEADER_LINE)
    (file,) = tmp_path.glob(f"{history.DAILY_EXPORT}/work_date={day(1)}/*.csv")
    assert file.read_bytes() == "".join(f"{line}\n" for line in lines).encode()
    assert collect_sorted_tuples(result.rows)[len(lines) :] == [
        (day(1), n + 1, n - 4 if n else None, line) for n, line in enumerate(lines)
    ]
    assert spreadsheet_history_export(spark, str(empty_dir)).isEmpty()


def test_date_partition_is_sorted_in_parallel_and_concatenated_into_one_file(
    spark, tmp_path, monkeypatch
):
    line_counts = []
    original_list_folder = joined_files.list_folder

    def list_folder_spy(spark, folder):
        line_counts.extend(
            part.read_bytes().count(b"\n") for part in Path(folder).glob("*/*.csv")
        )
        return original_list_folder(spark, folder)

    monkeypatch.setattr(joined_files, "list_folder", list_folder_spy)
    rows = [dict(driver_id=n * 7919 % 3000, work_date=day(0)) for n in range(3000)]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, shuffle_conf):
        history.export_by_date(table(spark, "driver_history", rows), str(tmp_path))
    assert len(line_counts) == 12 and max(line_counts) < 500
    (file,) = tmp_path.glob(f"{history.DAILY_EXPORT}/work_date={day(0)}/*")
    lines = [HEADER_LINE, *(f"{n},{day(0)}{',' * 12}" for n in range(3000)), ""]
    assert file.read_bytes() == "\n".join(lines).encode("utf-8-sig")


def test_read_back_handles_split_boundaries_inside_quoted_fields(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = history_csv.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(history_csv, "materialize", materialize_spy)
    fields = [*FIELDS.items(), ('"\n\n' * 200, '"' + '""\n\n' * 200 + '"')] * 3
    rows = [
        dict(driver_id=n, work_date=day(0), career=field[0])
        for n, field in enumerate(fields)
    ]
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        result = history.export_by_date(
            table(spark, "driver_history", rows), str(tmp_path)
        )
    assert collect_sorted_tuples(result.rows) == [
        (day(0), 1, None, "\ufeff" + HEADER_LINE)
    ] + [
        (day(0), n + 2, n, f"{n},{day(0)},{text},,,,,,,,,,,")
        for n, (_, text) in enumerate(fields)
    ]
    assert (
        materialized_dfs
        and materialized_dfs[0].select("_split_start").distinct().count() > 5
    )
