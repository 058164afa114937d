"""Tests for loading, merging and exporting history as CSV."""

import csv

import pytest
from pyspark.sql.functions import count, count_distinct, translate

from loadline import schemas
from loadline.jobs import history as jobs
from loadline.jobs.profiles import update_profiles
from loadline.session import SLICE_ROWS, overriding
from loadline.sources import history_csv
from loadline.sources.tables import Tables
from tests.odd_tables import VALID_LINE
from tests.support import assert_same_rows, settings, collect_sorted_tuples

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 4000,
    "spark.sql.files.openCostInBytes": 0,
}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [history_csv.HEADER_LINE, *(f"{n}{VALID_LINE[1:]}" for n in range(2, 400))]
    lines[99], lines[199] = "", "made-up damage"
    (tmp_path / "1.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    (tmp_path / "2.csv").write_text(
        "\n".join(["driverId;date", *lines]), encoding="utf-8"
    )
    output_dir = str(tmp_path / "out")
    with settings(spark, SMALL_SPLITS):
        result = jobs.load_uploads(
            history_csv.read_folder_lines(spark, str(tmp_path)), output_dir
        )

    assert result.summary == {
        "ok_lines": 396,
        "quarantined": {"bad_header": 398, "bad_line": 1},
    }
    loaded_rows = collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/{jobs.LOADED}"), "line_no", "driver_id"
    )
    assert loaded_rows == [(n, n) for n in range(2, 400) if n not in (100, 200)]
    quarantined_df = spark.read.parquet(f"{output_dir}/{jobs.QUARANTINE}").filter(
        "file_id = 1"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        (1, "1.csv", 200, "bad_line", "made-up damage")
    ]


def test_history_merge_is_idempotent(odd, tmp_path):
    lines = history_csv.read_archive_lines(odd.read("history_files"))
    first = jobs.merge_uploads(odd.read("driver_history"), lines, f"{tmp_path}/first")
    merged_df = Tables(odd.spark, f"{tmp_path}/first").read("driver_history")
    second = jobs.merge_uploads(merged_df, lines, f"{tmp_path}/second")

    assert first.summary["insert"] > 0 and "insert" not in second.summary
    assert first.summary["set_aside"] > second.summary["set_aside"] > 0
    assert merged_df.agg(count_distinct("record_id") == count("*")).first()[0]
    assert_same_rows(second.rows.drop("outcome"), first.rows.drop("outcome"))


def test_new_record_ids_are_independent_of_partitioning(odd, tmp_path):
    lines = history_csv.read_archive_lines(odd.read("history_files"))
    ids = []
    for num_partitions, slice_rows in (("1", 1000), ("7", 10)):
        with overriding(odd.spark, {"spark.sql.shuffle.partitions": num_partitions}):
            with settings(
                odd.spark, {SLICE_ROWS: slice_rows, "spark.sql.adaptive.enabled": False}
            ):
                jobs.merge_uploads(
                    odd.read("driver_history"), lines, f"{tmp_path}/{num_partitions}"
                )
        merged_df = Tables(odd.spark, f"{tmp_path}/{num_partitions}").read(
            "driver_history"
        )
        ids.append(
            collect_sorted_tuples(merged_df, "record_id", "driver_id", "work_date")
        )
    assert ids[0] == ids[1]


def test_profile_merge_is_idempotent(odd, tmp_path):
    responses = odd.read("api_responses")
    first = update_profiles(
        odd.read("driver_profiles"), responses, f"{tmp_path}/first"
    ).rows
    merged_df = Tables(odd.spark, f"{tmp_path}/first").read("driver_profiles")
    second = update_profiles(merged_df, responses, f"{tmp_path}/second").rows
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))


def test_merge_rejects_overwriting_its_input(sample, tmp_path):
    responses = sample.read("api_responses")
    row_count = update_profiles(
        sample.read("driver_profiles"), responses, str(tmp_path)
    ).rows.count()
    merged_df = Tables(sample.spark, str(tmp_path)).read("driver_profiles")
    with pytest.raises(FileExistsError, match="is an input"):
        update_profiles(merged_df, responses, str(tmp_path))
    assert merged_df.count() == row_count


def test_export_is_sorted_complete_and_overwritten_on_rerun(odd, tmp_path):
    history = odd.read("driver_history")
    jobs.export_labelled(history.limit(5), str(tmp_path))
    labelled_df = jobs.export_labelled(history, str(tmp_path)).rows

    lines = []
    for part in sorted((tmp_path / jobs.EXPORT).glob("*.csv")):
        header, *rows = csv.reader(part.read_text(encoding="utf-8").split("\n")[:-1])
        assert tuple(header) == schemas.HISTORY_HEADER
        lines += rows
    sort_keys = [
        (not line[0], int(line[0] or 0), not line[1], line[1]) for line in lines
    ]
    assert sort_keys == sorted(sort_keys)

    with settings(
        odd.spark, {**SMALL_SPLITS, "spark.sql.files.maxPartitionBytes": 20_000}
    ):
        reloaded_df = history_csv.read_training_history(
            odd.spark, f"{tmp_path}/{jobs.EXPORT}"
        )
    assert collect_sorted_tuples(reloaded_df, "record_id", "driver_id") == [
        (record_id, int(line[0]) if line[0] else None)
        for record_id, line in enumerate(lines, 1)
    ]
    expected_df = labelled_df.withColumn("career", translate("career", "\n", " "))
    # CSV does not distinguish empty strings from nulls.
    normalized_dfs = (
        df.select(*schemas.HISTORY_DAY).fillna("") for df in (reloaded_df, expected_df)
    )
    assert_same_rows(*normalized_dfs)


def test_training_files_with_swapped_columns_are_rejected(spark, tmp_path):
    swapped_header = history_csv.HEADER_LINE.replace("steps,avg_hr", "avg_hr,steps")
    (tmp_path / "good.csv").write_text(
        f"{history_csv.HEADER_LINE}\n{VALID_LINE}", "utf-8-sig"
    )
    assert collect_sorted_tuples(
        history_csv.read_training_history(spark, str(tmp_path)), "driver_id"
    ) == [(7,)]
    (tmp_path / "swapped.csv").write_text(
        f"{swapped_header}\n{VALID_LINE}", encoding="utf-8"
    )
    with pytest.raises(Exception, match="header does not conform"):
        history_csv.read_training_history(spark, str(tmp_path))
