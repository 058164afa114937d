"""Test that streaming results are unaffected by row order, micro-batching and crash recovery."""

import dataclasses
import os
import shutil
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadline.jobs.fleet_plan import read_fleet_entries
from loadline.operators.allocation import with_base_capacity
from loadline.operators.pools import with_district
from loadline.plans.catalog import load_sql
from loadline.plans.parcels.queries import ingest_products
from loadline.plans.streams.queries import stream_product_intake
from loadline.sources.tables import Tables
from loadline.streaming.feeds import Feeds
from loadline.streaming.job import StreamJob
from loadline.workspace import application_folder
from tests import brute_force
from tests.support import (
    append_file,
    assert_same_rows,
    minutes_after_noon,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.workbook_files import make_parcel_workbook


def crash_after_writing(job: StreamJob) -> None:
    """Write the next micro-batch, then fail before Spark commits it to the checkpoint."""

    def commit(batch: DataFrame, version: int) -> None:
        job.commit(batch, version)
        raise OSError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        dataclasses.replace(job, commit=commit).catch_up()


@pytest.fixture
def feeds(spark, tmp_path) -> Feeds:
    return Feeds(
        Tables(spark, f"{tmp_path}/tables"), f"{tmp_path}/out", files_per_batch=1
    )


@pytest.fixture
def replay(feeds, odd_dir) -> Callable:
    """Return a runner that crashes a job on each source's first file, then restarts it on the rest."""

    def run(
        build_job: Callable[[Feeds], StreamJob], *streamed_tables: str
    ) -> DataFrame:
        def get_deferred_files(folder: str, names: list[str]) -> list[str]:
            return sorted(names)[1:] if Path(folder).stem in streamed_tables else []

        shutil.copytree(odd_dir, feeds.tables.folder, ignore=get_deferred_files)
        crash_after_writing(build_job(feeds))
        shutil.copytree(odd_dir, feeds.tables.folder, dirs_exist_ok=True)
        return build_job(feeds).catch_up()

    return run


@pytest.mark.parametrize(
    ("name", "build", "streamed"),
    [
        ("stream_health_upsert", Feeds.health_snapshots, ["health_reports"]),
        ("stream_work_sessions", Feeds.work_sessions, ["health_reports"]),
        ("stream_risk_alerts", Feeds.risk_alerts, ["health_reports"]),
        ("stream_trailing_features", Feeds.trailing_features, ["driver_history"]),
        ("stream_district_arrivals", Feeds.district_arrivals, ["unassigned_products"]),
        ("stream_receipt_failures", Feeds.receipt_failures, ["api_receipts"]),
        (
            "stream_create_confirmations",
            Feeds.create_confirmations,
            ["workbook_rows", "api_receipts"],
        ),
    ],
)
def test_stream_output_matches_reference_sql(replay, odd_dir, name, build, streamed):
    assert_same_rows(replay(build, *streamed), run_sql(load_sql(name), odd_dir))


def test_live_assignment_only_skips_entries_at_capacity(replay, odd):
    rows = records(replay(Feeds.live_assignment, "unassigned_products"))
    entries = records(with_base_capacity(read_fleet_entries(odd)))
    expected_products = collect_sorted_tuples(
        odd.read("unassigned_products"), "product_seq"
    )
    assert sorted((row["product_seq"],) for row in rows) == expected_products
    brute_force.assert_valid_plan(
        [row for row in rows if row["roster_seq"] is not None], entries
    )

    assigned_counts = Counter(row["roster_seq"] for row in rows)
    for entry in (
        entry
        for entry in entries
        if assigned_counts[entry["roster_seq"]] < entry["capacity"]
    ):
        assignees = {
            row["roster_seq"] for row in rows if row["district"] in entry["districts"]
        }
        assert None not in assignees and all(
            assignee <= entry["roster_seq"] for assignee in assignees
        )


def test_late_report_merges_two_sessions(feeds):
    def ingest_and_collect_sessions(*minutes: float) -> list[tuple]:
        reports = [
            {"report_id": int(m), "driver_id": 1, "reported_at": minutes_after_noon(m)}
            for m in minutes
        ]
        append_file(Path(feeds.tables.folder), "health_reports", reports)
        return collect_sorted_tuples(
            feeds.work_sessions().catch_up(), "started_at", "work_minutes", "reports"
        )

    assert ingest_and_collect_sessions(0, 60, 120.5) == [
        (minutes_after_noon(0), 60.0, 2),
        (minutes_after_noon(120.5), 0.0, 1),
    ]
    assert ingest_and_collect_sessions(60, 61) == [(minutes_after_noon(0), 120.5, 4)]


def test_each_workbook_is_ingested_exactly_once(spark, feeds, tmp_path):
    uploads = tmp_path / "uploads"
    uploads.mkdir()
    content = make_parcel_workbook("솔빛시 별구", "nowhere", "솔빛시 별구 2")
    (uploads / "1.xlsx").write_bytes(content)
    crash_after_writing(feeds.product_intake(str(uploads)))
    (uploads / "2.xlsx").write_bytes(content[:40])
    (uploads / "3.XLSX").write_bytes(content)
    feeds.product_intake(str(uploads)).catch_up()
    (uploads / "1.xlsx").write_bytes(make_parcel_workbook("달구"))
    (uploads / "4.xlsx").write_bytes(b"")
    (uploads / "_5.xlsx").write_bytes(content)

    assert collect_sorted_tuples(feeds.product_intake(str(uploads)).catch_up()) == [
        (workbook_id, *group)
        for workbook_id in (1, 3)
        for group in [("기타", 1, 3, 3), ("별구", 2, 2, 4)]
    ]
    rejected = spark.read.parquet(f"{feeds.folder}/rejected_workbooks")
    assert collect_sorted_tuples(rejected, "workbook_id", "status") == [
        (2, "unreadable")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{feeds.folder}/unread_files")
    ) == [
        ("1.xlsx", "changed"),
        ("4.xlsx", "unreadable"),
        ("_5.xlsx", "misnamed"),
    ]


def test_micro_batches_clean_up_scratch_tables_and_matched_receipts(spark, feeds):
    for batch_id in range(10):
        row = {"row_id": batch_id, "upload_id": 1, "uploaded_at": minutes_after_noon(0)}
        early_receipt = dict(
            endpoint="create",
            row_id=batch_id + 1,
            http_status=200,
            sent_at=minutes_after_noon(1),
        )
        for name, record in (("workbook_rows", row), ("api_receipts", early_receipt)):
            append_file(Path(feeds.tables.folder), name, [record])
            os.utime(
                f"{feeds.tables.path(name)}/part-{batch_id}.parquet",
                (batch_id + 1, batch_id + 1),
            )
    job = feeds.create_confirmations()
    scratch_dir = Path(application_folder(spark))
    scratch_file_counts = []

    def commit(batch: DataFrame, version: int) -> None:
        scratch_file_counts.append(len(list(scratch_dir.rglob("*.parquet"))))
        job.commit(batch, version)

    result = dataclasses.replace(job, commit=commit).catch_up()
    assert collect_sorted_tuples(result, "row_id", "confirmed") == [
        (row_id, row_id > 0) for row_id in range(10)
    ]
    assert len(scratch_file_counts) == 10 and len(set(scratch_file_counts)) == 1
    pending_receipts = spark.read.parquet(f"{feeds.folder}/early_receipts/version=10")
    assert collect_sorted_tuples(pending_receipts, "row_id") == [(10,)]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_streaming_ingestion_matches_batch_ingestion(request, spark, folder):
    folder = str(request.getfixturevalue(folder))
    grouped_products = with_district(ingest_products(spark, folder)).groupBy(
        "workbook_id", "district"
    )
    expected = grouped_products.agg(count("*"), F.min("row_no"), F.max("row_no"))
    assert collect_sorted_tuples(
        stream_product_intake(spark, folder)
    ) == collect_sorted_tuples(expected)
