"""Tests that outbox compaction rewrites files without affecting readers, senders or loads."""

import json

import pytest

from loadline import files
from loadline.cli import main
from loadline.plans.parcels.queries import incremental_product_load
from loadline.sinks import outbox
from loadline.sinks.manifest import Snapshot
from loadline.sources import workbooks
from loadline.sources.tables import Tables
from tests.support import MONDAY, make_df, read_stored_rows, collect_sorted_tuples
from tests.workbook_files import make_parcel_workbook


def commit(base: Snapshot, letters_by_id: dict[int, str]) -> Snapshot:
    """Commit a version that replaces each given id's rows with one row per letter."""
    rows = [
        (key, letter) for key, letters in letters_by_id.items() for letter in letters
    ]
    letters_df = make_df(base.spark, "id long, letter string", rows).coalesce(1)
    return base.commit(
        make_df(base.spark, "id long", zip(letters_by_id)),
        ["id"],
        {"letters": letters_df},
    )


def count_versions_read(snapshot: Snapshot) -> int:
    folders = {path.split("/")[-2] for path in snapshot.read("letters").inputFiles()}
    return sum(name.startswith("version=") for name in folders)


@pytest.fixture
def third(spark, tmp_path) -> Snapshot:
    snapshot = Snapshot.open(spark, str(tmp_path))
    for change in {1: "aa", 2: "b", 3: "c"}, {2: "", 4: "d"}, {3: "ef"}:
        snapshot = commit(snapshot, change)
    return snapshot


@pytest.mark.parametrize(
    ("since", "rewritten", "versions"), [(0, 5, 1), (1, 3, 2), (3, 0, 3)]
)
def test_compaction_merges_versions_and_preserves_rows_and_history(
    third, since, rewritten, versions
):
    compacted = third.compact(since)
    assert (compacted.written, count_versions_read(compacted)) == (
        {"letters": rewritten},
        versions,
    )
    assert collect_sorted_tuples(compacted.read("letters")) == [
        (1, "a"),
        (1, "a"),
        (3, "e"),
        (3, "f"),
        (4, "d"),
    ]
    assert collect_sorted_tuples(
        compacted.changes("letters", 1)
    ) == collect_sorted_tuples(third.changes("letters", 1))
    assert compacted.changes("letters", 3).inputFiles() == []


@pytest.mark.parametrize("compaction_first", [True, False])
def test_concurrent_write_and_compaction_succeed_in_either_order(
    third, compaction_first
):
    steps = [third.compact, lambda: commit(third, {1: "z", 4: ""})]
    _, snapshot = (step() for step in (steps if compaction_first else reversed(steps)))
    assert (snapshot.number, count_versions_read(snapshot)) == (5, 2)
    assert collect_sorted_tuples(snapshot.read("letters")) == [
        (1, "z"),
        (3, "e"),
        (3, "f"),
    ]


def test_uncommitted_compaction_leaves_snapshot_unchanged(third, monkeypatch):
    monkeypatch.setattr(files, "publish_json", lambda *args: False)
    with pytest.raises(OSError, match="could not be stored"):
        third.compact()
    assert Snapshot.open(third.spark, third.folder) == third


def test_compaction_rejects_partitioned_plans_and_folders_without_commits(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path)).compact()
    with pytest.raises(ValueError, match="folder per key"):
        outbox.replace_date(
            {outbox.REQUESTS: spark.range(1)}, str(tmp_path), MONDAY
        ).compact()


def test_load_after_compaction_queues_no_duplicates(spark, tmp_path, capsys):
    (uploads := tmp_path / "uploads").mkdir()
    for name in "ab":
        (uploads / f"{name}.xlsx").write_bytes(make_parcel_workbook("별구"))
        main(f"load-products --uploads {uploads} --out {tmp_path}/out".split())
        main(f"compact-outbox --outbox {tmp_path}/out".split())
    *_, load_report, compaction_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (load_report["requests"], load_report["new_requests"]) == (2, 1)
    assert compaction_report == {"ok": True, "commit": 4, "requests": 2}


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_incremental_load_queues_each_row_once_in_first_commit_after_upload(
    request, spark, tables
):
    folder = str(request.getfixturevalue(tables))
    upload_times = {
        r["workbook_id"]: r["uploaded_at"]
        for r in read_stored_rows(folder, "product_workbooks")
    }
    last_day = max((time.date() for time in upload_times.values()), default=None)
    commits = {
        n: 1 + (time.date() == last_day and time.hour >= 12)
        for n, time in upload_times.items()
    }
    parsed_df = workbooks.parse_workbooks(
        Tables(spark, folder).read("product_workbooks")
    )
    rows = collect_sorted_tuples(
        workbooks.get_parcel_rows(parsed_df),
        "workbook_id",
        "row_no",
        outbox.create_payload(),
    )
    assert collect_sorted_tuples(incremental_product_load(spark, folder)) == [
        (*r, commits[r[0]]) for r in rows
    ]
