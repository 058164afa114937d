"""Tests for multi-table commits: read isolation and commit cost."""

import threading
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadline import files
from loadline.session import map_concurrently
from loadline.sinks import manifest, outbox
from loadline.sinks.manifest import ConcurrentCommitError, Snapshot
from tests.support import make_df, settings, collect_sorted_tuples

KEY = ["run_id"]


def commit(base: Snapshot, letters_by_run: dict[int, str]) -> Snapshot:
    """Commit one row per letter of each run to both the left and right tables."""
    rows = [
        (run_id, letter) for run_id, text in letters_by_run.items() for letter in text
    ]
    letters_df = make_df(base.spark, "run_id long, letter string", rows).coalesce(1)
    runs_df = make_df(
        base.spark, "run_id long, note string", letters_by_run.items()
    ).coalesce(1)
    return base.commit(
        runs_df, KEY, {"left": letters_df, "right": letters_df}, folder_per_key=True
    )


def test_commits_replace_or_clear_keys_and_all_snapshots_stay_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "MANIFEST_PARTS", 3)
    changes = [{1: "ab", 2: "c"}, {}, {2: "", 3: "d"}, {1: "e"}, {1: "", 3: ""}]
    for change in changes:
        latest = commit(Snapshot.open(spark, str(tmp_path)), change)
    assert (latest.number, len(latest.parts), latest.written) == (
        5,
        2,
        {"left": 0, "right": 0},
    )
    assert collect_sorted_tuples(latest.manifest(), "run_id", "commit") == [
        (1, 5),
        (2, 3),
        (3, 5),
    ]
    state = {}
    for version, change in enumerate(changes, 1):
        state |= change
        expected = sorted(
            (run_id, letter) for run_id, text in state.items() for letter in text
        )
        assert (
            collect_sorted_tuples(
                Snapshot.open(spark, str(tmp_path), version).read("left")
            )
            == expected
        )


def test_changes_returns_diff_from_any_commit_to_latest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "MANIFEST_PARTS", 2)
    latest, states = Snapshot.open(spark, str(tmp_path)), [{}]
    for change in [{9: "z"}, {1: "aab", 2: "c"}, {1: "abbb", 2: "", 3: "d"}, {3: ""}]:
        latest = commit(latest, change)
        states.append(states[-1] | change)
    counts = [
        Counter((run, letter) for run in state for letter in state[run])
        for state in states
    ]
    for since, base_counts in enumerate(counts):
        expected = [(*row, "added") for row in (counts[-1] - base_counts).elements()]
        expected += [
            (*row, "withdrawn") for row in (base_counts - counts[-1]).elements()
        ]
        assert collect_sorted_tuples(latest.changes("left", since)) == sorted(expected)
    assert not any(
        "version=1-" in path for path in latest.changes("left", 2).inputFiles()
    )
    with pytest.raises(ValueError, match="between 0 and 4"):
        latest.changes("left", 5)


def test_conflicting_commit_raises_and_publishes_nothing(spark, tmp_path):
    base = Snapshot.open(spark, str(tmp_path))
    commit(base, {1: "a"})
    with pytest.raises(ConcurrentCommitError):
        commit(base, {1: "b", 2: "b"})
    assert collect_sorted_tuples(Snapshot.open(spark, str(tmp_path)).read("right")) == [
        (1, "a")
    ]


def test_concurrent_commits_on_disjoint_keys_succeed_without_rewriting_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "MANIFEST_PARTS", 2)
    base = commit(Snapshot.open(spark, str(tmp_path)), {1: "a", 9: "z"})
    changes = [{1: "b"}, {2: "c"}, {3: "d"}]
    snapshots = map_concurrently(spark, lambda change: commit(base, change), changes)
    assert sorted(snapshot.number for snapshot in snapshots) == [2, 3, 4]
    latest = Snapshot.open(spark, str(tmp_path))
    assert collect_sorted_tuples(latest.read("left")) == [
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (9, "z"),
    ]
    assert len(list(tmp_path.glob("versions/left/version=*"))) == 4
    for snapshot, change in zip(snapshots, changes):
        added_df = snapshot.changes("right", snapshot.number - 1).filter(
            "change = 'added'"
        )
        assert collect_sorted_tuples(added_df, "run_id", "letter") == list(
            change.items()
        )
    with pytest.raises(ConcurrentCommitError):
        commit(base, {3: "", 4: "e"})


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    barrier = threading.Barrier(8)

    def publish(path: str, writer: int) -> bool:
        barrier.wait()
        return files.publish_json(spark, path, {"writer": writer})

    for trial in range(20):
        path = f"{tmp_path}/100% 새것/{trial}.json"
        published = map_concurrently(
            spark, lambda writer: publish(path, writer), range(barrier.parties)
        )
        assert sum(published) == 1 and files.read_json(spark, path) == {
            "writer": published.index(True)
        }


def test_commit_rejected_by_storage_is_not_retried_indefinitely(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "publish_json", lambda *args: False)
    with pytest.raises(OSError, match="could not be stored"):
        commit(Snapshot.open(spark, str(tmp_path)), {1: "a"})


def test_outbox_raises_for_missing_table_or_folder_owned_by_another_job(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No table requests"):
        outbox.read_requests(spark, str(tmp_path))
    commit(Snapshot.open(spark, str(tmp_path)), {1: "a"})
    with pytest.raises(FileExistsError, match="another job"):
        outbox.enqueue_new_requests(spark.range(1), str(tmp_path), ["id"])


def test_spark_job_count_is_independent_of_number_of_runs_cleared(spark, tmp_path):
    def count_jobs_to_clear(num_runs: int) -> int:
        folder = f"{tmp_path}/{num_runs}"
        job_group = uuid.uuid4().hex
        runs_df = spark.range(num_runs).select(col("id").alias("run_id"))
        requests_df = runs_df.withColumn("payload", lit("{}"))
        Snapshot.open(spark, folder).commit(
            runs_df, KEY, {outbox.REQUESTS: requests_df}
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        outbox.replace_runs(
            {outbox.REQUESTS: requests_df.filter("run_id < 0")}, folder, runs_df
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert outbox.read_requests(spark, folder).isEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs_to_clear(1000) == count_jobs_to_clear(1) > 0


def test_rows_scanned_by_key_lookup_do_not_grow_with_outbox_size(spark, tmp_path):
    def count_scanned_rows(snapshot: Snapshot) -> int:
        with settings(spark, {"spark.sql.adaptive.enabled": False}):
            matched_df = snapshot.manifest(among=make_df(spark, "run_id long", [(5,)]))
            assert len(matched_df.collect()) == 1
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    snapshot = commit(Snapshot.open(spark, str(tmp_path)), dict.fromkeys(range(10), ""))
    assert count_scanned_rows(snapshot) == 10
    for first_id in (1000, 2000, 3000):
        snapshot = commit(snapshot, dict.fromkeys(range(first_id, first_id + 1000), ""))
    assert count_scanned_rows(snapshot) == 10
