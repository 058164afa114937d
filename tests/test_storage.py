"""Test scratch storage and versioned tables."""

from types import SimpleNamespace

import pytest

from loadline import files, workspace
from loadline.sinks.tables import VersionedTable, write_table
from loadline.sources.tables import Tables
from tests.support import append_file, make_df, collect_sorted_tuples

SCHEMA = "value string, key int"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_write_table_only_overwrites_loadline_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "ours")
    assert collect_sorted_tuples(
        write_table(spark.range(1), str(tmp_path), "ours")
    ) == [(0,)]

    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError, match="not written by Loadline"):
        write_table(spark.range(1), str(tmp_path), "theirs")
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 3


def test_versioned_table_handles_upserts_replays_snapshots_and_incomplete_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    assert collect_sorted_tuples(table.read()) == []
    writes = [
        (1, [("a", 1), ("a", 2)]),
        (2, [("lost", 9)]),
        (2, [(None, 2)]),
        (3, [("c", 3)]),
    ]
    for version, rows in [*writes, (4, [("d", 1)]), (5, [("unfinished", 1)])]:
        table.write(make_df(spark, SCHEMA, rows), version)
    (tmp_path / "version=5/_COMPLETE").unlink()

    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "d"),
        (2, None),
        (3, "c"),
    ]
    assert collect_sorted_tuples(table.read(before=3), "key", "value") == [
        (1, "a"),
        (2, None),
    ]
    folders_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders_read == {"version=3", "version=4"}


def test_versions_before_recent_snapshots_are_unlisted_but_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    for version in range(1, 9):
        table.write(make_df(spark, SCHEMA, [(str(version), version % 2)]), version)
    assert table.versions() == [6, 7, 8]
    assert collect_sorted_tuples(
        table.read(among=make_df(spark, "key int", [(1,)]))
    ) == [("7", 1)]
    assert collect_sorted_tuples(table.read(before=6)) == [("4", 0), ("5", 1)]


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            workspace.materialize_all(spark.range(2), spark.range(3))
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    result = workspace.materialize_with_cleanup(spark, compute)
    assert result.count() == 5
    assert not any(
        files.exists(spark, path) for df in intermediate_dfs for path in df.inputFiles()
    )


def test_table_version_changes_when_files_change(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    append_file(tmp_path, "roster", [{"roster_seq": 1}])
    initial_version = tables.version("roster")
    assert tables.version("roster") == initial_version
    append_file(tmp_path, "roster", [{"roster_seq": 2}])
    assert tables.version("roster") != initial_version
