"""Tests for planning job outputs and rerun idempotency."""

import dataclasses
import itertools
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadline.frames import union_by_name
from loadline.jobs import depot_plan, fleet_plan
from loadline.jobs.orders import queue_orders
from loadline.sinks import manifest
from loadline.sinks.manifest import Snapshot
from loadline.sinks.outbox import read_requests
from tests.support import make_df, collect_sorted_tuples


def test_replanning_run_replaces_only_its_requests_even_with_empty_plan(odd, tmp_path):
    responses_df = odd.read("api_responses")
    output_dir = str(tmp_path)
    depot_plan.plan_depots(responses_df, None, output_dir)
    initial_requests = collect_sorted_tuples(read_requests(odd.spark, output_dir))
    other_requests = [request for request in initial_requests if request[0] != -1]
    assert 0 < len(other_requests) < len(initial_requests)

    single_run_df = responses_df.filter("run_id = -1")
    depot_plan.plan_depots(
        single_run_df.withColumn("http_status", lit(500)), None, output_dir
    )
    assert (
        collect_sorted_tuples(read_requests(odd.spark, output_dir)) == initial_requests
    )
    depot_plan.plan_depots(
        single_run_df.filter("endpoint <> 'products'"), None, output_dir
    )
    assert collect_sorted_tuples(read_requests(odd.spark, output_dir)) == other_requests
    snapshot = Snapshot.open(odd.spark, output_dir)
    assert collect_sorted_tuples(
        snapshot.read(depot_plan.ENTRIES).agg(F.sum("parcels"))
    ) == [(len(other_requests),)]
    assert collect_sorted_tuples(
        snapshot.manifest().filter("run_id = -1"), "requests", "commit"
    ) == [(0, 3)]


def test_crash_between_writes_keeps_requests_and_report_consistent(
    sample, tmp_path, monkeypatch
):
    responses_df = sample.read("api_responses")
    output_dir = str(tmp_path)
    original_write = manifest.write_counted
    request_count = depot_plan.plan_depots(responses_df, None, output_dir).summary[
        "requests"
    ]

    def fail_on_report_write(df, path, *args):
        if f"/{depot_plan.ENTRIES}/" in path:
            raise OSError("made-up crash")
        return original_write(df, path, *args)

    monkeypatch.setattr(manifest, "write_counted", fail_on_report_write)
    with pytest.raises(OSError, match="made-up crash"):
        depot_plan.plan_depots(
            responses_df.filter("endpoint <> 'products'"), None, output_dir
        )
    assert len(list(tmp_path.glob("versions/requests/*"))) == 2
    snapshot = Snapshot.open(sample.spark, output_dir)
    assert snapshot.read("requests").count() == request_count > 0
    assert collect_sorted_tuples(
        snapshot.read(depot_plan.ENTRIES).agg(F.sum("parcels"))
    ) == [(request_count,)]


def test_resume_plan_is_idempotent(sample, tmp_path):
    first_run_rows = collect_sorted_tuples(
        fleet_plan.resume_plan(sample, str(tmp_path)).rows
    )
    fleet_plan.resume_plan(sample, str(tmp_path))
    queued_df = sample.spark.read.parquet(f"{tmp_path}/{fleet_plan.RESUMED}")
    assert collect_sorted_tuples(queued_df.drop("payload")) == first_run_rows != []


def test_orders_with_scalar_or_array_product_ids_are_queued_once(spark, tmp_path):
    schema = "roster_seq long, driver_id long, product_ids array<long>"
    array_df = make_df(
        spark, schema, [(5, 1, [8, 8]), (2, 3, [9]), (3, 4, []), (4, 4, None)]
    )
    assert collect_sorted_tuples(queue_orders(array_df, str(tmp_path)).rows) == [
        (1, 2, 1, 3, 9, '{"productId":9,"driverId":3}'),
        (2, 5, 1, 1, 8, '{"productId":8,"driverId":1}'),
        (3, 5, 2, 1, 8, '{"productId":8,"driverId":1}'),
    ]
    scalar_df = make_df(
        spark, "roster_seq long, driver_id int, product_id int", [(2, 3, 9), (6, 3, 7)]
    )
    assert queue_orders(scalar_df, str(tmp_path)).summary == {
        "requests": 2,
        "new_requests": 1,
    }
    assert read_requests(spark, str(tmp_path)).count() == 4
