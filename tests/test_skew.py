"""Test that skew handling splits hot keys across tasks without changing results."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, count

from loadline.operators import skew
from loadline.operators.ordered import (
    get_last_n_per_key,
    with_lookback_columns,
    with_exclusive_prefix_sum,
)
from loadline.session import SLICE_ROWS
from tests.support import make_df, physical_plan, settings, collect_sorted_tuples

SCHEMA = "key int, period int, position bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate rows with hot keys 0 (single period) and 1, and widely spaced position clusters."""
    rng = random.Random(1)
    positions = [
        start + 4096 * step for start in (-(2**62), 0, 10**15) for step in range(400)
    ]
    keys = rng.choices([0, 1, *range(2, 42)], [40, 30, *[1] * 40], k=len(positions))
    return [
        (key, key and rng.randrange(60), position)
        for key, position in zip(keys, positions)
    ]


@pytest.fixture(params=[50, 100_000], ids=["divided", "whole"])
def slice_rows(request, spark):
    with settings(spark, {SLICE_ROWS: request.param}):
        yield request.param


def test_exclusive_prefix_sum_matches_python_reference(spark, rows, slice_rows):
    totals, expected = Counter(), []
    for key, weight, position in sorted(rows, key=lambda row: row[2]):
        expected.append((position, totals[key]))
        totals[key] += weight
    actual_df = with_exclusive_prefix_sum(
        make_df(spark, SCHEMA, rows), ["key"], ["position"], "period", "total"
    )
    assert collect_sorted_tuples(actual_df, "position", "total") == expected


@pytest.mark.parametrize("length", [1, 7])
def test_lookback_matches_python_reference_with_bounded_partitions(
    spark, rows, slice_rows, length
):
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        series = [position for _, _, position in group]
        expected += [
            (series[i], series[i - length : i]) for i in range(length, len(series))
        ]

    def build_columns(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous = collect_list("position").over(window.rowsBetween(-length, -1))
        return {
            "previous": previous,
            "partition_rows": count("*").over(unbounded_window),
        }

    df = make_df(spark, SCHEMA, rows)
    actual = collect_sorted_tuples(
        with_lookback_columns(df, "key", "period", "position", length, build_columns)
    )
    assert sorted((row[2], row[3]) for row in actual) == sorted(expected)
    assert max(row[4] for row in actual) <= 1.5 * slice_rows + length


def test_slices_are_balanced_for_clustered_positions(spark, rows):
    sliced = skew.with_slice(make_df(spark, SCHEMA, rows), "position", 12)
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_tuples(sliced, "position", skew.SLICE_COLUMN)
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 1.5 * len(rows) / 12


def test_hot_key_limit_keeps_most_frequent_keys(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert list(skew.find_hot_keys(make_df(spark, SCHEMA, rows), "key", 50)) == [0]


def test_salted_join_matches_left_join(spark, rows, slice_rows):
    fact_df = make_df(spark, SCHEMA, [*rows, (None, 0, 1)])
    lookup_df = make_df(
        spark, "key int, name string", [(0, "hot"), (5, "cold"), (99, "unused")]
    )
    actual_df = skew.salted_join(fact_df, lookup_df, "key", spread_by="position")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        fact_df.join(lookup_df, "key", "left")
    )
    assert ("_salt" in physical_plan(actual_df)) == (slice_rows == 50)


def test_last_n_per_key_applies_limit_before_shuffle(spark, rows):
    plan = physical_plan(
        get_last_n_per_key(
            make_df(spark, SCHEMA, rows), ["key"], ["period", "position"], 7
        )
    )
    assert "7, Partial" in plan
