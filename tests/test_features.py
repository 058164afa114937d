"""Tests for the training datasets, using series small enough to verify by hand."""

import numpy as np
import pytest

from loadline.jobs.history import feature_table, refresh_features
from loadline.operators.features import feature_dataset, build_sequence_dataset
from loadline.operators.patches import build_sequence_patches, with_model_inputs
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    physical_plan,
    records,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def history(spark):
    """Driver 1 has nine rows with date gaps, ingested in reverse order; driver 2 has only seven."""
    driver_1_rows = [
        dict(
            record_id=9 - n,
            driver_id=1,
            work_date=day(n * n),
            deliveries=10 + n,
            steps=5,
        )
        for n in range(9)
    ]
    driver_2_rows = [
        {"record_id": 100 + n, "driver_id": 2, "work_date": day(n)} for n in range(7)
    ]
    return table(spark, "driver_history", driver_1_rows + driver_2_rows)


def test_rolling_statistics_use_seven_preceding_rows(history):
    actual = collect_sorted_tuples(
        feature_dataset(history), "deliveries_mean_7", "deliveries_std_7", "record_id"
    )
    assert actual == [
        (13.0, pytest.approx(2.160247), 2),
        (14.0, pytest.approx(2.160247), 1),
    ]


def test_custom_window_preserves_positions_of_null_readings(history):
    latest = records(build_sequence_dataset(history, window=2).filter("record_id = 1"))
    assert latest[0]["seq"] == [[5.0, None, None, 16.0], [5.0, None, None, 17.0]]


def test_constant_and_unobserved_channels(history):
    patches = build_sequence_patches(build_sequence_dataset(history)).filter(
        "record_id = 1"
    )
    by_channel = {
        row["channel"]: (row["observed"], row["patches"]) for row in records(patches)
    }
    assert by_channel["steps"] == (7, [0.0] * 7)
    assert by_channel["avg_hr"] == (0, [None] * 7)


def test_model_inputs_concatenate_patches_means_and_scales(spark):
    seq = np.random.default_rng(0).normal(100, 20, (7, 4))
    mean = seq.mean(axis=0)
    scale = np.sqrt(seq.var(axis=0) + 1e-5)
    inputs = with_model_inputs(
        make_df(spark, "seq array<array<double>>", [(seq.tolist(),)])
    )
    patches = ((seq - mean) / scale).T.ravel()
    # The work_hours mean (about 100) exceeds the hours in a day, so it is clipped to 24.
    channel_stats = [*mean[:2], 24, mean[3], *scale]
    assert inputs.first().inputs == pytest.approx([*patches, *channel_stats])


def test_features_use_one_shuffle_and_prune_unused_columns(sample):
    plan = physical_plan(feature_dataset(sample.read("driver_history")))
    assert plan.count("Exchange") == 1
    assert "avg_hr" not in plan and "collect_list" not in plan


def test_incremental_refresh_matches_full_rebuild(odd, tmp_path):
    history = odd.read("driver_history")
    stored_features = feature_table(odd.spark, str(tmp_path))
    refresh_features(history.filter("received_at < '2026-04-15'"), str(tmp_path))
    changes = refresh_features(history, str(tmp_path)).rows
    rebuilt = feature_dataset(history).toArrow()
    assert_same_rows(stored_features.read(), rebuilt)

    assert_same_rows(refresh_features(history, str(tmp_path)).rows, changes)
    assert_same_rows(stored_features.read(), rebuilt)
