"""History queries checked against hand-computed results.

The data is nine synthetic days for one beginner driver, plus a few edge-case rows. The driver
delivers 10 parcels a day from Monday to Sunday, then 17, then 4. This yields two samples: one with
a trailing window of seven 10s, and one with six 10s and a 17 (mean 11, variance 7).
"""

import math

import pytest

from tests.by_hand import assert_rows, rows, run_cases
from tests.support import day, minutes_after_noon

NONE = "전혀 아니다"
SOME = "약간 그렇다"
SEVERE = "매우 그렇다"
DEFAULT_RECORD = dict(
    driver_id=1, career="beginner", height=200.0, weight=80.0, steps=10_000, avg_hr=85
)
TABLES = {
    "driver_history": [
        *rows(
            "record_id work_date deliveries capacity_label finish2 finish3 condition_status",
            *(
                (n, day(n), 10, 10, SEVERE if n in (1, 2, 4, 6) else NONE)
                for n in range(7)
            ),
            (7, day(7), 17, 12, SEVERE, "더 많이", "위험"),
            (8, day(8), 4, 5, "tired", "less"),
            **DEFAULT_RECORD,
            work_hours=5.0,
            received_at=minutes_after_noon(0),
        ),
        # Driver 2 corrects a severe-fatigue record a day late; one row has a null driver and date.
        *rows(
            "record_id driver_id work_date received_at finish2 deliveries",
            (20, 2, day(-2), minutes_after_noon(0), SEVERE, 3),
            (21, 2, day(-1), minutes_after_noon(0), SEVERE, 60),
            (22, 2, day(-1), minutes_after_noon(0), SOME, 50),
            (23, None, None, minutes_after_noon(0)),
        ),
    ],
    "roster": rows("roster_seq driver_id", (1, 1), (2, 2), (3, 2), (4, 0)),
    "driver_health": rows("driver_id step", (2, 500.0)),
}

CASES = {
    "dataset_shape": [(13, 2, 1, 2, 2, 2, 1, 0)],
    # The targets are 12 and 5.
    "baseline_errors": [
        ("base", 10, 2, (2 + 5) / 2, (4 + 25) / 2, 1),
        ("trailing_mean", 10, 2, (2 + 6) / 2, (4 + 36) / 2, 1),
        ("previous_label", 10, 2, (2 + 7) / 2, (4 + 49) / 2, 1),
    ],
    # A "less" answer gives 10 - 3 with the placeholder and 4 - 3 (clamped to 4) with the actual count.
    "capacity_rule_backtest": [
        ("placeholder", 10, "more", 1, 12, 0.0, 0),
        ("actual", 10, "more", 1, 12, 0.0, 0),
        ("placeholder", 10, "less", 1, 7, 2.0, 1),
        ("actual", 10, "less", 1, 4, 1.0, 0),
    ],
    "serving_skew_report where feature in ('bmi', 'steps_mean_7', 'deliveries_mean_7')": [
        ("bmi", 2, 20.0, 0.0, 2, 23.0, 0.0),
        ("steps_mean_7", 2, 10_000.0, 0.0, 2, 500.0, 0.0),
        ("deliveries_mean_7", 2, 10.5, math.sqrt(0.5), 2, 15.0, 0.0),
    ],
    "serving_features_from_history where roster_seq < 3": [
        (
            *(1, 1, True, 10_000.0, 5.0, 71 / 7, math.sqrt((805 - 71**2 / 7) / 6)),
            [[10_000, 85, 5, load] for load in (10, 10, 10, 10, 10, 17, 4)],
            4,
        ),
        (2, 2, False, 500.0, 4.0, 15.0, 2.0, [[500, 80, 4, 15]] * 7, 10),
    ],
    "stream_trailing_features": [
        (1, 9, day(2), day(8), 10_000.0, 5.0, 71 / 7, math.sqrt((805 - 71**2 / 7) / 6)),
        (
            2,
            3,
            day(-2),
            day(-1),
            None,
            None,
            113 / 3,
            math.sqrt((6109 - 113**2 / 3) / 2),
        ),
    ],
    "history_quality_report": [
        ("no_driver", 1, 0),
        ("no_date", 1, 0),
        ("repeated_day", 1, 1),
        ("late", 1, 1),
        ("out_of_range", 1, 1),
        ("unknown_answer", 1, 1),
        *(
            (name, 4, 1)
            for name in ("no_bmi", "missing_reading", "uncoded_career", "no_label")
        ),
    ],
    # The rule classifies only the 17-parcel day as severe.
    "rule_agreement where question = 'finish2'": [
        ("finish2", NONE, NONE, 3, 3 / 8),
        ("finish2", NONE, SEVERE, 4, 4 / 8),
        ("finish2", NONE, "other", 1, 1 / 8),
        ("finish2", SEVERE, SEVERE, 1, 1.0),
    ],
    "driver_calendar where driver_id = 2 and calendar_date between '2026-05-29' and '2026-06-02'": [
        (2, day(-3), False, 0, None, None),
        (2, day(-2), True, 1, 3, 0),
        (2, day(-1), True, 2, 50, 0),
        (2, day(0), False, 0, None, 1),
        (2, day(1), False, 0, None, 2),
    ],
    "expected_workload where record_id in (5, 23)": [
        (5, 1, day(5), 10, 8.0, 5.0, 10_000.0, 85.0, 1.25, 1.0, 1.0, 1.0),
        (23, None, None, 20, None, 6.0, *[None] * 6),
    ],
    "weekly_workload": [
        (1, day(0), 7, 70, 35.0, 85.0, 4, None),
        (1, day(7), 2, 21, 10.0, 85.0, 1, -49),
        (2, day(-7), 2, 53, None, None, 1, None),
    ],
    "fatigue_streaks": [(1, day(1), day(2), 2, 20), (1, day(6), day(7), 2, 27)],
    "fatigue_by_load": [
        (10, 100, 7, 0, 7, 4 / 7, 7, 5 / 7),
        (10, 170, 1, 1, 1, 1.0, 0, None),
        (10, 40, 1, 0, 0, None, 0, None),
        (20, 10, 1, 0, 1, 1.0, 1, 0.0),
        (20, 200, 1, 0, 1, 0.0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_cases(spark, tmp_path_factory.mktemp("history"), TABLES, CASES)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.split()[0])
def test_query_matches_hand_computed_rows(results, case):
    assert_rows(results[case], CASES[case])
