"""Tests for precedence among conflicting uploads, API responses and reports, on synthetic data."""

import pytest

from loadline.sources.history_csv import HEADER_LINE
from tests.by_hand import assert_rows, rows, run_cases
from tests.support import day, minutes_after_noon

SEVERE = "매우 그렇다"


def make_history_upload(*driver_careers: tuple[int, str]) -> str:
    """Build a day 0 history CSV from (driver_id, career) pairs, leaving other fields empty."""
    return "\n".join(
        [
            HEADER_LINE,
            *(
                f"{driver_id},{day(0)},{career}{',' * 11}"
                for driver_id, career in driver_careers
            ),
        ]
    )


def merged(
    driver_id: int, career: str | None, outcome: str, height: float | None = None
) -> tuple:
    return driver_id, day(0), career, height, *[None] * 10, outcome


LATE = make_history_upload((1, "later time"))
EARLY = make_history_upload((1, "higher id"), (2, "lower id"))
TIED_UPLOAD = make_history_upload((2, "higher id"), (3, "first line"), (3, ""))
TABLES = {
    "driver_history": rows(
        "record_id driver_id career",
        *[(9, 1, "stored"), (2, 4, "higher id"), (1, 4, "lower id")],
        work_date=day(0),
        height=170.0,
        received_at=minutes_after_noon(99),
    ),
    "history_files": rows(
        "file_id uploaded_at csv_text",
        *[
            (1, minutes_after_noon(5), LATE),
            (2, minutes_after_noon(0), EARLY),
            (3, minutes_after_noon(0), TIED_UPLOAD),
        ],
        file_name="team.csv",
    ),
    "product_workbooks": rows(
        "workbook_id file_name xlsx",
        *[
            (1, "a", b"1"),
            (2, "a", b"22"),
            (3, "a", b"1"),
            (4, "A", b"22"),
            (5, "team.csv", b""),
        ],
        uploaded_at=minutes_after_noon(9),
    ),
    "driver_profiles": rows(
        "driver_id height weight career", (1, 170, 70, "expert"), (2, 160)
    ),
    "api_responses": rows(
        "response_id driver_id http_status body",
        (1, 1, 200, '{"data": {"residence": "outdated"}}'),
        (2, 1, 200, '{"data": {"weight": null, "career": 3, "regions": ["a", 1]}}'),
        (3, 1, 500, '{"data": {"height": 1}}'),
        (4, 1, 200, '{"data": null}'),
        (5, 3, 200, '{"data": {}}'),
        run_id=1,
        endpoint="profile",
    ),
    "driver_health": rows(
        "driver_id step heart_rate reported_at",
        (1, 1.0, 61.0, minutes_after_noon(10)),
        (3, None, None, None),
    ),
    "health_reports": rows(
        "report_id driver_id reported_at step heart_rate finish2 condition_status",
        (1, 1, minutes_after_noon(5), 2.0, 62.0, SEVERE, "위험"),
        (1, 1, minutes_after_noon(5), 2.0, 62.0, SEVERE, "위험"),
        (3, 1, minutes_after_noon(10), 4.0, float("nan")),
        (2, 1, minutes_after_noon(10), 3.0, None, None, "위험"),
        (4, 1, None, 5.0, 65.0, None, "위험"),
        (5, 2, minutes_after_noon(720), None, None, SEVERE),
    ),
    "roster": rows("roster_seq driver_id", (8, 1), (6, 1)),
    "workbook_rows": rows(
        "row_id upload_id address",
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2, ""),
        uploaded_at=minutes_after_noon(0),
    ),
    "api_receipts": rows(
        "receipt_id row_id http_status sent_at",
        *[
            (1, 1, 500, minutes_after_noon(1)),
            (2, 2, 200, minutes_after_noon(15)),
            (3, 3, 200, minutes_after_noon(15.5)),
        ],
        *[
            (4, 4, 200, minutes_after_noon(-1)),
            (5, 4, 200, minutes_after_noon(2)),
            (6, 4, 201, minutes_after_noon(0.5)),
        ],
        endpoint="create",
    ),
}

CASES = {
    "history_upsert": [
        merged(1, "later time", "update"),
        merged(2, "higher id", "insert"),
        merged(3, None, "insert"),
        merged(4, "higher id", "keep", height=170.0),
    ],
    "profile_upsert": [
        (1, 170.0, None, None, None, ["a"], None, "update"),
        (2, 160.0, None, None, None, None, None, "keep"),
        (3, None, None, None, None, None, None, "insert"),
    ],
    "upload_ledger": [
        ("history", 2, "team.csv", len(EARLY), None, None, "new"),
        ("history", 3, "team.csv", len(TIED_UPLOAD), 2, None, "changed"),
        ("history", 1, "team.csv", len(LATE), 3, None, "changed"),
        ("workbook", 1, "a", 1, None, None, "new"),
        ("workbook", 2, "a", 2, 1, None, "changed"),
        ("workbook", 3, "a", 1, 2, 1, "repeat"),
        ("workbook", 4, "A", 2, None, 2, "copy"),
        ("workbook", 5, "team.csv", 0, None, None, "new"),
    ],
    "stream_health_upsert": [
        (1, 4.0, 61.0, None, SEVERE, None, "위험", minutes_after_noon(10), True),
        (2, None, None, None, SEVERE, None, None, minutes_after_noon(720), True),
        (3, *[None] * 7, False),
    ],
    "stream_risk_alerts": [
        (1, day(0), minutes_after_noon(5), 2, 1, 6),
        (2, day(1), minutes_after_noon(720), 0, 1, None),
    ],
    "stream_create_confirmations": [
        (1, 1, False, None, None),
        (2, 1, True, minutes_after_noon(15), 900.0),
        (3, 2, False, None, None),
        (4, 2, True, minutes_after_noon(0.5), 30.0),
    ],
    "repeated_product_rows": [(2, 1, 1, True, False), (3, 2, 1, False, True)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_cases(spark, tmp_path_factory.mktemp("precedence"), TABLES, CASES)


@pytest.mark.parametrize("case", CASES)
def test_query_returns_expected_rows(results, case):
    assert_rows(results[case], CASES[case])
