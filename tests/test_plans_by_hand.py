"""Check planning queries against hand-computed results for a small synthetic fleet.

Parcels 1 to 25 are in 가구, 26 to 30 in 나구 and 31 to 105 in 다구; no driver covers 106 and 107.
Driver 7 has two roster entries. Each entry has a capacity of 10 parcels, except entry 6 (30)
and entry 7 (20).
"""

import pytest

from tests.by_hand import assert_rows, rows, run_cases
from tests.support import day, minutes_after_noon

A, B, C = "가구", "나구", "다구"
DISTRICTS = [A] * 25 + [B] * 5 + [C] * 75 + ["새구", "기타"]
COURIERS = {1: 7, 2: 8, 3: 7, 4: 9}


def make_parcel(seq: int) -> tuple:
    return seq, 1000 + seq, DISTRICTS[seq - 1]


def expected_assignments(entry: int, first_seq: int, last_seq: int) -> list[tuple]:
    return [
        (*make_parcel(seq), entry, COURIERS[entry])
        for seq in range(first_seq, last_seq + 1)
    ]


def assign(first_id: int, plan_day: int, *requests: tuple) -> list[dict]:
    """Build assignment receipts from (product_id, driver_id, http_status), one minute apart."""
    return [
        dict(
            request,
            receipt_id=receipt_id,
            sent_at=minutes_after_noon(receipt_id),
            plan_date=day(plan_day),
        )
        for receipt_id, request in enumerate(
            rows("product_id driver_id http_status", *requests, endpoint="assign"),
            first_id,
        )
    ]


ADDRESSES = [f"시 {name} 1" for name in DISTRICTS[:105]] + ["새구광역시 별구", None]
TABLES = {
    "roster": rows(
        "roster_seq driver_id career regions residence",
        (1, 7, "beginner", [A]),
        (2, 8, "expert", [B, None, B], "시 다구"),
        (3, 7, "초보", [A]),
        (4, 9, "beginner", None, "시 다구"),
        (5, 0, "expert", [C]),
        (6, 10, "expert", ["라구"]),
        (7, 11, "Expert", [], "nowhere"),
    ),
    "driver_profiles": rows(
        "driver_id career residence", (7,), (8, "beginner", "시 가구"), (9,), (10,)
    ),
    "driver_health": rows(
        "driver_id condition_status", (7, "좋음"), (8, "위험"), (9, "불안"), (10,)
    ),
    "unassigned_products": [
        dict(
            product_seq=seq,
            product_id=1000 + seq,
            address=address,
            created_at=minutes_after_noon(28 - seq),
        )
        for seq, address in enumerate(ADDRESSES, 1)
    ],
    "api_receipts": [
        # Previous plan: parcel 1 was assigned to two drivers, and parcel 3 was never confirmed.
        *assign(
            0, 0, (1, 8, 200), (1, 7, 201), (2, 7, 200), (3, 7, None), (1001, 9, 500)
        ),
        *assign(5, 0, (4, 10, 200), (5, 11, 200)),
        # Interrupted plan: driver 7 was assigned twelve parcels, each with a duplicate receipt.
        *assign(10, 1, *((1000 + seq, 7, 200) for seq in range(1, 13))) * 2,
        *assign(30, 1, (1031, 8, 200), (5000, 9, 200), (1032, 9, 503), (1032, 9, None)),
    ],
    "driver_history": rows(
        "record_id driver_id deliveries",
        *[(1, 7, 9), (2, 7, 2), (3, 8, 0), (4, 9, 5), (5, 10, 3)],
        work_date=day(0),
    ),
}

# In 가구, entries 1 and 3 alternate for five rounds; entry 2 joins once 나구 is exhausted.
TURNS_IN_A = [(e, n) for n in range(1, 11) for e in ((1, 3) if n <= 5 else (1, 2, 3))]

CASES = {
    "driver_districts": [
        (1, 7, 1, A, 25),
        (2, 8, 1, B, 5),
        (2, 8, 2, A, 25),
        (3, 7, 1, A, 25),
        (4, 9, 1, C, 75),
        (6, 10, 1, "라구", 0),
    ],
    "roster_audit": [
        (2, 8, "career_conflict"),
        (3, 7, "repeated_driver"),
        (5, 0, "invalid_id"),
        (6, 10, "no_health"),
        *(
            (7, 11, name)
            for name in ("no_profile", "no_health", "no_district", "unknown_career")
        ),
    ],
    "coverage_zones": [
        (A, A, 2, 3, 30, 30),
        (B, A, 2, 3, 30, 30),
        (C, C, 1, 1, 75, 10),
        ("라구", "라구", 1, 1, 0, 30),
        ("새구", "새구", 1, 0, 1, 0),
        ("기타", "기타", 1, 0, 1, 0),
    ],
    "district_pools": [
        (A, 25, 1, minutes_after_noon(3)),
        (B, 5, 26, minutes_after_noon(-2)),
        (C, 75, 31, minutes_after_noon(-77)),
        ("새구", 1, 106, minutes_after_noon(-78)),
        ("기타", 1, 107, minutes_after_noon(-79)),
    ],
    "pool_slots where product_seq in (25, 26, 105, 107)": [
        (*make_parcel(seq), slot)
        for seq, slot in [(25, 25), (26, 1), (105, 75), (107, 1)]
    ],
    "district_parse_audit where parcels < 10": [
        (B, B, 5, 26, False),
        ("새구", "별구", 1, 106, True),
        ("기타", "기타", 1, 107, False),
    ],
    f"stream_district_arrivals where district = '{B}'": [
        (B, minutes_after_noon(0), 3, 26),
        (B, minutes_after_noon(-60), 2, 29),
    ],
    "first_district_allocation": [
        (*row, pick)
        for load in [(1, 1, 10), (2, 26, 30), (3, 11, 20), (4, 31, 40)]
        for pick, row in enumerate(expected_assignments(*load), 1)
    ],
    "driver_loads": [
        (1, 7, 10, 10, 1, 1.0, [*range(1001, 1011)]),
        (2, 8, 10, 10, 2, 1.0, [*range(1026, 1031), *range(1011, 1016)]),
        (3, 7, 10, 10, 1, 1.0, [*range(1016, 1026)]),
        (4, 9, 10, 10, 1, 1.0, [*range(1031, 1041)]),
    ],
    "assign_product_lists where request_no in (11, 16)": [
        (11, 2, 1, 8, 1026, '{"productId":1026,"driverId":8}'),
        (16, 2, 6, 8, 1011, '{"productId":1011,"driverId":8}'),
    ],
    "idle_drivers": [
        (6, 10, 30, ["라구"], "no_product"),
        (7, 11, 20, [], "no_district"),
    ],
    "leftover_products": [
        *((*make_parcel(seq), "no_capacity", seq - 40) for seq in range(41, 106)),
        *((*make_parcel(seq), "no_driver", 1) for seq in (106, 107)),
    ],
    "district_supply_demand where district <> '새구'": [
        (A, 25, 3, 30, 20, 25, 0, 1.0),
        (B, 5, 1, 10, 10, 5, 0, 1.0),
        (C, 75, 1, 10, 10, 10, 65, 10 / 75),
        ("라구", 0, 1, 30, 30, 0, 0, None),
        ("기타", 1, 0, 0, 0, 0, 1, 0.0),
    ],
    "round_robin_allocation": [
        *(
            (*make_parcel(seq), e, COURIERS[e], n)
            for seq, (e, n) in enumerate(TURNS_IN_A, 1)
        ),
        *((*row, n) for n, row in enumerate(expected_assignments(2, 26, 30), 1)),
        *((*row, n) for n, row in enumerate(expected_assignments(4, 31, 40), 1)),
    ],
    "multi_day_allocation where product_seq > 20": [
        *((*make_parcel(seq), 1, 3, 7) for seq in range(21, 26)),
        *((*make_parcel(seq), 1, 2, 8) for seq in range(26, 31)),
        *((*make_parcel(seq), (seq - 21) // 10, 4, 9) for seq in range(31, 101)),
        *((*make_parcel(seq), None, None, None) for seq in range(101, 108)),
    ],
    # Without driver 8, entry 3 is assigned parcels 11 to 20; it already had 16 to 20.
    "replan_after_withdrawals": [
        *((*row, 3, 7, "moved") for row in expected_assignments(2, 11, 15)),
        *(
            (*row, None, None, "dropped")
            for row in expected_assignments(3, 21, 25) + expected_assignments(2, 26, 30)
        ),
    ],
    # Twelve parcels fill driver 7's first entry and leave capacity for 8 in the second. Drivers 8 and 9 can each take 9 more.
    "resume_assignment": expected_assignments(2, 26, 30)
    + expected_assignments(2, 13, 16)
    + expected_assignments(3, 17, 24)
    + expected_assignments(4, 32, 40),
    "plan_compliance": [
        (7, 12, 0, 0, 40, True),
        (8, 1, 0, 1, 20, False),
        (9, 1, 1, 0, 20, False),
    ],
    "double_assignments": [(day(0), 1, [7, 8], 8, minutes_after_noon(0))],
    "assigned_vs_delivered": [
        (day(0), 7, 2, 2, "match"),
        (day(0), 8, 1, 0, "short"),
        (day(0), 9, 0, 5, "unplanned"),
        (day(0), 10, 1, 3, "over"),
        (day(0), 11, 1, None, "unreported"),
    ],
    "unconfirmed_assignments": [
        (day(0), 3, 7, 1, 1, None, minutes_after_noon(3), "untraced"),
        (day(0), 1001, 9, 1, 0, 500, minutes_after_noon(4), "reassigned"),
        (day(1), 1032, 9, 2, 1, None, minutes_after_noon(33), "waiting"),
    ],
    "stream_receipt_failures where window_start < '2026-06-01 12:10'": [
        ("assign", minutes_after_noon(-5), 5, 2, 1, 2 / 5),
        ("assign", minutes_after_noon(0), 7, 2, 1, 2 / 7),
        ("assign", minutes_after_noon(5), 7, 0, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_cases(spark, tmp_path_factory.mktemp("fleet"), TABLES, CASES)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.split()[0])
def test_query_returns_expected_rows(results, case):
    assert_rows(results[case], CASES[case])
