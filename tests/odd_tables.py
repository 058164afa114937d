"""Copy the sample tables and inject edge cases. All added or corrupted data is synthetic."""

import datetime
import json
import random
from pathlib import Path

from loadline import schemas
from loadline.sources.history_csv import HEADER_LINE
from tests.support import NOON, append_file, read_stored_rows

# Non-nullable columns, in addition to each table's first (ID) column.
NON_NULL_COLUMNS = {
    "driver_history": {"received_at"},
    "history_files": {"file_name", "uploaded_at", "csv_text"},
    "health_reports": {"driver_id", "received_at"},
    "unassigned_products": {"product_id", "created_at"},
    "product_workbooks": {"file_name", "uploaded_at", "xlsx"},
    "workbook_rows": {"upload_id", "uploaded_at"},
    "api_responses": set(schemas.TABLES["api_responses"]),
    "api_receipts": {"endpoint", "sent_at"},
}

# Columns skewed by assigning one hot key to about a third of the rows.
SKEWED_COLUMNS = {
    "driver_history": ["driver_id"],
    "roster": ["driver_id"],
    "health_reports": ["driver_id"],
    "unassigned_products": ["address"],
    "workbook_rows": list(schemas.PARCEL),
    "api_receipts": ["row_id", "product_id"],
}
TABLES_WITH_DUPLICATES = ("health_reports", "api_receipts")

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EDGE_CASE_VALUES = {
    "double": [None, 0.0, -1.0, float("nan"), float("inf"), float("-inf")],
    "int": [None, 0, -40, -160],
    "bigint": [None, 0, -7],
    "date": [None, datetime.date(2025, 1, 1)],
    "string": [
        None,
        "",
        "구",
        "more",
        "less",
        "위험",
        "Expert",
        'a "b",\nc',
        f" {WIDE_SPACE}별구",
    ],
    "array<string>": [
        None,
        [],
        [None],
        ["기타", None, "기타"],
        ["", "구", f"구{NO_BREAK_SPACE}"],
    ],
    # 02:30 on this date falls in New York's daylight saving time gap.
    "timestamp_ntz": [None, datetime.datetime(2026, 3, 8, 2, 30)],
}

VALID_LINE = (
    "7,2026-06-01,expert,170,70.5,9000,90,6.5,20,적었다,약간 그렇다,적게,좋음,14"
)
_CSV_FIELDS = {
    0: ["", "+8", "-0", "007", '"9"', "9223372036854775808", "1.0", " 7", "٧"],
    1: ["", "2026-02-30", "2026-6-1", "2026-06-01 00:00", '"2024-02-29"', "0000-01-01"],
    2: ['""', '"a,""b"""', '"open', 'a"b', '"a"b', " padded ", "a\rb"],
    3: ["1e2", ".5", "5.", "NaN", "Infinity", "1e999", "1d", "0x10", "."],
    5: ["2147483647", "2147483648", '"12,480"'],
    13: ["", "14,15"],
}


def edge_case_csv_lines() -> list[str]:
    fields = VALID_LINE.split(",")
    mutated_lines = [
        ",".join([*fields[:index], value, *fields[index + 1 :]])
        for index, values in _CSV_FIELDS.items()
        for value in values
    ]
    return [VALID_LINE, "", " ", "," * 13, "7,2026-06-01", HEADER_LINE, *mutated_lines]


def _edge_case_history_files() -> list[dict]:
    lines = [HEADER_LINE, *edge_case_csv_lines()]
    texts = [
        "\N{BYTE ORDER MARK}" + "\r\n".join(lines) + "\r\n",
        "\n".join(lines),
        "\n".join(["", *lines[:2]]),
        f"{HEADER_LINE} \n{VALID_LINE}",
        HEADER_LINE,
        "",
    ]
    return [
        {
            "file_id": -index,
            "file_name": "odd.csv",
            "uploaded_at": NOON,
            "csv_text": text,
        }
        for index, text in enumerate(texts)
    ]


def _make_page(listings: object, total_pages: object = 1) -> dict:
    return {"data": {"data": listings, "totalPages": total_pages}}


def _edge_case_responses() -> list[dict]:
    listings = [
        {
            "driverId": 1,
            "career": "expert",
            "regions": ["별구", None, 3, "별구", ["달구"]],
        },
        {
            "driverId": 2,
            "career": "beginner",
            "regions": "별구",
            "residence": "시 달구 1",
        },
        {"driverId": 3, "career": 5, "regions": {"a": "별구"}, "residence": ["별구"]},
        {"driverId": 4, "career": "초보", "regions": ["기타", "달구"]},
        {"driverId": 1, "regions": []},
        *({"driverId": value} for value in (0, None, "5", 5.0, True, 10**30)),
        {"DriverId": 6},
        *(None, 7, "text", [{"driverId": 8}]),
    ]
    parcels = [
        {"productId": n, "address": f"시 {'별달'[n % 2]}구 {n}"} for n in range(70)
    ]
    parcels += [
        {"productId": "1", "address": 5},
        {"address": "달구"},
        None,
        4,
        parcels[0],
    ]
    responses = [
        (1, "roster", 1, 500, "<html>"),
        (1, "roster", 1, 200, _make_page(listings, 3)),
        (1, "roster", 2, 200, _make_page({"driverId": 9}, 9)),
        (1, "roster", 3, 200, _make_page(listings[:2], 2)),
        (1, "roster", 4, 200, _make_page(listings)),
        (1, "roster", 0, 200, _make_page(listings)),
        (1, "roster", None, 500, None),
        (
            1,
            "profile",
            1,
            200,
            {"data": {"career": None, "height": "170", "weight": 70}},
        ),
        (
            1,
            "profile",
            2,
            200,
            {"data": {"height": 1.8e2, "weight": 81.5, "regions": ["별구", 1]}},
        ),
        (1, "profile", 3, 200, {"data": {"career": "expert"}}),
        (1, "profile", 3, 200, {"data": ["career"]}),
        (
            1,
            "profile",
            4,
            201,
            {"data": {"residence": "", "regions": None, "career": False}},
        ),
        (1, "profile", 5, 200, {"data": {}}),
        (1, "profile", None, 500, None),
        (1, "health", 1, 200, {"data": {"step": 0, "finish2": None, "finish3": None}}),
        (1, "health", 2, 404, {"data": {"step": 5}}),
        (
            1,
            "health",
            3,
            200,
            {"data": {"step": "9", "heartRate": None, "conditionStatus": 1}},
        ),
        (1, "health", 4, 200, {"data": {"finish1": "", "finish3": "less"}}),
        (1, "health", 5, 200, {"data": "none"}),
        (1, "products", None, 200, {"data": parcels}),
        (2, "roster", 1, 200, _make_page(listings, "4")),
        (2, "products", None, 404, None),
        (3, "roster", 1, 200, _make_page(listings, 3)),
        (3, "roster", 3, 200, _make_page(listings, 3)),
        (3, "products", None, 200, {"data": {"productId": 1}}),
        (4, "roster", 2, 200, _make_page(listings, 2)),
        (5, "login", None, 200, {}),
        (6, "roster", 1, 200, ' \n{"data": null} '),
        (6, "products", None, 200, json.dumps({"data": parcels})[:-1]),
        (7, "roster", 1, 404, {}),
        (7, "products", None, 200, json.dumps({"data": parcels}) + "]"),
    ]
    malformed = [
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}}",
        "{'data': {}}",
        '{"data": {"height": 1}',
    ]
    responses += [
        (8, "profile", index, 200, body) for index, body in enumerate(malformed)
    ]
    return [
        {
            "response_id": 10**9 + index,
            "run_id": -run,
            "endpoint": endpoint,
            "page_no" if endpoint == "roster" else "driver_id": request_key,
            "http_status": status,
            "body": json.dumps(body) if isinstance(body, dict) else body,
            "fetched_at": NOON,
        }
        for index, (run, endpoint, request_key, status, body) in enumerate(responses)
    ]


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    rng = random.Random(5)
    extra_rows = {
        "history_files": _edge_case_history_files(),
        "api_responses": _edge_case_responses(),
    }
    for name, columns in schemas.TABLES.items():
        id_column, *value_columns = columns
        # Deduplicate before corrupting, because rows that share an ID must remain identical.
        rows = list(
            {row[id_column]: row for row in read_stored_rows(source_dir, name)}.values()
        )
        hot_keys = {
            c: next(row[c] for row in rows[::-1] if row[c])
            for c in SKEWED_COLUMNS.get(name, [])
        }
        nullable_columns = [
            c for c in value_columns if c not in NON_NULL_COLUMNS.get(name, ())
        ]
        for row in rows:
            for column in nullable_columns:
                if rng.random() < 0.06:
                    row[column] = rng.choice(EDGE_CASE_VALUES[columns[column]])
            if rng.random() < 1 / 3:
                row.update(hot_keys)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rows += extra_rows.get(name, [])
        rng.shuffle(rows)
        for part in range(3):
            append_file(output_dir, name, rows[part::3])
