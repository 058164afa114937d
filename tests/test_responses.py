"""Check API response parsing against hand-computed results (run_id < 0 in the edge-case tables)."""

import pytest

from loadline.plans.receipts.queries import receipt_summary
from loadline.plans.responses import queries
from tests.support import NOON, append_file, collect_sorted_tuples


@pytest.fixture
def run(odd):
    return lambda query: query(odd.spark, odd.folder).filter("run_id < 0")


def test_run_validation_requires_all_pages_and_no_failed_responses(run):
    assert collect_sorted_tuples(
        run(queries.run_validation), "run_id", "failed", "last_page", "ok"
    ) == [
        (-8, 8, None, False),
        (-7, 2, None, False),
        (-6, 1, 1, False),
        (-5, 0, None, False),
        (-4, 0, None, False),
        (-3, 0, None, False),
        (-2, 0, 1, True),
        (-1, 0, 3, True),
    ]


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(run):
    columns = ("driver_id", "has_health", "step", "finish2", "condition_status")
    assert collect_sorted_tuples(run(queries.health_scan), *columns) == [
        (1, True, 0.0, None, "좋음"),
        (2, False, 8000.0, "전혀 아니다", "좋음"),
        (3, False, 8000.0, "전혀 아니다", None),
        (4, True, 8000.0, "전혀 아니다", "좋음"),
        (5, False, 8000.0, "전혀 아니다", "좋음"),
    ]


def test_null_profile_career_overrides_roster_career(run):
    features_df = run(queries.serving_features_from_responses).filter("roster_seq <= 2")
    assert collect_sorted_tuples(
        features_df, "run_id", "driver_id", "base", "finish2_enc", "bmi"
    ) == [
        (-2, 1, 30, 0, 23.0),
        (-2, 2, 10, 0, 23.0),
        (-1, 1, 20, 1, 23.0),
        (-1, 2, 10, 0, pytest.approx(81.5 / 1.8**2)),
    ]


def write_responses_table(data_dir, *responses: tuple[int, str, str]) -> str:
    """Write (run_id, endpoint, body) tuples to api_responses and return the data directory."""
    common_fields = {"page_no": 1, "driver_id": 1, "http_status": 200}
    rows = (
        dict(
            common_fields,
            response_id=response_id,
            run_id=run_id,
            endpoint=endpoint,
            body=body,
        )
        for response_id, (run_id, endpoint, body) in enumerate(responses)
    )
    append_file(data_dir, "api_responses", rows)
    return str(data_dir)


def test_duplicate_keys_and_mixed_types_do_not_drop_array_elements(spark, tmp_path):
    products_body = r"""{"data": [
        {"productId": 1, "note": 1, "note": 2, "address": "a 별구"},
        {"address": {"x": [{"y": 1, "y": 2}, 3]}, "productId": 0, "productId": 2},
        "{\"productId\": 3}", null, 7, [{"productId": 3}],
        {"productId": 4.0, "address": "null \"\\ \uad6c"}, {"productId": "5", "address": ""}]}"""
    roster_body = """{"data": {"totalPages": 1, "totalPages": 1, "data": [
        {"regions": ["a", {"k": 1, "k": 2}, null, 3, "b"], "career": "expert", "driverId": 1},
        {"driverId": null, "regions": "[]", "residence": "home", "k": 1, "k": 2}]}}"""
    profile_body = (
        '{"data": {"height": "170", "weight": 7e1, "career": null, "k": 1, "k": 2}}'
    )
    responses = (
        (1, "products", products_body),
        (1, "roster", roster_body),
        (1, "profile", profile_body),
    )
    data_dir = write_responses_table(tmp_path, *responses)
    assert collect_sorted_tuples(queries.unassigned_product_scan(spark, data_dir)) == [
        (1, 1, 1, "a 별구", "별구"),
        (1, 2, 2, None, "기타"),
        *((1, position, None, None, "기타") for position in range(3, 7)),
        (1, 7, None, 'null "\\ 구', "구"),
        (1, 8, None, "", "기타"),
    ]
    assert collect_sorted_tuples(queries.roster_scan(spark, data_dir)) == [
        (1, 1, 1, 1, "expert", ["a", "b"], None),
        (1, 2, 1, None, None, None, "home"),
    ]
    assert collect_sorted_tuples(queries.profile_scan(spark, data_dir)) == [
        (1, 1, None, 70.0, None, None, None, None, ["height", "weight", "career"])
    ]


def test_trailing_content_after_json_body_fails_run_validation(spark, tmp_path):
    valid_body = '{"data":[{"productId":1,"address":"a 별구"}]}'
    suffixes = [
        "",
        '],"x":[1',
        "]",
        ',{"body seal":""}]',
        ",{}",
        ',"',
        ',{"a":[1',
        " x",
    ]
    responses = [
        (run_id, "products", valid_body + suffix)
        for run_id, suffix in enumerate(suffixes)
    ]
    data_dir = write_responses_table(
        tmp_path,
        *responses,
        *((run_id, "roster", "{}") for run_id in range(len(suffixes)))
    )
    assert collect_sorted_tuples(
        queries.run_validation(spark, data_dir), "run_id", "failed", "ok"
    ) == [(run_id, int(run_id > 0), run_id == 0) for run_id in range(len(suffixes))]
    assert collect_sorted_tuples(
        queries.unassigned_product_scan(spark, data_dir), "run_id"
    ) == [(0,)]


def test_status_code_is_parsed_without_precision_loss(spark, tmp_path):
    bodies = [
        '{"statusCode": %s}' % code for code in ("9" * 50, "200", '"200"', "200.0")
    ]
    rows = [
        dict(receipt_id=n, body=body, sent_at=NOON) for n, body in enumerate(bodies)
    ]
    append_file(tmp_path, "api_receipts", rows)
    assert collect_sorted_tuples(
        receipt_summary(spark, str(tmp_path)), "status_code", "receipts"
    ) == [
        (None, 1),
        ("200", 2),
        ("9" * 50, 1),
    ]
