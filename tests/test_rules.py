"""Test business rules against manually calculated expected values."""

import pytest
from pyspark.sql.functions import lit

from loadline.functions import encoding
from loadline.functions.capacity import base_capacity, clamp_capacity
from loadline.functions.districts import district_of, whole_word_district
from loadline.operators.entries import build_roster_entries, with_capacity
from loadline.operators.history import label_days
from tests.support import make_df, table, collect_sorted_tuples

NAN = float("nan")


def test_extracts_districts_by_service_rule_and_whole_word_match(spark):
    # All addresses are synthetic.
    cases = [
        ("서울특별시 강남구 테헤란로 1", "강남구", "강남구"),
        ("경기도 성남시 분당구 판교로 4", "분당구", "분당구"),
        ("강남구", "강남구", "강남구"),
        ("서울특별시 구로구 디지털로 2", "구", "구로구"),
        ("대구광역시 중구 동성로 3", "대구", "중구"),
        ("서울 압구정로 6", "압구", "기타"),
        ("서울특별시강남구역삼동", "서울특별시강남구", "기타"),
        ("서울 \t마포구", "마포구", "마포구"),
        ("서울 \N{IDEOGRAPHIC SPACE}\x1c마포구", "마포구", "\x1c마포구"),
        ("서울\t마포구", "서울\t마포구", "마포구"),
        ("가" * 5000 + " 끝구", "끝구", "끝구"),
        ("세종특별자치시 한누리대로 5", "기타", "기타"),
        ("", "기타", "기타"),
        (None, "기타", "기타"),
    ]
    addresses = make_df(spark, "address string", [case[:1] for case in cases])
    parsed = addresses.select(
        "address", district_of("address"), whole_word_district("address")
    )
    assert set(collect_sorted_tuples(parsed)) == set(cases)


def test_encodings_require_exact_match_and_korean_careers_only_set_base_capacity(spark):
    cases = [
        ("beginner", 0, 1, 1, 10),
        ("초보자", 1, 1, 1, 10),
        ("숙련", 1, 1, 1, 30),
        ("expert", 2, 1, 1, 30),
        ("Expert", 1, 1, 1, 20),
        ("적게", 1, 0, 1, 20),
        ("less", 1, 1, 1, 20),
        ("매우 그렇다", 1, 2, 1, 20),
        ("위험", 1, 1, 0, 20),
        ("좋음", 1, 1, 2, 20),
        (None, 1, 1, 1, 20),
    ]
    words = make_df(spark, "word string", [case[:1] for case in cases])
    rules = (
        encoding.career_code,
        encoding.answer_code,
        encoding.condition_code,
        base_capacity,
    )
    assert set(
        collect_sorted_tuples(words.select("word", *(rule("word") for rule in rules)))
    ) == set(cases)


def test_labels_at_threshold_boundaries(spark):
    cases = [
        (
            ("경력", 20, 6.0),
            (20, 6.0, "비슷했다", "약간 그렇다", "평소대로", "좋음", 20),
        ),
        (("경력", 27, 4.0), (27, 4.0, "많았다", "매우 그렇다", "적게", "불안", 18)),
        (("경력", 26, 7.0), (26, 7.0, "많았다", "약간 그렇다", "평소대로", "좋음", 26)),
        (("경력", 15, 5.0), (15, 5.0, "적었다", "전혀 아니다", "더 많이", "좋음", 18)),
        (
            ("경력", 16, 5.0),
            (16, 5.0, "비슷했다", "전혀 아니다", "평소대로", "좋음", 16),
        ),
        (("초보", 1, 17.5), (4, 10.0, "적었다", "매우 그렇다", "적게", "불안", 4)),
        (("숙련", 90, -1.0), (90, 2.0, "많았다", "매우 그렇다", "적게", "불안", 62)),
        (("숙련", 90, NAN), (90, None, None, None, None, None, None)),
    ]
    days = [
        {
            "record_id": record_id,
            "career": career,
            "deliveries": deliveries,
            "work_hours": hours,
        }
        for record_id, ((career, deliveries, hours), _) in enumerate(cases)
    ]
    label_columns = (
        "finish1",
        "finish2",
        "finish3",
        "condition_status",
        "capacity_label",
    )
    labelled = label_days(table(spark, "driver_history", days))
    actual = collect_sorted_tuples(
        labelled, "record_id", "deliveries", "work_hours", *label_columns
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_computes_capacity_from_predictions(spark):
    cases = [
        (10, False, None, None, None, 10, 10),
        (30, False, 1.0, 1.0, "적게", 10, 30),
        (20, True, 18.2, 25.0, "평소대로", 10, 18),
        (20, True, 6.5, 25.0, "평소대로", 10, 6),
        (20, True, 7.5, 25.0, None, 10, 8),
        (20, True, NAN, 12.4, "평소대로", 10, 12),
        (30, True, 28.0, 26.0, "적게", 10, 7),
        (30, True, 28.0, 29.0, "적게", 40, 27),
        (30, True, 5.2, 26.0, "less", 10, 5),
        (30, True, 40.0, 35.0, "더 많이", 10, 36),
        (10, True, 12.0, 9.0, "more", 10, 11),
        (10, True, -1e300, 9.0, "평소대로", 10, 4),
    ]
    columns = "base int, has_health boolean, sequence_pred double, forest_pred double, wish string"
    scored = make_df(spark, f"{columns}, today_deliveries int, expected int", cases)
    assert (
        collect_sorted_tuples(with_capacity(scored).filter("not capacity <=> expected"))
        == []
    )


@pytest.mark.parametrize(
    ("estimate", "capacity"), [(19.5, 20), (20.6, 20), (1e300, 20), (3.4, 4)]
)
def test_clamps_capacity_between_four_and_twice_base(spark, estimate, capacity):
    assert (
        spark.range(1).select(clamp_capacity(lit(estimate), lit(10))).first()[0]
        == capacity
    )


def test_roster_entries_preserve_district_preference_order(spark):
    roster = [
        {
            "roster_seq": 1,
            "driver_id": 1,
            "regions": ["별구"],
            "residence": "솔빛시 숲구",
        },
        {"roster_seq": 2, "driver_id": 2, "residence": "솔빛시 숲구"},
        {"roster_seq": 3, "driver_id": 3, "regions": ["기타", None, "별구 ", "기타"]},
        {"roster_seq": 4, "driver_id": 4, "residence": "솔빛시 숲구"},
        {"roster_seq": 5, "driver_id": 0, "regions": ["별구"]},
        {"roster_seq": 6, "regions": ["별구"]},
    ]
    profiles = [
        {"driver_id": 1, "regions": ["해구", "별구"], "residence": "솔빛시 달구 1"},
        {"driver_id": 2, "residence": ""},
        {"driver_id": 4, "residence": "솔빛시"},
    ]
    profiles_df = table(spark, "driver_profiles", profiles)
    entries = build_roster_entries(table(spark, "roster", roster), profiles_df)
    assert collect_sorted_tuples(entries, "roster_seq", "districts") == [
        (1, ["별구", "해구", "달구"]),
        (2, ["숲구"]),
        (3, ["기타", "별구 "]),
        (4, []),
    ]
