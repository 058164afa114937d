"""Tests for history backfill from the health feed and stranded parcel recovery (synthetic data)."""

from loadline.jobs import history, stranded
from loadline.sources.tables import Tables
from tests.support import day, make_df, minutes_after_noon, table, collect_sorted_tuples


def test_backfill_inserts_days_and_fills_nulls_without_overwriting_team_values(
    spark, tmp_path
):
    def make_report(
        report_id: int, driver_id: int, minute: float | None, **values: object
    ) -> dict:
        timestamps = dict(
            reported_at=None if minute is None else minutes_after_noon(minute),
            received_at=minutes_after_noon(999),
        )
        return dict(report_id=report_id, driver_id=driver_id, **timestamps, **values)

    reports = [
        *[make_report(1, 1, 0, step=10.9, heart_rate=70.0, finish1="early")] * 3,
        make_report(2, 1, 30, step=float("inf"), heart_rate=73.0, finish1="tied"),
        make_report(3, 1, 30, heart_rate=float("nan"), finish1=""),
        # A 60-minute gap counts as work time; a 61-minute gap or one spanning midnight does not.
        *(
            make_report(4 + n, 1, minute)
            for n, minute in enumerate([90, 151, 719, 721])
        ),
        make_report(8, 2, 0, step=3e9, heart_rate=90.0),
        make_report(9, 3, 0, step=5.0),
        make_report(10, 3, None, step=7.0),
    ]
    history_rows = [
        dict(record_id=n, driver_id=n, work_date=day(0), steps=1) for n in (2, 3, 4)
    ]
    inputs = (
        table(spark, "driver_history", history_rows),
        table(spark, "health_reports", reports),
        table(
            spark,
            "driver_profiles",
            [dict(driver_id=1, career="expert", height=float("nan"))],
        ),
    )
    result = history.complete_from_feed(*inputs, str(tmp_path))
    columns = "driver_id work_date career height steps avg_hr work_hours finish1 outcome".split()
    assert collect_sorted_tuples(result.rows, *columns) == [
        (1, day(0), "expert", None, 10, 71, 1.5, "", "insert"),
        (1, day(1), "expert", None, None, None, None, None, "insert"),
        (2, day(0), None, None, 1, 90, None, None, "filled"),
        (3, day(0), None, None, 1, None, None, None, "keep"),
    ]
    assert result.summary["set_aside"] == 1
    written_rows = collect_sorted_tuples(
        Tables(spark, str(tmp_path)).read("driver_history")
    )
    assert [row[:2] for row in written_rows] == [(2, 2), (3, 3), (4, 4), (5, 1), (6, 1)]
    history.complete_from_feed(*inputs, str(tmp_path))
    assert (
        collect_sorted_tuples(Tables(spark, str(tmp_path)).read("driver_history"))
        == written_rows
    )


def test_recovery_uses_most_common_district_for_postal_code(spark, tmp_path):
    addresses_by_code = {
        "01": ["가구", "가구", "먼구", None],
        "1": ["가구", "나구", "nowhere"],
        "2": ["먼구"],
        "": ["가구", None],
    }
    code_address_pairs = [
        (code, address)
        for code, addresses in addresses_by_code.items()
        for address in addresses
    ]
    parcels = [
        dict(product_seq=n, postal_code=c, address=a)
        for n, (c, a) in enumerate(code_address_pairs)
    ]
    products_df = table(spark, "unassigned_products", parcels)
    entries_df = make_df(
        spark, "districts array<string>", [(["가구", "나구", "기타"],)]
    )
    result = stranded.recover_parcels(products_df, entries_df, str(tmp_path))
    assert collect_sorted_tuples(result.rows.drop("product_id", "postal_code")) == [
        (2, "먼구", 3, "가구", 2, "recovered"),
        (3, "기타", 3, "가구", 2, "recovered"),
        (6, "기타", 2, None, None, "unresolved"),
        (7, "먼구", 1, "먼구", 1, "no_driver"),
        (9, "기타", 0, None, None, "unresolved"),
    ]
    recovered_df, stranded_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in (stranded.RECOVERED, stranded.STRANDED)
    )
    assert collect_sorted_tuples(recovered_df, "district", "postal_district") == [
        ("기타", "가구"),
        ("먼구", "가구"),
    ]
    assert collect_sorted_tuples(stranded_df, "product_seq", "address") == [
        (6, "nowhere"),
        (7, "먼구"),
        (9, None),
    ]
