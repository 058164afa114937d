"""Tests for parsing workbooks and queueing create requests. Data and corruption are synthetic."""

import json
import os
import sys
from collections import Counter

import pytest

from loadline import files
from loadline.jobs import product_load
from loadline.plans.parcels.queries import ingest_products, workbook_column_check
from loadline.schemas import PARCEL_HEADERS
from loadline.session import SLICE_ROWS
from loadline.sinks.outbox import read_requests
from loadline.sources import workbooks, xlsx
from tests.support import (
    records,
    settings,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)
from tests.workbook_files import HEADER, make_parcel_workbook, sheet_rows, workbook


def parse_test_workbooks(spark, *contents: bytes):
    rows = [{"workbook_id": n, "xlsx": content} for n, content in enumerate(contents)]
    return workbooks.parse_workbooks(table(spark, "product_workbooks", rows))


def test_parses_all_cell_storage_formats():
    shared_strings_xml = """
        <si><t> a </t></si>
        <si><r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si>
        <si><t/></si>
    """
    rows_xml = """
        <row>
            <c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c/><c><v>0</v></c>
        </row>
        <row r="9"><c r="AB9"><v>1.50E3</v></c><c t="str"><f>A1</f><v>00417</v></c></row>
        <row><c t="inlineStr"><is><r><rPr><b/></rPr><t>x</t></r><r><t>y</t></r></is></c></row>
    """
    assert dict(xlsx.FirstSheet(workbook(rows_xml, shared_strings_xml)).rows()) == {
        1: {1: " a ", 2: "bc", 5: "0"},
        9: {28: "1.50E3", 29: "00417"},
        10: {1: "xy"},
    }


def test_staged_rows_round_trip_through_workbook(spark, odd_dir):
    rows = [
        [row[name] for name in PARCEL_HEADERS]
        for row in read_stored_rows(odd_dir, "workbook_rows")
    ]
    parcels_df = workbooks.get_parcel_rows(
        parse_test_workbooks(spark, workbook(sheet_rows([HEADER, *rows])))
    )
    assert collect_sorted_tuples(parcels_df) == [
        (0, n, *(v or None for v in row)) for n, row in enumerate(rows, 2)
    ]


def test_handles_reordered_duplicate_and_extra_headers_and_blank_rows(spark):
    header = ["note", *reversed(HEADER), "address"]
    rows = [
        header,
        ["n", *"654321", "ignored"],
        ["only a note", ""],
        [],
        [None, "00417"],
    ]
    assert collect_sorted_tuples(
        workbooks.get_parcel_rows(
            parse_test_workbooks(spark, workbook(sheet_rows(rows)))
        )
    ) == [
        (0, 2, *"123456"),
        (0, 5, None, None, None, None, None, "00417"),
    ]


def test_invalid_workbooks_are_reported_without_affecting_valid_ones(spark):
    valid_workbook = make_parcel_workbook("별구")
    contents = [
        valid_workbook,
        workbook(sheet_rows([["ProductName", *HEADER[1:5], "postalCode "], ["x"] * 6])),
        workbook(sheet_rows([[], HEADER])),
        workbook(sheet_rows([HEADER, ["x"]]) + "<row><c>"),
        workbook(sheet_rows([HEADER]) + '<row><c t="s"><v>7</v></c></row>'),
        workbook(sheet_rows([HEADER]) + '<row r="99999999999"><c><v>7</v></c></row>'),
        valid_workbook[: len(valid_workbook) // 2],
        b"",
    ]
    validation_df = workbooks.get_validation_results(
        parse_test_workbooks(spark, *contents)
    )
    assert [row[2:] for row in collect_sorted_tuples(validation_df)] == [
        ("ok", [], 1),
        ("missing_columns", ["productName", "postalCode"], 0),
        ("missing_columns", HEADER, 0),
        *[("unreadable", None, 0)] * 5,
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_column_check_counts_match_ingested_row_counts(request, spark, folder):
    folder = str(request.getfixturevalue(folder))
    validation_df = workbook_column_check(spark, folder).filter("product_rows > 0")
    ingested_counts_df = ingest_products(spark, folder).groupBy("workbook_id").count()
    assert collect_sorted_tuples(ingested_counts_df) == collect_sorted_tuples(
        validation_df, "workbook_id", "product_rows"
    )


def test_rerun_queues_only_new_workbooks(spark, tmp_path):
    uploads = tmp_path / "new uploads"
    output_dir = str(tmp_path / "out")
    uploads.mkdir()
    (uploads / "7.xlsx").write_bytes(make_parcel_workbook("별구"))
    (uploads / "cut off.xlsx").write_bytes(b"PK")
    (uploads / "empty.xlsx").write_bytes(b"")

    def run_load() -> dict:
        listing = workbooks.list_uploads(spark, str(uploads))
        return product_load.load_workbooks(listing, output_dir).summary

    assert run_load() == {"requests": 1, "new_requests": 1, "rejected_workbooks": 2}
    (uploads / "the same again.xlsx").write_bytes(make_parcel_workbook("별구"))
    assert run_load() == {"requests": 2, "new_requests": 1, "rejected_workbooks": 2}
    assert run_load()["new_requests"] == 0

    expected_payload = {
        **dict.fromkeys(HEADER),
        "productName": "box",
        "address": "별구",
    }
    requests = records(read_requests(spark, output_dir))
    assert [json.loads(row["payload"]) for row in requests] == [
        expected_payload,
        expected_payload,
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/{product_load.REJECTED}"),
        "file_name",
        "status",
    ) == [
        ("cut off.xlsx", "unreadable"),
        ("empty.xlsx", "unreadable"),
    ]


def test_reused_file_name_loses_no_parcels_and_misnamed_files_are_reported(
    spark, tmp_path
):
    uploads = tmp_path / "uploads"
    output_dir = str(tmp_path / "out")
    uploads.mkdir()

    def upload_and_load(addresses_by_file: dict[str, list[str]]) -> int:
        for name, addresses in addresses_by_file.items():
            (uploads / name).write_bytes(make_parcel_workbook(*addresses))
        listing = workbooks.list_uploads(spark, str(uploads))
        return product_load.load_workbooks(listing, output_dir).summary["new_requests"]

    assert upload_and_load({"parcels.xlsx": ["a", "b"]}) == 2
    assert upload_and_load({"parcels.xlsx": ["c", "d", "e"]}) == 3
    assert (
        upload_and_load(
            {"B.XLSX": ["f"], "_c.xlsx": ["g"], ".d.xlsx": ["h"], "e.xls": ["i"]}
        )
        == 1
    )
    requests = records(read_requests(spark, output_dir))
    assert sorted(json.loads(row["payload"])["address"] for row in requests) == list(
        "abcdef"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/{product_load.REJECTED}"),
        "file_name",
        "status",
    ) == [(name, "misnamed") for name in (".d.xlsx", "_c.xlsx", "e.xls")]


def test_duplicate_row_numbers_keep_last_row_regardless_of_header_position(spark):
    def make_row(row_no: int, *values: str) -> str:
        return sheet_rows([list(values)]).replace('<row r="1">', f'<row r="{row_no}">')

    rows_xml = (
        make_row(3, "old")
        + make_row(5, "gone")
        + make_row(1, *HEADER)
        + make_row(3, "new")
        + make_row(5)
        + make_row(4, "x")
    )
    parcels_df = workbooks.get_parcel_rows(
        parse_test_workbooks(spark, workbook(rows_xml))
    )
    assert collect_sorted_tuples(parcels_df, "row_no", "product_name") == [
        (3, "new"),
        (4, "x"),
    ]


def test_parser_streams_large_workbook_in_constant_memory():
    rows_xml = '<row><c t="s"><v>0</v></c></row>' * 500_000
    content = workbook(sheet_rows([HEADER]) + rows_xml, "<si><t>box</t></si>")
    block_deltas = []
    baseline_blocks = sys.getallocatedblocks()
    for index, record in enumerate(workbooks._parse_workbook(content)):
        if index % 50_000 == 0:
            block_deltas.append(sys.getallocatedblocks() - baseline_blocks)
    assert record == {"status": "ok", "missing_columns": [], "product_rows": 500_000}
    assert max(block_deltas) < 20_000


@pytest.fixture
def uploads(tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "1.xlsx").write_bytes(make_parcel_workbook('a "b"\n😀', "\\"))
    (upload_dir / "2.xlsx").write_bytes(make_parcel_workbook("c"))
    (upload_dir / "3.xlsx").write_bytes(b"PK")
    return upload_dir


def load_folder(spark, upload_dir, depth: int = 0, **options):
    listing = workbooks.list_uploads(spark, str(upload_dir), depth)
    return product_load.load_workbooks(listing, f"{upload_dir.parent}/out", **options)


def test_rerun_reads_only_changed_files_and_unzips_only_new_versions(
    spark, uploads, monkeypatch
):
    first_run_rows = collect_sorted_tuples(load_folder(spark, uploads).rows)
    files_read = []
    original_open_uploads = workbooks.open_uploads

    def spy_open_uploads(listing):
        files_read.append(
            collect_sorted_tuples(
                original_open_uploads(listing).filter("row_no is null"),
                "file_name",
                "status",
            )
        )
        return original_open_uploads(listing)

    monkeypatch.setattr(workbooks, "open_uploads", spy_open_uploads)
    os.utime(uploads / "2.xlsx", (1, 1))
    (uploads / "4.xlsx").write_bytes(make_parcel_workbook("d"))
    second_run = load_folder(spark, uploads)
    assert second_run.summary == {
        "requests": 4,
        "new_requests": 1,
        "rejected_workbooks": 1,
    }
    assert collect_sorted_tuples(second_run.rows) == [
        *first_run_rows,
        (4, 2, "box", None, None, "d", None, None),
    ]
    assert collect_sorted_tuples(
        load_folder(spark, uploads).rows
    ) == collect_sorted_tuples(second_run.rows)
    assert files_read == [[("2.xlsx", None), ("4.xlsx", "ok")], []]


def test_checksum_detects_change_with_same_size_and_mtime(spark, uploads):
    load_folder(spark, uploads)
    path = uploads / "2.xlsx"
    original_stat = (uploads / "2.xlsx").stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        load_folder(spark, uploads, trust_stamps=False).summary["rejected_workbooks"]
        == 2
    )


def test_load_does_not_read_existing_requests(spark, uploads):
    load_folder(spark, uploads)
    for path in (
        request_files := list(uploads.parent.glob("out/versions/requests/*/*.parquet"))
    ):
        path.write_bytes(b"any read of this made-up damage would fail")
    (uploads / "4.xlsx").write_bytes(make_parcel_workbook("d"))
    assert request_files and load_folder(spark, uploads).summary["new_requests"] == 1


def test_correction_queues_only_rows_not_covered_by_earlier_versions(spark, uploads):
    queued_counts = Counter()
    for addresses in ["aabc" + "x" * 30, "x" * 33 + "dcaab", "ad", "cbaaa"]:
        (uploads / "5.xlsx").write_bytes(make_parcel_workbook(*addresses))
        with settings(spark, {SLICE_ROWS: 35}):
            loaded_df = load_folder(spark, uploads, as_corrections=True).rows
        expected = [
            (position + 1, address)
            for position, address in enumerate(addresses, 1)
            if addresses[:position].count(address) > queued_counts[address]
        ]
        assert (
            collect_sorted_tuples(
                loaded_df.filter("workbook_id = 5"), "row_no", "address"
            )
            == expected
        )
        queued_counts |= Counter(addresses)
    rerun = load_folder(spark, uploads, as_corrections=True)
    assert rerun.summary["new_requests"] == 0 and collect_sorted_tuples(
        rerun.rows
    ) == collect_sorted_tuples(loaded_df)
    requests = records(
        read_requests(spark, f"{uploads.parent}/out").filter("workbook_id = 5")
    )
    assert (
        Counter(json.loads(row["payload"])["address"] for row in requests)
        == queued_counts
    )


def test_correction_does_not_read_requests_from_unrelated_loads(spark, uploads):
    load_folder(spark, uploads)
    for path in (
        request_files := list(uploads.parent.glob("out/versions/requests/*/*.parquet"))
    ):
        path.write_bytes(b"any read of this made-up damage would fail")
    for addresses in "d", "ed":
        (uploads / "4.xlsx").write_bytes(make_parcel_workbook(*addresses))
        summary = load_folder(spark, uploads, as_corrections=True).summary
        assert request_files and summary["new_requests"] == 1


def test_retry_after_crash_does_not_duplicate_requests(spark, uploads, monkeypatch):
    def fail_publish(*args):
        raise OSError("made-up crash after the requests were written")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, "publish_json", fail_publish)
        load_folder(spark, uploads)
    assert load_folder(spark, uploads).summary["new_requests"] == 3
    assert read_requests(spark, f"{uploads.parent}/out").count() == 3


def test_lists_subfolders_up_to_max_depth(spark, uploads):
    for name in (
        "june/1.xlsx",
        "june/100% 새것/1.xlsx",
        "june/_draft.xlsx",
        "a/b/c/1.xlsx",
    ):
        (uploads / name).parent.mkdir(parents=True, exist_ok=True)
        (uploads / name).write_bytes(make_parcel_workbook(name))
    assert load_folder(spark, uploads, depth=2).summary["requests"] == 5
    rejected_df = spark.read.parquet(f"{uploads.parent}/out/{product_load.REJECTED}")
    assert collect_sorted_tuples(rejected_df, "file_name") == [
        ("3.xlsx",),
        ("a/b/c",),
        ("june/_draft.xlsx",),
    ]


def test_resume_load_is_idempotent(sample, tmp_path):
    inputs = sample.read("workbook_rows"), sample.read("api_receipts")
    first_run_rows = collect_sorted_tuples(
        product_load.resume_load(*inputs, str(tmp_path)).rows
    )
    assert (
        collect_sorted_tuples(product_load.resume_load(*inputs, str(tmp_path)).rows)
        == first_run_rows
        != []
    )
    for row in records(sample.spark.read.parquet(f"{tmp_path}/{product_load.RETRIES}")):
        expected_payload = {key: row[name] for name, key in PARCEL_HEADERS.items()}
        assert json.loads(row["payload"]) == expected_payload
