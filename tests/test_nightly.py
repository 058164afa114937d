"""Tests that the nightly pipeline stops on failure and resumes from the failed step."""

import json
from functools import partial

import pytest

from loadline.jobs import nightly
from loadline.sinks.outbox import read_requests
from loadline.sources.tables import Tables
from tests.support import collect_sorted_tuples
from tests.workbook_files import make_parcel_workbook


def read_outputs(spark, output_dir) -> tuple:
    create_requests_df = read_requests(spark, f"{output_dir}/products")
    return collect_sorted_tuples(create_requests_df), collect_sorted_tuples(
        read_requests(spark, f"{output_dir}/assignments")
    )


def test_nightly_pipeline_ingests_parcels_from_upload_folder(
    spark, empty_dir, tmp_path
):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/parcels.xlsx").write_bytes(
        make_parcel_workbook("별구", "달구")
    )
    tables = Tables(spark, str(empty_dir))
    result = nightly.run_nightly_pipeline(
        tables, f"{tmp_path}/out", f"{tmp_path}/uploads"
    )
    assert collect_sorted_tuples(result.rows)[2] == (3, "ingest_products", True, 1, 2)
