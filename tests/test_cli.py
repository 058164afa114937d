"""End-to-end CLI tests, from uploaded files to a plan."""

import json

import pytest

from loadline.cli import main
from loadline.sources.history_csv import HEADER_LINE
from tests.odd_tables import VALID_LINE
from tests.workbook_files import make_parcel_workbook


@pytest.fixture
def run(spark, sample_dir, tmp_path, capsys):
    """Return a CLI runner that expands {tables} to sample_dir and {here} to tmp_path."""

    def run_command(command: str) -> dict:
        exit_code = main(command.format(tables=sample_dir, here=tmp_path).split())
        report = json.loads(capsys.readouterr().out)
        assert exit_code == (0 if report["ok"] else 1)
        return report

    return run_command


def test_export_train_and_plan_end_to_end(run):
    assert run("export-history --tables {tables} --out {here} --bom")["exported"] > 0
    train_args = "--csv {here}/training_csv --models {here}/models --window 5"
    assert run(f"train-forest {train_args} --trees 5 --bins 64")["validation_mae"] < 4
    assert run(f"train-sequence {train_args}")["dropped"] > 0
    assert len(run(f"train-sequence-epochs {train_args} --epochs 3")["losses"]) == 3
    plan_command = "plan-fleet --tables {tables} --models {here}/models --out {here} --date 2026-06-03"
    num_requests = run(f"{plan_command} --use-history --whole-words --policy largest")[
        "requests"
    ]
    assert (
        run("export-outbox --outbox {here} --out {here}/sender")["exported"]
        == num_requests
        > 0
    )


@pytest.mark.parametrize(
    ("line", "count"),
    [
        ("load-history --uploads {here}", "ok_lines"),
        ("merge-history --tables {tables} --uploads {here}", "insert"),
        ("complete-history --tables {tables}", "insert"),
        ("recover-products --tables {tables}", "recovered"),
        ("compare-thresholds --tables {tables} --trees 2 --max-depth 2", "exact_mae"),
        ("export-days --tables {tables}", "files"),
        ("simulate-history --tables {tables} --days 9 --start 2026-02-27", "exported"),
        ("list-uploads --tables {tables}", "new"),
        ("publish-tree --tables {tables} --max-depth 1", "nodes"),
        ("refresh-features --tables {tables}", "insert"),
        ("merge-profiles --tables {tables}", "update"),
        ("load-products --uploads {here}", "new_requests"),
        ("load-products --uploads {here} --corrections", "new_requests"),
        ("resume-products --tables {tables}", "requests"),
        ("plan-depots --tables {tables}", "requests"),
        ("resume-plan --tables {tables}", "requests"),
        (
            "run-stream --stream product_intake --tables {tables} --uploads {here}",
            "result_rows",
        ),
        ("run-stream --stream risk_alerts --tables {tables}", "result_rows"),
        ("run-query --query district_pools --tables {tables}", "result_rows"),
    ],
)
def test_each_command_reports_its_counts(run, tmp_path, line, count):
    (tmp_path / "team.csv").write_text(f"{HEADER_LINE}\n{VALID_LINE}", encoding="utf-8")
    (tmp_path / "parcels.xlsx").write_bytes(make_parcel_workbook("별구"))
    report = run(line + " --out {here}/out")
    assert report["ok"] is True and report[count] > 0


def test_failed_command_reports_error_message(run):
    report = run("plan-depots --tables {tables} --models {here} --out {here}/out")
    assert not report["ok"] and "No forest model" in report["message"]
