"""The nightly pipeline: train both models, load new parcels, then plan every depot."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadline import files, schemas
from loadline.frames import create_small_df
from loadline.jobs import depot_plan, product_load, training
from loadline.jobs.result import JobResult, finish_job
from loadline.models.scoring import CapacityModels
from loadline.models.store import ModelStore
from loadline.sources import workbooks
from loadline.sources.tables import Tables
from loadline.workspace import scratch_path

log = logging.getLogger(__name__)

_OUTCOME_COLUMNS = {
    "stage_no": "int",
    "stage": "string",
    "ok": "boolean",
    "rows_in": "bigint",
    "rows_out": "bigint",
}


class StageFailedError(RuntimeError):
    """Raised when a nightly stage fails. The error message is recorded in the journal."""


class Stage(NamedTuple):
    name: str
    read: Callable[[], DataFrame]
    run: Callable[[DataFrame], JobResult]


def run_nightly_pipeline(
    tables: Tables, folder: str, uploads_folder: str | None = None
) -> JobResult:
    """Run the stages in order, recording each in a journal. Use a separate folder for each night.

    Rerunning with the same folder skips the stages that the journal marks as finished. The
    interrupted stage runs again, which is safe because every stage's writes can be retried. New
    parcels are read from the workbooks in ``uploads_folder``. If it is not given, the archived
    workbooks are restored to files and read instead.
    """
    outcomes = [
        _run_stage_if_needed(tables.spark, stage_no, stage, folder)
        for stage_no, stage in enumerate(
            _build_stages(tables, folder, uploads_folder), 1
        )
    ]
    outcomes_df = create_small_df(tables.spark, schemas.ddl(_OUTCOME_COLUMNS), outcomes)
    summaries = {outcome["stage"]: outcome["summary"] for outcome in outcomes}
    return finish_job("Nightly run", outcomes_df, **summaries)


def _build_stages(
    tables: Tables, folder: str, uploads_folder: str | None
) -> list[Stage]:
    store = ModelStore(tables.spark, f"{folder}/models")

    def read_table(name: str) -> DataFrame:
        tables.check_columns(name)
        return tables.read(name)

    def list_workbooks() -> DataFrame:
        source = uploads_folder or scratch_path(tables.spark, "workbooks")
        if not uploads_folder:
            workbooks.restore_workbooks(read_table("product_workbooks"), source)
        return workbooks.list_uploads(tables.spark, source)

    def load_products(uploads: DataFrame) -> JobResult:
        return product_load.load_workbooks(uploads, f"{folder}/products")

    def plan_assignments(responses: DataFrame) -> JobResult:
        models = CapacityModels.load(store)
        return depot_plan.plan_depots(responses, models, f"{folder}/assignments")

    train_sequence = partial(training.train_sequence_model, store=store)
    train_forest = partial(training.train_forest, store=store)
    return [
        Stage(
            "train_sequence_model",
            partial(read_table, "driver_history"),
            train_sequence,
        ),
        Stage("train_forest", partial(read_table, "driver_history"), train_forest),
        Stage("ingest_products", list_workbooks, load_products),
        Stage(
            "assign_tomorrow", partial(read_table, "api_responses"), plan_assignments
        ),
    ]


def _run_stage_if_needed(
    spark: SparkSession, stage_no: int, stage: Stage, folder: str
) -> dict:
    """Return the stage's outcome from the journal if it already succeeded; otherwise run it."""
    path = f"{folder}/journal/{stage_no}-{stage.name}.json"
    journal_entry = files.read_json(spark, path)
    if journal_entry and journal_entry["ok"]:
        log.info("Skipping %s, which has already finished", stage.name)
        return journal_entry

    outcome = {"stage_no": stage_no, "stage": stage.name}
    try:
        input_df = stage.read()
        result = stage.run(input_df)
        counts = {"rows_in": input_df.count(), "rows_out": result.rows.count()}
    except Exception as error:
        files.write_json(spark, path, {**outcome, "ok": False, "message": str(error)})
        raise StageFailedError(f"Stage {stage.name} failed: {error}") from error
    outcome.update(ok=True, **counts, summary=result.summary)
    files.write_json(spark, path, outcome)
    return outcome
