"""The result type and summary helpers shared by all jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("loadline.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its summary metrics."""

    rows: DataFrame
    summary: dict[str, object]


def finish_job(job_name: str, rows: DataFrame, **summary: object) -> JobResult:
    log.info("%s finished: %s", job_name, summary)
    return JobResult(rows, summary)


def count_by_status(df: DataFrame, status_col: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality status column."""
    return dict(sorted(df.groupBy(status_col).count().collect()))
