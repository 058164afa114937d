"""Update the stored profiles from the API responses fetched by the planning runs."""

from pyspark.sql import DataFrame

from loadline.jobs.result import JobResult, finish_job, count_by_status
from loadline.operators.profiles import merge_profiles
from loadline.sinks.tables import write_table
from loadline.sources.responses import get_latest_profiles

MERGED = "driver_profiles.parquet"


def update_profiles(
    existing: DataFrame, responses: DataFrame, folder: str
) -> JobResult:
    """Write the merged profiles as a new table. The inputs are not modified, so a rerun is safe."""
    merged = write_table(
        merge_profiles(existing, get_latest_profiles(responses)), folder, MERGED
    )
    return finish_job("Profile merge", merged, **count_by_status(merged, "outcome"))
