"""Jobs that maintain the courier history, its training export and its feature table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    translate,
)

from loadline import schemas
from loadline.frames import union_by_name
from loadline.functions.basics import all_present, null_if_empty, or_else
from loadline.jobs.result import JobResult, finish_job, count_by_status
from loadline.operators.features import (
    FEATURE_TABLE,
    compute_feature_upserts,
    feature_dataset,
)
from loadline.operators.feed_days import backfill_history, aggregate_feed_by_day
from loadline.operators.history import DAY_KEY, label_days, upsert_days
from loadline.operators.ordered import number_rows
from loadline.operators.simulation import DAYS, START, simulate_days
from loadline.session import run_concurrently
from loadline.sinks.joined_files import write_file_per_key
from loadline.sinks.tables import VersionedTable, prepare_overwrite_path, write_table
from loadline.sources import history_csv
from loadline.workspace import materialize

LOADED = "loaded_days"
QUARANTINE = "quarantined_lines"
MERGED = "driver_history.parquet"
UNKEYED = "unkeyed_days"
UNTIMED = "untimed_reports"
EXPORT = "training_csv"
DAILY_EXPORT = "daily_csv"
SIMULATED = "simulated_csv"
FEATURES = "features"

FIRST_REFRESH_DAYS = 7


def load_uploads(lines: DataFrame, folder: str) -> JobResult:
    """Validate uploaded lines, write the valid ones as typed rows and quarantine the rest."""
    parsed = materialize(history_csv.parse_lines(lines))
    is_valid = col("status") == history_csv.OK
    write_table(parsed.filter(is_valid).drop("line", "status"), folder, LOADED)
    invalid_lines = parsed.filter(~is_valid).select(
        "file_id", "file_name", "line_no", "status", "line"
    )
    write_table(invalid_lines, folder, QUARANTINE)
    rows = parsed.select("file_id", "line_no", "status", *schemas.HISTORY_DAY)
    counts = count_by_status(parsed, "status")
    valid_count = counts.pop(history_csv.OK, 0)
    return finish_job("History load", rows, ok_lines=valid_count, quarantined=counts)


def merge_uploads(existing: DataFrame, lines: DataFrame, folder: str) -> JobResult:
    """Upsert valid uploaded lines into a new copy of the history, one row per courier and day.

    The existing table is not modified, so an interrupted merge is safe to rerun. Inserted rows get
    ids above all existing ones, ordered by courier and date. This makes the output deterministic
    on any cluster, ready for the next merge or for training, where the ids seed the holdout split.
    """
    parsed = history_csv.parse_lines(lines)
    uploaded = materialize(
        parsed.filter(col("status") == history_csv.OK).drop("line", "status")
    )

    def quarantine_null_keys() -> int:
        null_key_rows = union_by_name(existing, uploaded).filter(~all_present(*DAY_KEY))
        return write_table(null_key_rows, folder, UNKEYED).count()

    def merge() -> DataFrame:
        merged = _assign_record_ids(upsert_days(existing, uploaded), existing, uploaded)
        return write_table(merged, folder, MERGED).select(
            *schemas.HISTORY_DAY, "outcome"
        )

    null_key_count, rows = run_concurrently(
        existing.sparkSession, quarantine_null_keys, merge
    )
    return finish_job(
        "History merge",
        rows,
        set_aside=null_key_count,
        **count_by_status(rows, "outcome"),
    )


def complete_from_feed(
    history: DataFrame, reports: DataFrame, profiles: DataFrame, folder: str
) -> JobResult:
    """Backfill missing days and values from the health feed and write the merged history.

    Values submitted by a team always take precedence. The result contains only the days covered by
    the feed, while the written history contains all days. Reports without a timestamp are quarantined.
    """
    feed_days = materialize(aggregate_feed_by_day(reports, profiles))
    backfilled = _assign_record_ids(
        backfill_history(history, feed_days), history, feed_days
    )
    untimed_reports = reports.filter(isnull("reported_at")).distinct()
    written, untimed_count = run_concurrently(
        history.sparkSession,
        lambda: write_table(backfilled, folder, MERGED),
        lambda: write_table(untimed_reports, folder, UNTIMED).count(),
    )
    rows = written.filter(isnotnull("outcome")).select(*schemas.HISTORY_DAY, "outcome")
    return finish_job(
        "History completion",
        rows,
        set_aside=untimed_count,
        **count_by_status(rows, "outcome"),
    )


def _assign_record_ids(
    days: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Fill each null ``record_id`` with the max existing id plus the row's rank among incoming keys."""
    max_id = existing.agg(or_else(F.max("record_id"), 0)).scalar()
    ranked_keys = number_rows(
        incoming.select(*DAY_KEY).dropna().distinct(), [], DAY_KEY, "place"
    )
    return (
        days.join(ranked_keys, list(DAY_KEY), "left")
        .withColumn("record_id", coalesce("record_id", max_id + col("place")))
        .select(*days.columns)
    )


def export_labelled(
    history: DataFrame, folder: str, byte_order_mark: bool = False
) -> JobResult:
    """Export the history with rule-based labels as training files, ordered by courier and date.

    Line breaks in ``career``, the only remaining free-text column, are replaced with spaces.
    """
    path = prepare_overwrite_path(history, folder, EXPORT)
    (
        label_days(history.orderBy(*map(asc_nulls_last, (*DAY_KEY, "record_id"))))
        .withColumn("career", translate("career", "\r\n", "  "))
        .select(history_csv.csv_export_columns(byte_order_mark))
        .write.csv(path, mode="overwrite", **history_csv.CSV_OPTIONS)
    )
    read_back = history_csv.read_training_csv(history.sparkSession, path)
    # Counting every column makes Spark parse each value; a bare count would only count lines.
    exported_count, *_ = read_back.agg(
        count("*"), *map(count, read_back.columns)
    ).first()
    if exported_count != (expected_count := history.count()):
        raise RuntimeError(
            f"{path} holds {exported_count} rows instead of {expected_count}"
        )
    return finish_job("History export", label_days(history), exported=exported_count)


def export_by_date(days: DataFrame, folder: str) -> JobResult:
    """Export dated history for spreadsheets: one file per date, ordered by courier."""
    path = prepare_overwrite_path(days, folder, DAILY_EXPORT)
    dtypes = schemas.HISTORY_DAY.items()
    write_file_per_key(
        days,
        path,
        key="work_date",
        order="driver_id",
        fields=[
            null_if_empty(name).alias(name) if dtype == "string" else name
            for name, dtype in dtypes
        ],
        file_name="history.csv",
        head=f"{history_csv.HEADER_LINE}\n".encode("utf-8-sig"),
        options=history_csv.CSV_OPTIONS | {"header": False, "lineSep": "\n"},
    )
    records = history_csv.read_daily_records(days.sparkSession, path)
    file_count, exported_count = records.agg(
        count_if(isnull("driver_id")), count("driver_id")
    ).first()
    return finish_job(
        "Spreadsheet export", records, files=file_count, exported=exported_count
    )


def export_simulated(
    roster: DataFrame, folder: str, days: int = DAYS, start: datetime.date = START
) -> JobResult:
    """Write simulated history for the rostered couriers as training files."""
    simulated = materialize(simulate_days(roster, days, start))
    simulated.select(history_csv.csv_export_columns(byte_order_mark=True)).write.csv(
        prepare_overwrite_path(roster, folder, SIMULATED),
        mode="overwrite",
        **history_csv.CSV_OPTIONS,
    )
    return finish_job("History simulation", simulated, exported=simulated.count())


def feature_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the feature table. Each version is a date ordinal and covers all rows received before it."""
    return VersionedTable(
        spark, f"{folder}/{FEATURES}", schemas.ddl(FEATURE_TABLE), ["record_id"]
    )


def refresh_features(history: DataFrame, folder: str) -> JobResult:
    """Upsert the feature rows added or changed by history received since the last refresh.

    If the table does not exist, it is first bootstrapped from all rows except those received in
    the last week. Rerunning with the same latest received date overwrites that version.
    """
    table = feature_table(history.sparkSession, folder)
    received_date = col("received_at").cast("date")
    target_version = (
        history.agg(F.max(received_date)).first()[0] or datetime.date(1970, 1, 1)
    ).toordinal()
    prior_versions = [
        version for version in table.versions() if version < target_version
    ]
    base_version = max(prior_versions, default=target_version - FIRST_REFRESH_DAYS + 1)
    is_new = received_date >= datetime.date.fromordinal(base_version)
    if not prior_versions:
        table.write(feature_dataset(history.filter(~is_new)), base_version)
    upserts = materialize(
        compute_feature_upserts(history, is_new, table.read(before=target_version))
    )
    table.write(upserts, target_version)
    return finish_job("Feature refresh", upserts, **count_by_status(upserts, "outcome"))
