"""Ingest new parcels and queue their create requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
)

from loadline import schemas
from loadline.frames import create_small_df, union_by_name
from loadline.functions.basics import is_accepted, or_else
from loadline.jobs.result import JobResult, finish_job
from loadline.operators.ordered import get_latest_per_key, number_rows
from loadline.session import run_concurrently
from loadline.sinks import outbox
from loadline.sinks.manifest import Snapshot
from loadline.sinks.tables import write_table
from loadline.sources import workbooks
from loadline.sources.receipts import filter_create_receipts
from loadline.workspace import materialize, materialize_all

REJECTED = "rejected_workbooks"
RETRIES = "retry_requests"

_EDITION_KEY = ["workbook_id", "edition"]
_FILE_STAMP_KEY = ["file_name", "stamp"]
_INDEX_SCHEMA = (
    "workbook_id bigint, edition string, file_name string, stamp string, status string, "
    "missing_columns array<string>, product_rows bigint, version string"
)


def load_workbooks(
    uploads: DataFrame,
    folder: str,
    trust_stamps: bool = True,
    as_corrections: bool = False,
) -> JobResult:
    """Queue one create request per sheet row of the listed uploads, skipping rows already queued.

    The outbox manifest indexes the loaded editions and is the only part of the outbox that a
    regular load reads. With ``trust_stamps``, a file is not read if its name, size and timestamp
    match a known edition. A file with a known name and content is not unzipped. Different content
    under an existing name is treated as a new workbook, and all its rows are queued. With
    ``as_corrections`` it is treated as a correction instead: only rows not queued by an earlier
    edition of that name are queued and returned.

    All new workbooks are validated before any request is written, and the requests and index are
    committed atomically, so a retry never queues duplicates. Rejected workbooks are quarantined with
    the reason and their missing columns. The result covers all listed files, old or new.
    """
    snapshot = Snapshot.open(uploads.sparkSession, folder)
    if snapshot.key == _EDITION_KEY:
        manifest = materialize(snapshot.manifest(among=uploads))
        last_seen = get_latest_per_key(manifest, ["file_name"], ["commit"]).filter(
            lit(trust_stamps)
        )
        unchanged = last_seen.join(uploads, _FILE_STAMP_KEY, "semi")
        editions = manifest.groupBy("file_name").agg(
            collect_set("edition").alias("known_editions")
        )
        uploads = uploads.join(unchanged, _FILE_STAMP_KEY, "anti").join(
            editions, "file_name", "left"
        )
    else:
        manifest = unchanged = create_small_df(uploads.sparkSession, _INDEX_SCHEMA)

    parsed = materialize(workbooks.open_uploads(uploads))
    scanned = parsed.filter(isnull("row_no")).join(
        uploads.select(*_FILE_STAMP_KEY), "file_name"
    )
    touched = scanned.select(*_EDITION_KEY, "stamp").join(
        manifest.drop("stamp", "commit"), _EDITION_KEY
    )
    new = scanned.filter(isnotnull("status")).select(
        *_EDITION_KEY, *_FILE_STAMP_KEY, *workbooks.VALIDATION_COLUMNS
    )
    parcels = workbooks.get_parcel_rows(parsed, "edition")
    if as_corrections and snapshot.key == _EDITION_KEY:
        parcels = _filter_unqueued(
            parcels, snapshot.read(outbox.REQUESTS, new.select("workbook_id"))
        )
    outputs = {
        outbox.REQUESTS: parcels.select(
            *_EDITION_KEY, "row_no", outbox.create_payload()
        )
    }
    existing = union_by_name(touched, unchanged)
    all_files = union_by_name(new, touched, unchanged)
    totals = all_files.agg(
        or_else(F.sum("product_rows"), 0),
        count_if(col("status") != workbooks.OK),
        count("version"),
    )
    committed, _, (request_count, rejected_count, skipped_count) = run_concurrently(
        uploads.sparkSession,
        lambda: snapshot.commit(union_by_name(new, touched), _EDITION_KEY, outputs),
        lambda: write_table(
            workbooks.get_rejected_workbooks(all_files), folder, REJECTED
        ),
        totals.first,
    )
    if skipped_count:
        parcels = union_by_name(
            parcels,
            outbox.parse_parcel_payload(snapshot.read(outbox.REQUESTS, among=existing)),
        )
    return finish_job(
        "Product load",
        parcels.drop("edition"),
        requests=request_count,
        new_requests=committed.written[outbox.REQUESTS],
        rejected_workbooks=rejected_count,
    )


def _filter_unqueued(parcels: DataFrame, prior_requests: DataFrame) -> DataFrame:
    """Return each workbook's parcels that are not in ``prior_requests``, ignoring row position.

    Identical rows are separate parcels: the n-th occurrence is new if fewer than n were queued.
    Joining on the occurrence number also avoids skew when a whole sheet repeats the same row.
    """
    content_key = ["workbook_id", "content"]
    hashed_dfs = materialize_all(
        parcels.withColumn("content", sha2(outbox.create_payload(), 256)),
        prior_requests.select(
            *_EDITION_KEY, "row_no", sha2("payload", 256).alias("content")
        ),
    )
    incoming, queued = (
        number_rows(df, content_key, ["row_no", "edition"], "nth") for df in hashed_dfs
    )
    return materialize(
        incoming.join(queued, [*content_key, "nth"], "anti").select(*parcels.columns)
    )


def resume_load(staged: DataFrame, receipts: DataFrame, folder: str) -> JobResult:
    """Queue the staged rows that were never accepted, overwriting the previous restart's queue."""
    attempt_stats = (
        filter_create_receipts(receipts)
        .select("row_id", "receipt_id", "sent_at", "http_status")
        .distinct()
        .groupBy("row_id")
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", struct("sent_at", "receipt_id")).alias("last_status"),
            bool_or(is_accepted()).alias("created"),
        )
    )
    pending = (
        staged.join(attempt_stats, "row_id", "left")
        .filter(~or_else("created", False))
        .withColumn("attempts", or_else("attempts", 0))
        .select("row_id", "upload_id", "attempts", "last_status", *schemas.PARCEL)
    )
    queued = write_table(pending.select("*", outbox.create_payload()), folder, RETRIES)
    return finish_job(
        "Resumed product load", queued.drop("payload"), requests=queued.count()
    )
