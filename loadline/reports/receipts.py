"""Reports that reconcile API receipts with planned, staged and delivered parcels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from loadline import schemas
from loadline.frames import union_by_name
from loadline.functions.basics import is_accepted, or_else
from loadline.functions.capacity import safety_limit
from loadline.operators.history import deduplicate_courier_days, latest_work_date
from loadline.operators.pools import explode_districts
from loadline.operators.skew import salted_join
from loadline.sources.receipts import (
    accepted_assignments,
    filter_assign_receipts,
    get_created_row_ids,
    parse_response_body,
)
from loadline.workspace import materialize


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Count API responses by endpoint, date, status code and message.

    Most response bodies are duplicates, so they are pre-aggregated and parsed once per group.
    """
    group_keys = ("endpoint", "sent_date", "http_status")
    counts_by_body = (
        receipts.select("receipt_id", "endpoint", "http_status", "body", "sent_at")
        .distinct()
        .withColumn("sent_date", col("sent_at").cast("date"))
        .groupBy(*group_keys, "body")
        .agg(
            count("*").alias("receipts"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return (
        parse_response_body(counts_by_body)
        .groupBy(*group_keys, "status_code", "message")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def assigned_vs_delivered(receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile accepted assignments with reported deliveries per past plan date and courier."""
    past_assignments = accepted_assignments(receipts).filter(
        col("plan_date") <= latest_work_date(history).scalar()
    )
    assigned = past_assignments.groupBy("plan_date", "driver_id").agg(
        count_distinct("product_id").alias("assigned")
    )
    # Safe to broadcast: there is at most one row per calendar day.
    plan_dates = broadcast(
        past_assignments.select(col("plan_date").alias("work_date")).distinct()
    )
    reported = deduplicate_courier_days(
        history.join(plan_dates, "work_date", "semi"), "deliveries"
    )
    delivered = reported.select(
        col("work_date").alias("plan_date"),
        "driver_id",
        col("deliveries").alias("delivered"),
    )
    outcome = (
        when(isnull("delivered"), "unreported")
        .when(col("assigned") == 0, "unplanned")
        .when(col("delivered") < col("assigned"), "short")
        .when(col("delivered") > col("assigned"), "over")
        .otherwise("match")
    )
    return (
        assigned.join(delivered, ["plan_date", "driver_id"], "full")
        .withColumn("assigned", or_else("assigned", 0))
        .withColumn("outcome", outcome)
    )


def plan_compliance(
    assignments: DataFrame, entries: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Check accepted (product_id, driver_id) pairs against coverage and the safety limit."""
    parcel_districts = parcels.groupBy("product_id").agg(
        min_by("district", "product_seq").alias("district")
    )
    coverage = explode_districts(entries).select(
        "driver_id", "district", lit(True).alias("covered")
    )
    limits = entries.groupBy("driver_id").agg(
        safety_limit(F.sum("base")).alias("safety_limit")
    )
    is_unknown = isnull("district")
    count_conditions = {
        "accepted": lit(True),
        "unknown_parcels": is_unknown,
        "outside_districts": ~is_unknown & isnull("covered"),
    }
    is_compliant = (col("accepted") <= col("safety_limit")) & (
        col("unknown_parcels") + col("outside_districts") == 0
    )
    return (
        salted_join(assignments, parcel_districts, "product_id", spread_by="driver_id")
        .groupBy("driver_id", "district")
        .count()
        .join(coverage.distinct(), ["driver_id", "district"], "left")
        .groupBy("driver_id")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(limits, "driver_id", "left")
        .withColumn("safety_limit", or_else("safety_limit", 0))
        .withColumn("compliant", is_compliant)
    )


def double_assignments(receipts: DataFrame) -> DataFrame:
    """Find parcels accepted for multiple couriers in one plan, with the first courier assigned."""
    sort_key = struct("sent_at", "receipt_id", "driver_id")
    return (
        accepted_assignments(receipts)
        .groupBy("plan_date", "product_id")
        .agg(
            sort_array(collect_set("driver_id")).alias("driver_ids"),
            F.min(sort_key).alias("first"),
        )
        .filter(size("driver_ids") > 1)
        .select(
            "plan_date",
            "product_id",
            "driver_ids",
            col("first.driver_id").alias("first_driver_id"),
            col("first.sent_at").alias("first_sent_at"),
        )
    )


def unconfirmed_assignments(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Find unaccepted assign requests and label their parcels reassigned, waiting or untraced."""
    request_keys = ("plan_date", "product_id", "driver_id")
    requests = materialize(
        filter_assign_receipts(receipts)
        .select(*request_keys, "receipt_id", "http_status", "sent_at")
        .distinct()
        .groupBy(*request_keys)
        .agg(
            count("*").alias("attempts"),
            count_if(isnull("http_status")).alias("unanswered"),
            max_by("http_status", struct("sent_at", "receipt_id")).alias("last_status"),
            F.max("sent_at").alias("last_sent_at"),
            F.max(when(is_accepted(), col("plan_date"))).alias("accepted_for"),
        )
    )
    parcel_status = (
        union_by_name(requests, products.select("product_id", "product_seq"))
        .groupBy("product_id")
        .agg(
            F.max("accepted_for").alias("accepted_for"),
            count("product_seq").alias("listings"),
        )
    )
    outcome = (
        when(col("accepted_for") >= col("plan_date"), "reassigned")
        .when(col("listings") > 0, "waiting")
        .otherwise("untraced")
    )
    unconfirmed = requests.filter(isnull("accepted_for")).drop("accepted_for")
    joined = salted_join(
        unconfirmed, parcel_status, "product_id", spread_by="driver_id"
    )
    return joined.select(*unconfirmed.columns, outcome.alias("outcome"))


def find_duplicate_rows(staged: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find staged rows that duplicate an earlier row and flag parcels created more than once."""
    content_hash = unhex(sha2(to_json(array(*schemas.PARCEL)), 256))
    created_ids = get_created_row_ids(receipts).withColumn("created_id", col("row_id"))
    row_hashes = staged.select("row_id", "upload_id", content_hash.alias("content"))
    rows = materialize(row_hashes.join(created_ids, "row_id", "left"))
    duplicate_groups = (
        rows.groupBy("content")
        .agg(
            count("*").alias("members"),
            F.min("row_id").alias("first_row_id"),
            min_by("upload_id", "row_id").alias("first_upload_id"),
            F.min("created_id").alias("first_created_id"),
        )
        .filter(col("members") > 1)
    )
    return (
        salted_join(rows, duplicate_groups, "content", spread_by="row_id", how="inner")
        .filter(col("row_id") > col("first_row_id"))
        .select(
            "row_id",
            "upload_id",
            "first_row_id",
            (col("upload_id") == col("first_upload_id")).alias("same_upload"),
            or_else(col("created_id") > col("first_created_id"), False).alias(
                "created_twice"
            ),
        )
    )
