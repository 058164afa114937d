"""The log of create and assign requests and their responses. It may contain duplicate receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from loadline.functions import json_values as json
from loadline.functions.basics import all_present, is_accepted

_RESPONSE_SCHEMA = "statusCode string, message string"


def parse_response_body(receipts: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``status_code`` and ``message``, normalizing 200 to "200"."""
    response = when(json.is_object("body"), json.parse("body", _RESPONSE_SCHEMA))
    fields = {"status_code": col("answer.statusCode"), "message": col("answer.message")}
    normalized = {
        name: coalesce(json.as_text(x), json.as_digits(x)) for name, x in fields.items()
    }
    return (
        receipts.withColumn("answer", response)
        .withColumns(normalized)
        .drop("answer", "body")
    )


def filter_create_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter((col("endpoint") == "create") & isnotnull("row_id"))


def get_created_row_ids(receipts: DataFrame) -> DataFrame:
    """Return the distinct ``row_id`` values of staged rows that the service accepted."""
    return (
        filter_create_receipts(receipts)
        .filter(is_accepted())
        .select("row_id")
        .distinct()
    )


def filter_assign_receipts(receipts: DataFrame) -> DataFrame:
    is_complete = all_present("plan_date", "product_id", "driver_id")
    return receipts.filter((col("endpoint") == "assign") & is_complete)


def accepted_assignments(receipts: DataFrame) -> DataFrame:
    return filter_assign_receipts(receipts).filter(is_accepted())


def latest_plan_pairs(receipts: DataFrame) -> DataFrame:
    """Return distinct accepted (product_id, driver_id) pairs for the latest plan with requests."""
    latest_plan_date = receipts.filter(col("endpoint") == "assign").agg(
        F.max("plan_date")
    )
    return (
        accepted_assignments(receipts)
        .filter(col("plan_date") == latest_plan_date.scalar())
        .select("product_id", "driver_id")
        .distinct()
    )
