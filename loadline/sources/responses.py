"""Parse rosters, profiles, health and parcels from the raw API responses of planning runs.

Each run covers one depot. Requests may be retried, so a request's effective response is the one
with the highest ``response_id``. The parsers take ``usable_responses``: effective responses already
known to be usable, as returned by ``get_usable_responses`` or ``get_responses_for_runs``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from loadline import schemas
from loadline.frames import union_by_name
from loadline.functions import json_values as json
from loadline.functions.basics import (
    with_pushdown_barrier,
    is_accepted,
    names_where,
    or_else,
)
from loadline.functions.health import HEALTH_DEFAULTS, has_health
from loadline.operators.ordered import get_latest_per_key, with_exclusive_prefix_sum
from loadline.operators.skew import SLICE_COLUMN
from loadline.session import parallelism, slice_rows

# Maps each endpoint to the column that identifies its requests within a run.
ENDPOINTS = {
    "roster": "page_no",
    "profile": "driver_id",
    "health": "driver_id",
    "products": None,
}
EMPTY_IF_NOT_FOUND = ("health", "products")
_PAGE_SIZE = 50

# Maps column names to JSON keys where the two differ.
_JSON_KEYS = {
    "driver_id": "driverId",
    "product_id": "productId",
    "work_duration_minutes": "workDurationMinutes",
    "heart_rate": "heartRate",
    "condition_status": "conditionStatus",
}

_LISTING_COLUMNS = {
    "driver_id": "bigint",
    "career": "string",
    "regions": "array<string>",
    "residence": "string",
}
_PARCEL_COLUMNS = {"product_id": "bigint", "address": "string"}


def _json_key(name: str) -> str:
    return _JSON_KEYS.get(name, name)


def _record_schema(columns: dict[str, str]) -> str:
    return f"struct<{schemas.ddl(dict.fromkeys(map(_json_key, columns), 'string'))}>"


def _record_values(columns: dict[str, str]) -> list[Column]:
    """Extract typed columns from the parsed ``record``."""
    return [
        json.as_type(col("record")[_json_key(name)], dtype).alias(name)
        for name, dtype in columns.items()
    ]


def _parse_element(columns: dict[str, str]) -> Column:
    """Parse one array element in isolation so that other, malformed elements cannot affect it."""
    return with_pushdown_barrier(json.as_record(col("record"), _record_schema(columns)))


def _has_key(name: str) -> Column:
    """Check whether the parsed ``record`` has a key, even with a null or wrongly typed value."""
    return isnotnull(col("record")[_json_key(name)])


def _parse_data(schema: str) -> Column:
    """Parse the response envelope's ``data`` field, returning null unless the request succeeded."""
    return when(is_accepted(), json.parse("body", f"data {schema}")["data"])


def _is_usable() -> Column:
    is_empty_result = (col("http_status") == 404) & col("endpoint").isin(
        *EMPTY_IF_NOT_FOUND
    )
    return when(is_accepted(), json.is_object("body")).otherwise(is_empty_result)


def _is_request(endpoint: str) -> Column:
    key_column = ENDPOINTS[endpoint]
    matches = col("endpoint") == endpoint
    return matches & isnotnull(key_column) if key_column else matches


def _filter_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(col("endpoint") == endpoint)


def get_usable_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's effective responses, excluding unusable ones."""
    request_key = [name for name in ("run_id", ENDPOINTS[endpoint]) if name]
    endpoint_responses = responses.filter(_is_request(endpoint)).select(
        *request_key, "response_id", "endpoint", "http_status", "body"
    )
    return get_latest_per_key(endpoint_responses, request_key, ["response_id"]).filter(
        _is_usable()
    )


def get_effective_responses(responses: DataFrame) -> DataFrame:
    """Return the effective response for each request, with a ``usable`` flag.

    Bodies are validated before the shuffle, and only unusable ones are retained, for diagnostics.
    """
    is_page = _is_request("roster")
    is_courier_request = _is_request("profile") | _is_request("health")
    total_pages = json.as_integer(
        _parse_data("struct<totalPages string>")["totalPages"]
    )
    validated = (
        responses.filter(is_page | is_courier_request | _is_request("products"))
        .withColumn("usable", _is_usable())
        .select(
            "run_id",
            "endpoint",
            when(is_page, col("page_no")).alias("page_no"),
            when(is_courier_request, col("driver_id")).alias("driver_id"),
            "response_id",
            "http_status",
            "usable",
            when(is_page, or_else(total_pages, 1)).alias("total_pages"),
            when(~col("usable"), col("body")).alias("body"),
        )
    )
    return get_latest_per_key(
        validated, ["run_id", "endpoint", "page_no", "driver_id"], ["response_id"]
    )


def get_responses_for_runs(
    responses: DataFrame, effective_responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Select the given runs' usable effective responses by ID, without revalidating them."""
    selected = effective_responses.filter("usable").join(runs, "run_id", "semi")
    return responses.join(selected, "response_id", "semi")


def validate_runs(responses: DataFrame, effective_responses: DataFrame) -> DataFrame:
    """Return one row per run, flagged ``ok`` if no request failed and its roster is complete."""
    counts = (
        union_by_name(
            effective_responses.select("run_id", "usable"), responses.select("run_id")
        )
        .groupBy("run_id")
        .agg(
            count("usable").alias("requests"), count_if(~col("usable")).alias("failed")
        )
    )
    is_valid = (col("failed") == 0) & isnotnull("last_page")
    return counts.join(
        find_last_pages(effective_responses), "run_id", "left"
    ).withColumn("ok", is_valid)


def find_last_pages(effective_responses: DataFrame) -> DataFrame:
    """For each run with a complete roster, find the first page where ``page_no >= total_pages``.

    Pagination starts at page 1 and stops at the first page that is marked as last or has no usable
    successor. Each page emits a marker for its predecessor, so aggregations can find the stopping
    page without a sort.
    """
    page = col("page_no")
    page_markers = array(
        struct(page.alias("page_no"), (page >= col("total_pages")).alias("is_last")),
        struct((page - 1).alias("page_no"), lit(None).cast("boolean").alias("is_last")),
    )
    ends_pagination = col("is_last") | ~col("has_successor")
    return (
        effective_responses.filter(col("usable") & (page >= 1))
        .select("run_id", inline(page_markers))
        .groupBy("run_id", "page_no")
        .agg(
            F.max("is_last").alias("is_last"),
            F.max(isnull("is_last")).alias("has_successor"),
        )
        .groupBy("run_id")
        .agg(
            F.max(page == 0).alias("has_first_page"),
            F.min(when(ends_pagination, page)).alias("reading_ends"),
            F.min(when(col("is_last"), page)).alias("last_page"),
        )
        .filter(col("has_first_page") & (col("reading_ends") == col("last_page")))
        .select("run_id", "last_page")
    )


def parse_rosters(usable_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the given runs' roster listings up to ``last_page``, numbered from 1 in each run."""
    # Join and number each run in slices of pages to reduce skew from the largest depot.
    pages_per_slice = math.ceil(slice_rows(usable_responses.sparkSession) / _PAGE_SIZE)
    slices = sequence(lit(0), floor(col("last_page") / pages_per_slice))
    run_slices = runs.select("run_id", "last_page", explode(slices).alias(SLICE_COLUMN))
    listings = _parse_data("struct<data array<string>>")["data"]
    pages = (
        _filter_endpoint(usable_responses, "roster")
        .withColumn(SLICE_COLUMN, floor(col("page_no") / pages_per_slice))
        .join(run_slices, ["run_id", SLICE_COLUMN])
        .filter(col("page_no").between(1, col("last_page")))
        .select(
            "run_id",
            SLICE_COLUMN,
            "page_no",
            coalesce(listings, array()).alias("listings"),
        )
    )
    return (
        with_exclusive_prefix_sum(
            pages, ["run_id"], ["page_no"], size("listings"), "before"
        )
        .select(
            "run_id",
            "page_no",
            "before",
            posexplode("listings").alias("index", "record"),
        )
        .withColumn("record", _parse_element(_LISTING_COLUMNS))
        .select(
            "run_id",
            (col("before") + col("index") + 1).alias("roster_seq"),
            "page_no",
            *_record_values(_LISTING_COLUMNS),
        )
    )


def _parse_profile_records(responses: DataFrame) -> DataFrame:
    present_fields = names_where({name: _has_key(name) for name in schemas.PROFILE})
    return responses.withColumn(
        "record", _parse_data(_record_schema(schemas.PROFILE))
    ).select(
        "run_id",
        "driver_id",
        "response_id",
        when(isnotnull("record"), present_fields).alias("stated"),
        *_record_values(schemas.PROFILE),
    )


def parse_profiles(usable_responses: DataFrame) -> DataFrame:
    """Parse each run's profiles. ``stated`` lists the fields present in the JSON, even if null."""
    return _parse_profile_records(_filter_endpoint(usable_responses, "profile")).drop(
        "response_id"
    )


def get_latest_profiles(responses: DataFrame) -> DataFrame:
    """Return the latest profile for each courier across all runs."""
    profiles = _parse_profile_records(
        responses.filter(_is_request("profile") & _is_usable())
    )
    return get_latest_per_key(
        profiles.filter(isnotnull("stated")), ["driver_id"], ["response_id"]
    )


def health_snapshots(usable_responses: DataFrame) -> DataFrame:
    """Parse each run's health snapshots with defaults, keeping explicitly null survey answers."""
    filled_columns = {
        name: (
            when(_has_key(name), col(name)).otherwise(default)
            if name in schemas.SURVEY_ANSWERS
            else or_else(name, default)
        )
        for name, default in HEALTH_DEFAULTS.items()
    }
    return (
        _filter_endpoint(usable_responses, "health")
        .withColumn("record", _parse_data(_record_schema(schemas.HEALTH)))
        .select("run_id", "driver_id", "record", *_record_values(schemas.HEALTH))
        .withColumns({"has_health": has_health(), **filled_columns})
        .select("run_id", "driver_id", "has_health", *schemas.HEALTH)
    )


def parse_parcel_lists(usable_responses: DataFrame) -> DataFrame:
    """Parse each run's unassigned parcels, numbered from 1 in response order.

    Elements are repartitioned so that a large depot's parcels are not parsed by a single task.
    """
    spark = usable_responses.sparkSession
    num_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        _filter_endpoint(usable_responses, "products")
        .select(
            "run_id", posexplode(_parse_data("array<string>")).alias("index", "record")
        )
        .repartition(num_partitions, "run_id", "index")
        .withColumn("record", _parse_element(_PARCEL_COLUMNS))
        .select(
            "run_id",
            (col("index") + 1).cast("bigint").alias("product_seq"),
            *_record_values(_PARCEL_COLUMNS),
        )
    )
