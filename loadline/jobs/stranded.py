"""Infer districts from postal codes for parcels that cannot be assigned to any courier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, when

from loadline.functions.basics import or_else
from loadline.functions.vocabulary import OTHER_DISTRICT
from loadline.jobs.result import JobResult, finish_job, count_by_status
from loadline.operators.pools import explode_districts, with_district
from loadline.operators.skew import salted_join
from loadline.session import run_concurrently
from loadline.sinks.tables import write_table
from loadline.workspace import materialize, materialize_all

RECOVERED = "recovered_parcels"
STRANDED = "stranded_parcels"


def recover_parcels(products: DataFrame, entries: DataFrame, folder: str) -> JobResult:
    """Try to recover parcels whose district is unknown or not covered by any roster entry.

    ``evidence`` counts the parcels with the same postal code and a known district. A district with
    a strict majority of them becomes the ``postal_district``, and ``votes`` is its count. If that
    district is covered, the parcel is recovered and written with both districts. The remaining
    parcels are written to a separate table with their addresses.
    """
    parcels, covered_districts = materialize_all(
        with_district(products).select(
            "product_seq", "product_id", "district", "postal_code"
        ),
        explode_districts(entries)
        .select("district", lit(True).alias("is_covered"))
        .distinct(),
    )
    has_district = col("district") != OTHER_DISTRICT
    unmatched, majority_districts = materialize_all(
        parcels.join(covered_districts.filter(has_district), "district", "anti"),
        _get_majority_districts(
            parcels.filter(has_district & (col("postal_code") != ""))
        ).join(
            covered_districts.withColumnRenamed("district", "postal_district"),
            "postal_district",
            "left",
        ),
    )
    outcome = when(isnull("votes"), "unresolved").when(col("is_covered"), "recovered")
    classified = materialize(
        salted_join(
            unmatched, majority_districts, "postal_code", spread_by="product_seq"
        ).select(
            *parcels.columns,
            or_else("evidence", 0).alias("evidence"),
            *("postal_district", "votes"),
            outcome.otherwise("no_driver").alias("outcome"),
        )
    )
    is_recovered = col("outcome") == "recovered"
    addresses = products.select("product_seq", "address")
    unrecovered = classified.filter(~is_recovered).join(addresses, "product_seq")
    counts, *_ = run_concurrently(
        products.sparkSession,
        lambda: count_by_status(classified, "outcome"),
        lambda: write_table(
            classified.filter(is_recovered).drop("outcome"), folder, RECOVERED
        ),
        lambda: write_table(unrecovered, folder, STRANDED),
    )
    return finish_job("Parcel recovery", classified, **counts)


def _get_majority_districts(parcels: DataFrame) -> DataFrame:
    """Return each postal code's parcel count (``evidence``) and strict-majority district, if any."""
    has_majority = 2 * F.max("count") > F.sum("count")
    return (
        parcels.groupBy("postal_code", "district")
        .count()
        .groupBy("postal_code")
        .agg(
            F.sum("count").alias("evidence"),
            when(has_majority, max_by("district", "count")).alias("postal_district"),
            when(has_majority, F.max("count")).alias("votes"),
        )
    )
