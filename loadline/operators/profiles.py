"""Upsert fetched profiles into the stored profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, isnull, lit, struct, when

from loadline import schemas


def merge_profiles(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per courier. Fields listed in ``stated`` are overwritten, even with null."""
    update_structs = updates.select(
        "driver_id", "stated", struct(*schemas.PROFILE).alias("update")
    )
    joined_df = existing.withColumn("is_stored", lit(True)).join(
        update_structs, "driver_id", "full"
    )
    merged_cols = (
        when(array_contains("stated", name), col("update")[name])
        .otherwise(col(name))
        .alias(name)
        for name in schemas.PROFILE
    )
    outcome = (
        when(isnull("is_stored"), "insert")
        .when(isnull("update"), "keep")
        .otherwise("update")
    )
    return joined_df.select("driver_id", *merged_cols, outcome.alias("outcome"))
