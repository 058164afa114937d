"""District pools: per-district FIFO queues of unassigned parcels.

When several independent plans are computed together, ``scope`` lists the key columns that identify
each plan, such as a depot run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, posexplode, sequence

from loadline.functions.districts import DistrictRule, district_of
from loadline.operators.ordered import number_rows


def with_district(products: DataFrame, rule: DistrictRule = district_of) -> DataFrame:
    return products.withColumn("district", rule("address"))


def select_waiting_parcels(
    products: DataFrame, rule: DistrictRule = district_of, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the parcel columns needed for planning: sequence number, id and district."""
    return with_district(products, rule).select(
        *scope, "product_seq", "product_id", "district"
    )


def compute_pool_sizes(parcels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return parcels.groupBy(*scope, "district").agg(count("*").alias("pool_size"))


def with_slot(parcels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``slot``, the parcel's 1-based position in its district's queue."""
    return number_rows(parcels, [*scope, "district"], ["product_seq"], "slot")


def explode_districts(entries: DataFrame) -> DataFrame:
    """Return one row per entry and covered district; ``pref`` is 1 for the first choice."""
    exploded_df = entries.select("*", posexplode("districts").alias("pref", "district"))
    return exploded_df.withColumn("pref", col("pref") + 1).drop("districts")


def explode_claimed_slots(claims: DataFrame) -> DataFrame:
    """Explode each claim into one row per slot, from ``skipped + 1`` to ``skipped + parcels``."""
    slots = sequence(col("skipped") + 1, col("skipped") + col("parcels"))
    return claims.withColumn("slot", explode(slots))


def join_parcels_to_slots(
    slots: DataFrame, parcels: DataFrame, scope: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join parcels to slot rows. Including the slot in the join key avoids skew on large pools.

    Spark estimates exploded claims at their pre-explode size, so the merge hint prevents a broadcast.
    """
    return with_slot(parcels, scope).join(
        slots.hint("merge"), ["slot", *scope, "district"], how
    )


def assign_parcels(
    claims: DataFrame, parcels: DataFrame, scope: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join each claimed parcel to its claim. Use ``how="left"`` to include unclaimed parcels."""
    return join_parcels_to_slots(explode_claimed_slots(claims), parcels, scope, how)
