"""Reports on waiting parcels and courier coverage by district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from loadline.frames import union_by_name
from loadline.functions.basics import or_else
from loadline.functions.districts import whole_word_district
from loadline.functions.sketches import distinct_estimate, distinct_sketch
from loadline.operators.components import connected_components
from loadline.operators.maximum import compute_district_slack
from loadline.operators.pools import explode_districts, with_district
from loadline.operators.skew import salted_join
from loadline.workspace import materialize

BULK_DROP_ONE_IN = 1000


def district_pools(products: DataFrame) -> DataFrame:
    """Return each district's parcel count, first sequence number and oldest creation time."""
    return (
        with_district(products)
        .groupBy("district")
        .agg(
            count("*").alias("parcels"),
            F.min("product_seq").alias("first_product_seq"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def audit_district_parsing(products: DataFrame) -> DataFrame:
    """Count parcels by district under the service's parsing rule versus whole-word matching."""
    return (
        with_district(products)
        .groupBy("district", whole_word_district("address").alias("word_district"))
        .agg(
            count("*").alias("parcels"), F.min("product_seq").alias("first_product_seq")
        )
        .withColumn("differs", col("district") != col("word_district"))
    )


def estimate_district_stops(products: DataFrame) -> DataFrame:
    """Estimate the number of distinct buildings and doors per district."""
    # Sketches ignore empty strings, so hash first. Hashes ignore nulls, so check those explicitly.
    has_address = isnotnull("address")
    building_hash = xxhash64("address")
    door_hash = xxhash64("address", isnull("detail_address"), "detail_address")
    return (
        with_district(products)
        .groupBy("district")
        .agg(
            count("*").alias("parcels"),
            distinct_estimate(distinct_sketch(when(has_address, building_hash))).alias(
                "buildings"
            ),
            distinct_estimate(distinct_sketch(when(has_address, door_hash))).alias(
                "doors"
            ),
        )
    )


def find_frequent_addresses(
    products: DataFrame, one_in: int = BULK_DROP_ONE_IN
) -> DataFrame:
    """Return exact counts for addresses that receive at least ``1 / one_in`` of addressed parcels.

    A frequent-items sketch yields at most ``2 * one_in`` candidates, with no false negatives.
    Only the candidates are counted individually, so the long tail of addresses is never shuffled.
    """
    addresses = products.filter(col("address") != "").select("address")
    candidates = addresses.freqItems(["address"], support=0.5 / one_in).select(
        explode("address_freqItems").alias("candidate")
    )
    counts = materialize(
        addresses.join(
            broadcast(candidates), col("address") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("address"))
        .agg(count("*").alias("parcels"))
    )
    total = counts.agg(F.sum("parcels")).scalar()
    frequent = counts.filter(isnotnull("address") & (col("parcels") * one_in >= total))
    return with_district(frequent).select("address", "district", "parcels")


def list_entry_districts(entries: DataFrame, pools: DataFrame) -> DataFrame:
    """List each roster entry's districts with their preference rank and waiting parcel count."""
    return (
        salted_join(
            explode_districts(entries), pools, "district", spread_by="roster_seq"
        )
        .withColumn("pool_size", or_else("pool_size", 0))
        .select("roster_seq", "driver_id", "pref", "district", "pool_size")
    )


def coverage_zones(entries: DataFrame, pools: DataFrame) -> DataFrame:
    """Group districts into zones that share no roster entry and can be planned independently."""
    # Edges to each entry's first district give the same connected components as all-pairs edges.
    edges = materialize(
        explode_districts(entries.withColumn("hub", get("districts", 0)))
        .groupBy("district", "hub")
        .agg(
            count_if(col("pref") == 1).alias("entries"),
            F.sum(when(col("pref") == 1, col("capacity"))).alias("capacity"),
        )
    )
    components = connected_components(edges.select("district", "hub").toDF("a", "b"))
    districts = materialize(
        union_by_name(edges, pools.withColumnRenamed("pool_size", "parcels"))
        .groupBy("district")
        .agg(
            *(
                or_else(F.sum(name), 0).alias(name)
                for name in ("entries", "parcels", "capacity")
            )
        )
        .join(components.withColumnRenamed("node", "district"), "district", "left")
        .withColumn("component", coalesce("component", "district"))
    )
    zones = districts.groupBy("component").agg(
        F.min("district").alias("zone_name"),
        count("*").alias("zone_districts"),
        *(
            F.sum(name).alias(f"zone_{name}")
            for name in ("entries", "parcels", "capacity")
        ),
    )
    members = districts.select("component", "district")
    return salted_join(members, zones, "component", spread_by="district").drop(
        "component"
    )


def find_staffing_bottlenecks(entries: DataFrame, pools: DataFrame) -> DataFrame:
    """Classify districts as short, tight or spare under maximum assignment and report shortfalls.

    Short districts that share entries form a group. Every maximum assignment uses those entries'
    full capacity within the group, so its ``shortfall`` can only be met by adding couriers.
    """
    district_slack = compute_district_slack(entries, pools)
    # Uncovered districts default to short because none of their parcels can be assigned.
    status = when(or_else("is_short", True), "short").when(col("has_room"), "spare")
    districts = materialize(
        district_slack.join(pools, "district", "full").select(
            "district",
            or_else("pool_size", 0).alias("parcels"),
            status.otherwise("tight").alias("status"),
        )
    )
    short_districts = districts.filter(col("status") == "short")
    hub = F.min("district").over(Window.partitionBy("roster_seq"))
    edges = materialize(
        salted_join(
            explode_districts(entries),
            short_districts,
            "district",
            spread_by="roster_seq",
            how="semi",
        )
        .withColumn("hub", hub)
        .groupBy("district", "hub")
        .agg(
            F.sum(when(col("district") == col("hub"), col("capacity"))).alias(
                "capacity"
            )
        )
    )
    components = connected_components(edges.select("district", "hub").toDF("a", "b"))
    members = materialize(
        union_by_name(edges, short_districts)
        .groupBy("district")
        .agg(*(or_else(F.sum(name), 0).alias(name) for name in ("parcels", "capacity")))
        .join(components.withColumnRenamed("node", "district"), "district", "left")
        .withColumn("component", coalesce("component", "district"))
    )
    group_totals = members.groupBy("component").agg(
        F.min("district").alias("group_name"),
        F.sum("capacity").alias("group_capacity"),
        (F.sum("parcels") - F.sum("capacity")).alias("shortfall"),
    )
    district_groups = salted_join(
        members.select("component", "district"), group_totals, "component", "district"
    )
    return districts.join(district_groups.drop("component"), "district", "left")
