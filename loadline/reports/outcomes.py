"""Reports on plan outcomes by courier, parcel and district."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count_if,
    isnull,
    least,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from loadline.frames import union_by_name
from loadline.functions.basics import or_else
from loadline.operators.pools import explode_districts, with_slot
from loadline.operators.skew import salted_join
from loadline.workspace import materialize


def build_loading_lists(plan: DataFrame) -> DataFrame:
    """Collect each assigned entry's parcel IDs in pick order. List size is bounded by capacity."""
    picks = sort_array(collect_list(struct("pref", "slot", "product_id")))
    return (
        plan.groupBy("roster_seq", "driver_id", "capacity")
        .agg(picks.alias("picks"))
        .select(
            "roster_seq",
            "driver_id",
            "capacity",
            size("picks").alias("parcels"),
            size(array_distinct("picks.pref")).alias("districts_used"),
            (size("picks") / col("capacity")).alias("utilisation"),
            col("picks.product_id").alias("product_ids"),
        )
    )


def summarize_entry_outcomes(entries: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each roster entry's number of assigned ``parcels``, with a ``reason`` if it is 0."""
    parcel_counts = claims.groupBy("roster_seq").agg(F.sum("parcels").alias("parcels"))
    reason = when(size("districts") == 0, "no_district").when(
        isnull("parcels"), "no_product"
    )
    return entries.join(parcel_counts, "roster_seq", "left").select(
        "roster_seq",
        "driver_id",
        "capacity",
        "districts",
        or_else("parcels", 0).alias("parcels"),
        reason.alias("reason"),
    )


def explain_entries(
    scored: DataFrame, claims: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Explain each entry's load with its base capacity, both predictions and parcel count.

    Entries without a district are excluded from the plan, so their capacity is null.
    """
    join_keys = [*scope, "roster_seq"]
    has_district = size("districts") > 0
    parcel_counts = claims.groupBy(*join_keys).agg(
        F.sum("parcels").cast("int").alias("parcels")
    )
    min_capacity = least("base", "sequence_pred", "forest_pred")
    min_source = (
        when(col("base") == min_capacity, "base")
        .when(col("sequence_pred") == min_capacity, "sequence")
        .otherwise("forest")
    )
    outcome = when(~has_district, "no_district").when(isnull("parcels"), "no_product")
    return scored.join(parcel_counts, join_keys, "left").select(
        *join_keys,
        *("driver_id", "districts", "base", "has_health", "wish"),
        *(
            when(has_district, col(name)).alias(name)
            for name in ("forest_pred", "sequence_pred")
        ),
        when(has_district & col("has_health"), min_source).alias("lowest"),
        when(has_district, col("capacity")).alias("capacity"),
        or_else("parcels", 0).alias("parcels"),
        outcome.otherwise("assigned").alias("outcome"),
    )


def idle_entries(entries: DataFrame, claims: DataFrame) -> DataFrame:
    return (
        summarize_entry_outcomes(entries, claims)
        .filter(col("parcels") == 0)
        .drop("parcels")
    )


def _aggregate_by_district(
    entries: DataFrame, claims: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Sum coverage, assigned parcels and the columns of ``extra_dfs`` by district."""
    coverage = explode_districts(entries).select(
        "district",
        lit(1).alias("entries"),
        col("capacity").alias("covering_capacity"),
        when(col("pref") == 1, col("capacity")).alias("first_choice_capacity"),
    )
    combined = union_by_name(
        coverage,
        claims.select("district", col("parcels").alias("assigned")),
        *extra_dfs,
    )
    agg_exprs = (or_else(F.sum(name), 0).alias(name) for name in combined.columns[1:])
    return combined.groupBy("district").agg(*agg_exprs)


def find_unassigned_parcels(
    entries: DataFrame, claims: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return the parcels left unassigned, with the reason and their new queue position."""
    totals = materialize(
        _aggregate_by_district(entries, claims).select("district", "assigned")
    )
    return (
        salted_join(with_slot(parcels), totals, "district", spread_by="product_seq")
        .select(
            "product_seq",
            "product_id",
            "district",
            when(isnull("assigned"), "no_driver")
            .otherwise("no_capacity")
            .alias("reason"),
            (col("slot") - or_else("assigned", 0)).alias("next_slot"),
        )
        .filter(col("next_slot") > 0)
    )


def summarize_supply_and_demand(
    entries: DataFrame, claims: DataFrame, pools: DataFrame
) -> DataFrame:
    """Summarize parcel count, covering capacity and fill rate per district."""
    return _aggregate_by_district(entries, claims, pools).select(
        "district",
        col("pool_size").alias("parcels"),
        "entries",
        "covering_capacity",
        "first_choice_capacity",
        "assigned",
        (col("pool_size") - col("assigned")).alias("leftover"),
        try_divide("assigned", "pool_size").alias("fill_rate"),
    )


def compare_policies(
    entries: DataFrame, claims_by_policy: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare policies by parcels assigned, idle and full entries, and utilisation statistics."""
    entry_outcomes = union_by_name(
        *(
            summarize_entry_outcomes(entries, policy_claims).withColumn(
                "policy", lit(policy)
            )
            for policy, policy_claims in claims_by_policy.items()
        )
    )
    utilisation = try_divide("parcels", "capacity")
    return entry_outcomes.groupBy("policy").agg(
        F.sum("parcels").alias("assigned"),
        count_if(col("parcels") == 0).alias("idle_entries"),
        count_if(utilisation == 1).alias("full_entries"),
        avg(utilisation).alias("mean_utilisation"),
        stddev_pop(utilisation).alias("utilisation_std"),
    )
