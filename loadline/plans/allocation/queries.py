"""Fleet-wide allocation plans using career-based capacities, and reports on their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from loadline.functions.districts import DistrictRule, district_of, whole_word_district
from loadline.functions.vocabulary import CONDITION_DANGER
from loadline.jobs.fleet_plan import (
    ASSIGNMENT_COLUMNS,
    day_after_backlog,
    read_fleet_entries,
    read_fleet_parcels,
    resume_plan,
)
from loadline.jobs.orders import queue_orders
from loadline.operators import allocation
from loadline.operators.amendment import amend, append_new_parcels
from loadline.operators.pools import compute_pool_sizes, select_waiting_parcels
from loadline.reports import districts, outcomes
from loadline.sinks import outbox
from loadline.sources.tables import Tables
from loadline.workspace import materialize, materialize_all, scratch_path

_PARCEL_COLUMNS = ("product_seq", "product_id", "district")
_ASSIGNMENT_COLUMNS = (*_PARCEL_COLUMNS, "slot", "roster_seq", "driver_id")


def _load_entries_and_parcels(
    spark: SparkSession, data_dir: str, rule: DistrictRule = district_of
) -> list[DataFrame]:
    """Load and materialize the entries and parcels, so that each address is parsed only once."""
    tables = Tables(spark, data_dir)
    entries = allocation.with_base_capacity(read_fleet_entries(tables, rule))
    return materialize_all(entries, read_fleet_parcels(tables, rule))


def _read_couriers_in_danger(spark: SparkSession, data_dir: str) -> DataFrame:
    health = Tables(spark, data_dir).read("driver_health")
    return health.filter(col("condition_status") == CONDITION_DANGER)


def capacity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate parcels in roster order, district by district, up to career-based capacity."""
    return allocation.plan(*_load_entries_and_parcels(spark, data_dir)).select(
        *_ASSIGNMENT_COLUMNS, "pref"
    )


def whole_word_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate in roster order, parsing districts as whole words rather than up to the first 구."""
    inputs = _load_entries_and_parcels(spark, data_dir, whole_word_district)
    return allocation.plan(*inputs).select(*_ASSIGNMENT_COLUMNS, "pref")


def first_district_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate parcels with each entry restricted to its first district."""
    return allocation.allocate_first_district(
        *_load_entries_and_parcels(spark, data_dir)
    ).select(*ASSIGNMENT_COLUMNS, "pick_no")


def optimal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate as many parcels as coverage and capacity constraints allow."""
    return allocation.plan(
        *_load_entries_and_parcels(spark, data_dir), allocation.largest_claims
    ).select(*_ASSIGNMENT_COLUMNS)


def round_robin_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate parcels round-robin, one per entry per round."""
    plan = allocation.plan(
        *_load_entries_and_parcels(spark, data_dir), allocation.round_robin_claims
    )
    return plan.select(*ASSIGNMENT_COLUMNS, col("lap").alias("round_no"))


def multi_day_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign waiting parcels a courier and a dispatch day in the coming week."""
    plan = allocation.allocate_over_days(*_load_entries_and_parcels(spark, data_dir))
    return plan.select(*_PARCEL_COLUMNS, "day_no", "roster_seq", "driver_id")


def replan_after_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels whose assignment changes when couriers with danger status are removed."""
    return allocation.diff_plan_after_withdrawals(
        *_load_entries_and_parcels(spark, data_dir),
        _read_couriers_in_danger(spark, data_dir)
    ).select(
        *_PARCEL_COLUMNS,
        "old_roster_seq",
        "old_driver_id",
        "new_roster_seq",
        "new_driver_id",
        "outcome"
    )


def revised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the plan, republish without couriers with danger status, and return the request changes."""
    (entries, parcels), output_dir = _load_entries_and_parcels(
        spark, data_dir
    ), scratch_path(spark, "revised-plan")
    plan_date = day_after_backlog(Tables(spark, data_dir))
    for roster in entries, entries.join(
        _read_couriers_in_danger(spark, data_dir), "driver_id", "anti"
    ):
        plan = allocation.plan(materialize(roster), parcels)
        requests = plan.select("product_id", "driver_id", outbox.assignment_payload())
        published = outbox.replace_date(
            {outbox.REQUESTS: requests}, output_dir, plan_date
        )
    return published.changes(outbox.REQUESTS, since=1)


def amended_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amend the plan to remove couriers with danger status, preserving all other assignments."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    eligible_entries = materialize(
        entries.join(_read_couriers_in_danger(spark, data_dir), "driver_id", "anti")
    )
    return amend(eligible_entries, parcels, allocation.plan(entries, parcels)).plan()


def topped_up_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last day's parcels to a plan built before they arrived, preserving existing assignments."""
    (entries, parcels), tables = _load_entries_and_parcels(spark, data_dir), Tables(
        spark, data_dir
    )
    is_before_last_day = date_add(
        col("created_at").cast("date"), 1
    ) < day_after_backlog(tables)
    prior_parcels = materialize(
        select_waiting_parcels(
            tables.read("unassigned_products").filter(is_before_last_day)
        )
    )
    return amend(
        entries,
        append_new_parcels(prior_parcels, parcels),
        allocation.plan(entries, prior_parcels),
    ).plan()


def resume_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an interrupted plan's remaining assignments, without duplicates or exceeding capacity."""
    return resume_plan(
        Tables(spark, data_dir), scratch_path(spark, "resumed-plan")
    ).rows


def driver_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's loading list in pick order, with its capacity utilisation."""
    return outcomes.build_loading_lists(
        allocation.plan(*_load_entries_and_parcels(spark, data_dir))
    )


def assign_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the loading lists to numbered assignment requests, one per parcel id."""
    return queue_orders(
        driver_loads(spark, data_dir), scratch_path(spark, "orders")
    ).rows


def idle_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries with no assigned parcels and the reason for each."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    return outcomes.idle_entries(
        entries, allocation.roster_order_claims(entries, parcels)
    )


def leftover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unassigned parcels and the reason for each."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    claims = allocation.roster_order_claims(entries, parcels)
    return outcomes.find_unassigned_parcels(entries, claims, parcels)


def district_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize supply and demand per district: parcels, covering capacity and outcome."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    claims = allocation.roster_order_claims(entries, parcels)
    return outcomes.summarize_supply_and_demand(
        entries, claims, compute_pool_sizes(parcels)
    )


def staffing_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district groups whose backlog no plan can clear, with their capacity shortfall."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    return districts.find_staffing_bottlenecks(entries, compute_pool_sizes(parcels))


def allocation_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies by how much of today's backlog they clear and how evenly they load the fleet."""
    entries, parcels = _load_entries_and_parcels(spark, data_dir)
    claims_by_policy = {
        name: policy(entries, parcels) for name, policy in allocation.POLICIES.items()
    }
    return outcomes.compare_policies(entries, claims_by_policy)
