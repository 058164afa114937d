"""Allocation plans checked against brute force, for single-block and multi-block rosters."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loadline.frames import create_small_df
from loadline.functions.districts import whole_word_district
from loadline.jobs.fleet_plan import read_fleet_entries, read_fleet_parcels
from loadline.operators import allocation, maximum
from loadline.operators.blocks import BLOCK_COLUMN, Blocks, partition_into_blocks
from loadline.operators.bookings import Bookings
from loadline.operators.pools import assign_parcels, compute_pool_sizes
from loadline.plans.allocation import queries
from loadline.plans.catalog import load_sql
from loadline.reports.districts import find_staffing_bottlenecks
from loadline.session import BLOCK_ENTRIES, SLICE_ROWS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
)

ENTRY_SCHEMA = "run_id int, roster_seq bigint, driver_id bigint, capacity int, districts array<string>"
PARCEL_SCHEMA = "run_id int, product_seq bigint, product_id bigint, district string"


def fleet(
    roster: list[tuple[int, list[str]]], pool_sizes: dict[str, int], run_id: int = 0
) -> tuple:
    entries = [
        dict(
            run_id=run_id,
            roster_seq=3 * n,
            driver_id=n % 7,
            capacity=capacity,
            districts=names,
        )
        for n, (capacity, names) in enumerate(roster)
    ]
    districts = list(Counter(pool_sizes).elements())
    random.Random(0).shuffle(districts)
    parcels = [
        {
            "run_id": run_id,
            "product_seq": 2 * n,
            "product_id": n // 2,
            "district": district,
        }
        for n, district in enumerate(districts)
    ]
    return entries, parcels


def random_fleet(seed: int, size: int) -> tuple:
    rng = random.Random(seed)
    names = list("abcdefghijkl")
    roster = [
        (rng.randrange(8), rng.sample(names, rng.randrange(4))) for _ in range(size)
    ]
    return fleet(
        roster, {name: rng.randrange(size // 2 + 2) for name in names[1:]}, run_id=seed
    )


def make_input_dfs(spark, entries: list[dict], parcels: list[dict]) -> tuple:
    return create_small_df(spark, ENTRY_SCHEMA, entries), create_small_df(
        spark, PARCEL_SCHEMA, parcels
    )


@pytest.fixture(params=[12, 100_000], ids=["divided", "whole"])
def block_entries(request, spark):
    with settings(spark, {BLOCK_ENTRIES: request.param}):
        yield request.param


def test_skewed_depots_are_planned_independently(spark, block_entries):
    depots = {
        seed: random_fleet(seed, size) for seed, size in enumerate([70, 30, *[4] * 20])
    }
    entries, parcels = (sum(parts, []) for parts in zip(*depots.values()))
    entries, parcels = make_input_dfs(spark, entries, parcels)
    claims = allocation.roster_order_claims(entries, parcels, scope=["run_id"])
    plan = assign_parcels(claims, parcels, scope=["run_id"])
    assert collect_sorted_tuples(plan, "run_id", "product_seq", "roster_seq") == sorted(
        (run_id, *pair)
        for run_id, depot in depots.items()
        for pair in brute_force.allocate_in_roster_order(*depot).items()
    )


def test_shortage_propagates_along_district_chain(spark, block_entries):
    roster = [(2, ["0"]), *((2, [str(n), str(n + 1)]) for n in range(40))]
    entries, parcels = fleet(roster, {str(n): 2 for n in range(41)})
    plan = allocation.plan(*make_input_dfs(spark, entries, parcels))
    expected = brute_force.allocate_in_roster_order(entries, parcels)
    assert dict(collect_sorted_tuples(plan, "product_seq", "roster_seq")) == expected


@pytest.fixture
def replays(monkeypatch) -> list[set[tuple]]:
    """Record the (run_id, block) pairs replayed in each pass over the roster."""
    replayed_blocks = []
    original_replay = Blocks.replay

    def replay_spy(blocks: Blocks, ledger):
        replayed_blocks.append(
            set(collect_sorted_tuples(ledger, "run_id", BLOCK_COLUMN))
        )
        return original_replay(blocks, ledger)

    monkeypatch.setattr(Blocks, "replay", replay_spy)
    return replayed_blocks


def test_converged_blocks_and_small_depots_are_not_replayed(spark, replays):
    # Only entry 25 is wrong after the first pass: it claims the parcel in b, entry 1's fallback.
    roster = [(1, ["plenty"])] * 60
    roster[0], roster[1], roster[25] = (1, ["a"]), (1, ["a", "b"]), (1, ["b", "plenty"])
    depots = [
        fleet(roster, {"a": 1, "b": 1, "plenty": 100}, run_id=0),
        fleet([(1, ["plenty"])] * 60, {"plenty": 30}, run_id=1),
        *(random_fleet(run_id, 4) for run_id in (2, 3)),
    ]
    entries, parcels = make_input_dfs(
        spark, *(sum(parts, []) for parts in zip(*depots))
    )
    with settings(spark, {BLOCK_ENTRIES: 20}):
        claims = allocation.roster_order_claims(entries, parcels, ["run_id"])
    assert replays == [
        {(run_id, block) for run_id in (0, 1) for block in range(6)},
        {(0, 2)},
    ]
    assert collect_sorted_tuples(
        assign_parcels(claims, parcels, ["run_id"]),
        "run_id",
        "product_seq",
        "roster_seq",
    ) == [
        (run_id, *pair)
        for run_id, depot in enumerate(depots)
        for pair in sorted(brute_force.allocate_in_roster_order(*depot).items())
    ]


def test_block_sizes_stay_within_tolerance_of_limit(spark):
    entries, _ = make_input_dfs(spark, *random_fleet(1, 900))
    with settings(spark, {BLOCK_ENTRIES: 40}):
        blocks = partition_into_blocks(entries.withColumn("laps", lit(1)))
    assert blocks.ranges > 1
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                blocks.entries.groupBy(BLOCK_COLUMN).count()
            )
        )
        <= 60
    )


def test_medium_roster_is_partitioned_across_cores(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    entries = spark.range(3000).select(
        col("id").alias("roster_seq"), lit(1).alias("laps")
    )
    assert (
        partition_into_blocks(entries).entries.select(BLOCK_COLUMN).distinct().count()
        == 3
    )


@pytest.mark.parametrize(
    "query", [queries.round_robin_allocation, queries.multi_day_allocation]
)
def test_multi_round_allocation_matches_sql_across_blocks(spark, sample_dir, query):
    with settings(spark, {BLOCK_ENTRIES: 6}):
        plan = query(spark, str(sample_dir))
    assert_same_rows(plan, run_sql(load_sql(query.__name__), sample_dir))


def test_whole_word_districts_apply_to_parcels_and_homes(odd):
    entries = records(
        allocation.with_base_capacity(read_fleet_entries(odd, whole_word_district))
    )
    parcels = records(read_fleet_parcels(odd, whole_word_district))
    expected = brute_force.allocate_in_roster_order(entries, parcels)
    plan = queries.whole_word_allocation(odd.spark, odd.folder)
    assert dict(collect_sorted_tuples(plan, "product_seq", "roster_seq")) == expected


def assert_maximum_plan(
    plan: list[dict], entries: list[dict], parcels: list[dict]
) -> None:
    brute_force.assert_valid_plan(plan, entries)
    assert len(plan) == brute_force.max_matching_size(
        entries, Counter(p["district"] for p in parcels)
    )
    assigned_counts = Counter(row["district"] for row in plan)
    assert all(row["slot"] <= assigned_counts[row["district"]] for row in plan)


def test_maximum_plan_is_independent_of_partitioning(spark):
    entries, parcels = random_fleet(3, 50)
    plan = allocation.plan(
        *make_input_dfs(spark, entries, parcels), allocation.largest_claims
    )
    assert_maximum_plan(records(plan), entries, parcels)
    with settings(spark, {BLOCK_ENTRIES: 12, SLICE_ROWS: 5}):
        partitioned_plan = allocation.plan(
            *make_input_dfs(spark, entries[::-1], parcels), allocation.largest_claims
        )
    assert collect_sorted_tuples(partitioned_plan) == collect_sorted_tuples(plan)


def test_maximum_plan_for_random_fleets_and_long_chain(spark):
    rng, roster, pool_sizes = random.Random(0), [], {}
    for zone in range(300):
        names = [f"{zone}/{number}" for number in range(7)]
        pool_sizes |= {name: rng.randrange(10) for name in names}
        for _ in range(rng.randrange(1, 15)):
            roster.append((rng.randint(1, 5), rng.sample(names, rng.randrange(4))))
    roster += [(2, ["0"]), *((2, [str(n), str(n + 1)]) for n in range(12))]
    entries, parcels = fleet(roster, pool_sizes | {str(n): 2 for n in range(13)})
    plan = allocation.plan(
        *make_input_dfs(spark, entries, parcels), allocation.largest_claims
    )
    assert_maximum_plan(records(plan), entries, parcels)


@hypothesis_settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.sets(st.integers(0, 7), min_size=1)), min_size=1
    ),
    st.lists(st.integers(0, 9), min_size=8, max_size=8),
)
def test_draining_single_block_yields_maximum_matching(roster, pool_sizes):
    edges = [
        (n, district, capacity * (district == min(districts)))
        for n, (capacity, districts) in enumerate(roster)
        for district in districts
    ]
    entry, district, booked = np.array(edges).T
    bookings = Bookings(entry, district, booked, len(pool_sizes))
    bookings.drain(
        np.bincount(district, booked, len(pool_sizes)).astype(int) - pool_sizes
    )
    assert bookings.booked.min() >= 0
    assert np.bincount(entry, bookings.booked).tolist() == [
        capacity for capacity, _ in roster
    ]
    num_assigned = np.minimum(
        np.bincount(district, bookings.booked, len(pool_sizes)), pool_sizes
    ).sum()
    entries = [
        dict(capacity=capacity, districts=districts) for capacity, districts in roster
    ]
    assert num_assigned == brute_force.max_matching_size(
        entries, dict(enumerate(pool_sizes))
    )


def test_maximum_plan_search_skips_converged_zones(spark, monkeypatch):
    rounds, original_judged = [], maximum._judged

    def judged_spy(edges, lines):
        rounds.append(
            {district[0] for (district,) in collect_sorted_tuples(edges, "district")}
        )
        return original_judged(edges, lines)

    monkeypatch.setattr(maximum, "_judged", judged_spy)
    rng = random.Random(1)
    roster = [(2, [f"easy{n % 5}", f"easy{n % 7 + 5}"]) for n in range(60)]
    pool_sizes = {f"easy{n}": 200 for n in range(12)}
    for zone in range(12):
        names = [f"hard{zone}/{n}" for n in range(4)]
        pool_sizes |= {name: rng.randrange(8) for name in names}
        roster += [(rng.randint(1, 4), rng.sample(names, 2)) for _ in range(6)]
    entries, parcels = fleet(roster, pool_sizes)
    entries_df, parcels_df = make_input_dfs(spark, entries, parcels)
    claims = maximum.compute_maximum_claims(
        entries_df, compute_pool_sizes(parcels_df), region_entries=6
    )
    assert_maximum_plan(records(assign_parcels(claims, parcels_df)), entries, parcels)
    assert len(rounds) > 1 and rounds == [{"e", "h"}] + [{"h"}] * (len(rounds) - 1)


def test_maximum_plan_handles_edge_case_and_empty_tables(odd, empty_dir):
    entries = records(allocation.with_base_capacity(read_fleet_entries(odd)))
    plan = records(queries.optimal_allocation(odd.spark, odd.folder))
    assert_maximum_plan(plan, entries, records(read_fleet_parcels(odd)))
    assert queries.optimal_allocation(odd.spark, str(empty_dir)).isEmpty()


def test_policy_comparison_summarizes_each_policy(odd):
    comparison = records(queries.allocation_policy_comparison(odd.spark, odd.folder))
    by_policy = {row.pop("policy"): list(row.values()) for row in comparison}
    entries = records(allocation.with_base_capacity(read_fleet_entries(odd)))
    pool_sizes = Counter(
        parcel["district"] for parcel in records(read_fleet_parcels(odd))
    )
    assert by_policy["largest"][0] == brute_force.max_matching_size(entries, pool_sizes)

    policy_queries = {
        "roster_order": "capacity_allocation",
        "round_robin": "round_robin_allocation",
    }
    for policy, query_name in policy_queries.items():
        loads = Counter(
            run_sql(load_sql(query_name), odd.folder)["roster_seq"].to_pylist()
        )
        utilization = [
            loads[entry["roster_seq"]] / entry["capacity"] for entry in entries
        ]
        expected = [
            loads.total(),
            utilization.count(0),
            utilization.count(1),
            np.mean(utilization),
            np.std(utilization),
        ]
        assert by_policy[policy] == pytest.approx(expected)


def test_bottlenecks_match_brute_force_sensitivity_analysis(spark):
    rng = random.Random(2)
    roster = []
    pool_sizes = {}
    expected = []
    for zone in range(60):
        names = [f"{zone}/{number}" for number in range(6)]
        zone_pools = Counter(
            {name: size for name in names if (size := rng.randrange(6))}
        )
        zone_roster = [
            (rng.randint(1, 4), rng.sample(names, rng.randrange(4))) for _ in range(7)
        ]
        entries, roster, pool_sizes = (
            fleet(zone_roster, {})[0],
            roster + zone_roster,
            pool_sizes | zone_pools,
        )

        def marginal_gain(name: str, delta: int) -> int:
            new_size = brute_force.max_matching_size(
                entries, {**zone_pools, name: zone_pools[name] + delta}
            )
            return new_size - brute_force.max_matching_size(entries, zone_pools)

        groups = {name: {name} for name in zone_pools if marginal_gain(name, -1) == 0}
        for _, districts in zone_roster:
            merged = set().union(*(groups.get(name, ()) for name in districts))
            groups |= dict.fromkeys(merged, merged)
        for name in set(zone_pools).union(*(districts for _, districts in zone_roster)):
            status_fields = (
                "spare" if marginal_gain(name, 1) else "tight",
                None,
                None,
                None,
            )
            if group := groups.get(name):
                group_capacity = sum(
                    capacity
                    for capacity, districts in zone_roster
                    if group.intersection(districts)
                )
                status_fields = (
                    "short",
                    min(group),
                    group_capacity,
                    sum(zone_pools[n] for n in group) - group_capacity,
                )
            expected.append((name, zone_pools[name], *status_fields))
    entries, parcels = make_input_dfs(spark, *fleet(roster, pool_sizes))
    assert collect_sorted_tuples(
        find_staffing_bottlenecks(entries, compute_pool_sizes(parcels))
    ) == sorted(expected)
    assert {row[2] for row in expected} == {"short", "tight", "spare"}


def test_total_shortfall_equals_parcels_unassigned_by_maximum_plan(odd, empty_dir):
    districts = queries.staffing_bottlenecks(odd.spark, odd.folder)
    shortfalls = dict(
        collect_sorted_tuples(districts.dropna(), "group_name", "shortfall")
    )
    num_unassigned = (
        read_fleet_parcels(odd).count()
        - queries.optimal_allocation(odd.spark, odd.folder).count()
    )
    assert sum(shortfalls.values()) == num_unassigned > 0
    assert queries.staffing_bottlenecks(odd.spark, str(empty_dir)).isEmpty()
