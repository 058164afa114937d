"""Brute-force reference implementations for validating the distributed allocations."""

from collections import Counter


def allocate_in_roster_order(
    entries: list[dict], parcels: list[dict]
) -> dict[int, int]:
    """Map each assigned product_seq to its roster_seq, allocating in roster order."""
    assignments = {}
    for entry in sorted(entries, key=lambda entry: entry["roster_seq"]):
        eligible = sorted(
            (entry["districts"].index(parcel["district"]), parcel["product_seq"])
            for parcel in parcels
            if parcel["district"] in entry["districts"]
            and parcel["product_seq"] not in assignments
        )
        assignments.update(
            {seq: entry["roster_seq"] for _, seq in eligible[: entry["capacity"]]}
        )
    return assignments


def max_matching_size(entries: list[dict], parcel_counts: dict[object, int]) -> int:
    """Return the maximum matching size, using one augmenting path search per unit of capacity."""
    assignments = {district: [] for district in parcel_counts}

    def try_augment(entry: dict, visited: set) -> bool:
        for district in entry["districts"]:
            if district not in parcel_counts or district in visited:
                continue
            visited.add(district)
            if len(assignments[district]) < parcel_counts[district]:
                assignments[district].append(entry)
                return True
            for index, assigned_entry in enumerate(assignments[district]):
                if try_augment(assigned_entry, visited):
                    assignments[district][index] = entry
                    return True
        return False

    return sum(
        try_augment(entry, set()) for entry in entries for _ in range(entry["capacity"])
    )


def assert_valid_plan(plan: list[dict], entries: list[dict]) -> None:
    """Assert that the plan has no duplicate parcels and respects entry districts and capacities."""
    entries_by_seq = {entry["roster_seq"]: entry for entry in entries}
    assert len({row["product_seq"] for row in plan}) == len(plan)
    assert all(
        row["district"] in entries_by_seq[row["roster_seq"]]["districts"]
        for row in plan
    )
    loads = Counter(row["roster_seq"] for row in plan)
    assert all(load <= entries_by_seq[seq]["capacity"] for seq, load in loads.items())
