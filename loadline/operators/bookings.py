"""Rebalance one block's bookings across districts. See ``maximum`` for the overall algorithm.

An edge connects an entry to a district it covers and holds the capacity booked there. A booking
can move to any other district of its entry, so a sequence of moves forms a path between districts.
"""

import numpy as np

UNREACHED = -1


class _AdjacencyList:
    """An index from integer node IDs to their incident edges."""

    def __init__(self, nodes: np.ndarray, count: int) -> None:
        self.order = np.argsort(nodes, kind="stable")
        self.sizes = np.bincount(nodes, None, count)
        self.ends = np.cumsum(self.sizes)

    def of(self, nodes: np.ndarray) -> np.ndarray:
        degrees = self.sizes[nodes]
        offsets = (self.ends[nodes] - degrees.cumsum()).repeat(degrees)
        return self.order[np.arange(len(offsets)) + offsets]


class Bookings:
    """A bipartite graph of entries and districts, both 0-indexed; ``districts`` is the district count."""

    def __init__(
        self,
        entry: np.ndarray,
        district: np.ndarray,
        booked: np.ndarray,
        districts: int,
    ):
        self.entry = entry
        self.district = district
        self.booked = booked.astype(np.int64)
        self.by_entry = _AdjacencyList(entry, 0)
        self.by_district = _AdjacencyList(district, districts)
        self.lots = np.random.default_rng(0)

    def distances(self, source_mask: np.ndarray, backwards: bool) -> np.ndarray:
        """Return each district's BFS distance in moves from the sources, or to them if ``backwards``."""
        distance = np.where(source_mask, 0, UNREACHED)
        frontier = np.flatnonzero(source_mask)
        while len(frontier):
            edges = self.by_district.of(frontier)
            next_distance = distance[frontier[0]] + 1
            edges = edges if backwards else edges[self.booked[edges] > 0]
            edges = self.by_entry.of(np.unique(self.entry[edges]))
            edges = edges[self.booked[edges] > 0] if backwards else edges
            frontier = np.unique(self.district[edges])
            frontier = frontier[distance[frontier] == UNREACHED]
            distance[frontier] = next_distance
        return distance

    def drain(self, excess: np.ndarray) -> None:
        """Move bookings until no surplus can reach a deficit, updating ``excess`` in place.

        Each iteration recomputes exact distances and pushes excess from the farthest districts first.
        """
        while True:
            distance = self.distances(excess < 0, backwards=True)
            max_distance = distance[excess > 0].max(initial=UNREACHED)
            if max_distance == UNREACHED:
                return
            # Break ties between an entry's equally near districts at random, weighted by deficit.
            tiebreaker = (
                self.lots.random(len(self.entry))
                * np.minimum(excess, -1)[self.district]
            )
            level = np.where(distance == UNREACHED, len(distance), distance)[
                self.district
            ]
            best_edges = np.lexsort((tiebreaker, level, self.entry))[
                self.by_entry.ends - self.by_entry.sizes
            ]
            target_edges = best_edges[self.entry]
            movable = np.flatnonzero((self.booked > 0) & (level[target_edges] < level))
            movable = movable[np.lexsort((self.district[movable], -level[movable]))]
            movable = movable[level[movable] <= max_distance]
            for edges in np.split(movable, np.flatnonzero(np.diff(level[movable])) + 1):
                self._push(edges, target_edges[edges], excess)

    def _push(
        self, source_edges: np.ndarray, target_edges: np.ndarray, excess: np.ndarray
    ) -> None:
        """Push each district's excess from its edges in order. Edges must be sorted by district."""
        district = self.district[source_edges]
        booked = self.booked[source_edges]
        running_total = np.cumsum(booked) - booked
        booked_before = (
            running_total - running_total[np.searchsorted(district, district)]
        )
        flow = np.clip(excess[district] - booked_before, 0, booked)
        for edges, delta in ((source_edges, -flow), (target_edges, flow)):
            np.add.at(self.booked, edges, delta)
            np.add.at(excess, self.district[edges], delta)
