"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes by a new hash, relabels every node with the lowest-ranked node in its
neighbourhood, and merges nodes that share a label. Using adjacent nodes as the neighbourhood shrinks
the graph by a constant factor in expectation, so even a long chain needs only O(log n) iterations.
Here the neighbourhood is every node connected within one batch of edges, which needs no extra
shuffle and usually converges in a few iterations.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from loadline.workspace import materialize

_ENDPOINT_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by edges (``a``, ``b``) with its ``component``, a member node's ID."""
    node_type = edges.schema["a"].dataType.simpleString()
    contractions = []
    for iteration in itertools.count():
        edges = materialize(
            edges.where(col("a") != col("b"))
            .select(
                least(*_ENDPOINT_COLUMNS).alias("a"),
                greatest(*_ENDPOINT_COLUMNS).alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break
        representatives = materialize(
            edges.withColumns(
                {
                    f"rank_{endpoint}": xxhash64(lit(iteration), endpoint)
                    for endpoint in _ENDPOINT_COLUMNS
                }
            )
            .mapInPandas(
                _find_batch_representatives,
                f"node {node_type}, rank bigint, leader {node_type}",
            )
            .groupBy("node")
            .agg(min_by("leader", "rank").alias("leader"))
        )
        contractions.append(representatives)
        for endpoint in _ENDPOINT_COLUMNS:
            labelled_edges = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed("leader", endpoint)

    components = edges.toDF("node", "component")
    for representatives in reversed(contractions):
        parent_components = components.withColumnRenamed("node", "leader")
        components = representatives.join(parent_components, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each 0-indexed node with the lowest node ID in its component, for one batch of edges."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_batch_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node it is connected to within its batch."""
    for edges in batches:
        endpoints = (
            pd.DataFrame({"node": edges[endpoint], "rank": edges[f"rank_{endpoint}"]})
            for endpoint in _ENDPOINT_COLUMNS
        )
        nodes = (
            pd.concat(endpoints)
            .drop_duplicates("node")
            .sort_values("rank")
            .set_index("node")
        )
        src, dst = (
            nodes.index.get_indexer(edges[endpoint]) for endpoint in _ENDPOINT_COLUMNS
        )
        representatives = nodes.iloc[label_local_components(src, dst, len(nodes))]
        yield nodes.assign(
            rank=representatives["rank"].to_numpy(), leader=representatives.index
        ).reset_index()
