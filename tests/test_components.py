"""Tests for connected components, including when each batch holds a small part of the graph."""

import itertools
import random

import pytest

from loadline.operators.components import connected_components
from tests.support import make_df, settings, collect_sorted_tuples


@pytest.mark.parametrize("batch_links", [20, 10_000])
def test_finds_chain_star_and_pair_components(spark, batch_links):
    chain = [f"chain {n}" for n in range(400)]
    random.Random(2).shuffle(chain)
    leaves = [f"ray {n}" for n in range(200)]
    edges = [*itertools.pairwise(chain), *(("hub", leaf) for leaf in leaves)]
    edges += [("", "b"), ("b", ""), ("only to itself", "only to itself")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_links}):
        actual = collect_sorted_tuples(
            connected_components(make_df(spark, "a string, b string", edges))
        )
    members = {}
    for node, component in actual:
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, (chain, ["hub", *leaves], ["", "b"]))
    )
    assert all(component in nodes for component, nodes in members.items())
