"""Test SimHash clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from loadline.llm import pigeonhole, simhash
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    lower,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    )
    return signed(int("0" + "".join(majority_bits), 2))


def reference_components(nodes: set[int], edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(members) for node, members in components.items()}


def near_pairs(fingerprints: set[int], distance: int = 3) -> list[tuple[int, int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def test_clusters_match_brute_force(spark):
    base = generate_text(1, 400).split()
    edited = [
        " ".join([*base[:pos], "NEW", *base[pos + n :]])
        for n in (1, 5)
        for pos in range(40)
    ]
    texts = [
        *edited,
        "two Words",
        "TWO\twords ",
        "a b c d",
        *(generate_text(n, 30) for n in range(9)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, LONG_ROW, (None, "a b c d")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = reference_components(set(fingerprints), near_pairs(set(fingerprints)))

    def get_min_doc_id(bits: int) -> int | None:
        ids = (
            row[0]
            for row, other in zip(rows, fingerprints)
            if clusters[other] == clusters[bits]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result_df = simhash.cluster_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    )
    expected = (
        (row[0], bits, get_min_doc_id(bits)) for row, bits in zip(rows, fingerprints)
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(expected)
    assert len(set(clusters.values())) < len(clusters) - 10


@pytest.mark.parametrize(("distance", "parts"), [(3, None), (3, 2), (5, 3), (0, None)])
def test_hamming_links_connect_chains_dense_clusters_and_correlated_bits(
    spark, distance, parts
):
    rng = random.Random(distance)

    def flip_bits(bits: int, count: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    singletons = [rng.getrandbits(64) for _ in range(150)]
    chain = itertools.accumulate(
        range(50), lambda bits, _: flip_bits(bits, 3), initial=singletons[0]
    )
    dense_cluster = (
        flip_bits(singletons[1], rng.randrange(9), width=26) for _ in range(1300)
    )
    correlated = (rng.getrandbits(8) * 0x0101010101010101 for _ in range(40))
    neighbors = (flip_bits(bits, rng.randrange(7)) for bits in singletons)
    fingerprints = set(
        map(signed, [*singletons, *chain, *dense_cluster, *correlated, *neighbors])
    )

    fingerprints_df = make_df(
        spark, "fingerprint long", [(bits,) for bits in fingerprints]
    )
    edges = collect_sorted_tuples(
        pigeonhole.hamming_links(fingerprints_df, distance, parts)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_pairs(fingerprints, distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    feasible = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda x: costs[range(3), x, i].sum()
        )


def test_candidate_counts_are_exact_for_single_histogram_partition():
    fingerprints = np.random.default_rng(1).integers(0, 64, 500)
    partition = pigeonhole.BitPartition(
        [list(range(6))], [np.bincount(fingerprints, minlength=64)]
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    expected = [(distances <= radius).sum(axis=1) for radius in range(4)]
    assert np.allclose(partition.candidates(fingerprints, 3), expected)


def test_bit_partitions_group_correlated_bits_and_widen_with_size_and_skew():
    correlation = (np.arange(64)[:, None] % 4 == np.arange(64) % 4) * -0.5
    partitions = pigeonhole.group_bits(correlation, 4)
    assert all(len({bit % 4 for bit in partition}) == 1 for partition in partitions)
    assert [pigeonhole.best_part_count(size, 3) for size in (10**6, 10**10)] == [4, 2]
    assert pigeonhole.best_part_count(10**6, 3, entropy=0.3) == 2


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_colliding_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + [(5, generate_text(5, 40))] * 50
            + [(4, generate_text(5, 40))],
        )
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_colliding_columns_preserved(deduped_df)
    ids = [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")]
    assert ids == [None, -(2**63), 4, 900, 903, 904, 905, 906, 906]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
