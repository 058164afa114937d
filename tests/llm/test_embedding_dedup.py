"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadline.llm import embedding_dedup, hyperplanes, queries
from loadline.llm.embedding_dedup import CosineSearchConfig, near_duplicate_vectors
from loadline.llm.embedding_recall import Recall, exact_links, measure_recall
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import make_df, read_stored_rows, collect_sorted_tuples

HIGH_RECALL = 1 - 1e-7


def make_embeddings_df(spark, rows, element_type="double"):
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).repartition(3)


def make_vector_at_cosine(
    rng: np.random.Generator, centre: np.ndarray, cosine: float
) -> np.ndarray:
    centre, orthogonal = centre / np.linalg.norm(centre), rng.standard_normal(
        len(centre)
    )
    orthogonal -= orthogonal @ centre * centre
    return cosine * centre + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_pairs(rows: list[tuple]) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = ids
    while (
        (min_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    columns = ids, adjacency.sum(axis=1) - 1, labels, ids == labels
    return sorted(zip(*(column.tolist() for column in columns)))


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    """Singletons, a chain, exact duplicates, a dense cluster with outliers, and small clusters."""
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((300, 32)))
    for _ in range(40):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.92))
    vectors += [vectors[0]] * 200 + [vectors[320]] * 3 + [vectors[1] * 7.5]
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.99) for _ in range(250)]
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.85, 0.98))
        for _ in range(150)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[2 + n % 30], 0.95) for n in range(150)
    ]
    return list(
        zip(rng.permutation(len(vectors)).tolist(), (v.tolist() for v in vectors))
    )


@pytest.mark.parametrize("tile_points", [40, 4096])
def test_links_and_components_match_brute_force(spark, clustered, tile_points):
    config = CosineSearchConfig(recall=HIGH_RECALL, tile_points=tile_points)
    result_df = near_duplicate_vectors(make_embeddings_df(spark, clustered), config)
    assert collect_sorted_tuples(result_df) == brute_force_pairs(clustered)


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(2)
    anchors = rng.standard_normal((2000, 64))
    neighbors = [
        make_vector_at_cosine(rng, v, 0.9 + (-1) ** n * 1e-9)
        for n, v in enumerate(anchors)
    ]
    rows = list(enumerate(vector.tolist() for vector in [*anchors, *neighbors]))
    duplicates = collect_sorted_tuples(
        near_duplicate_vectors(make_embeddings_df(spark, rows)).filter("not kept")
    )
    assert all(
        row == (row[0], 1, row[0] - 2000, False) and row[0] % 2 == 0
        for row in duplicates
    )
    assert len(duplicates) >= 995


@pytest.mark.parametrize("points", [10**3, 10**6, 10**8])
def test_lsh_tables_maintain_recall_across_dataset_sizes(points):
    rng = np.random.default_rng(3)
    tables = CosineSearchConfig(recall=0.99).tables(points)
    anchors = rng.standard_normal((4000, 128))
    neighbors = np.array(
        [make_vector_at_cosine(rng, vector, 0.9) for vector in anchors]
    )
    diff_bits = hyperplanes.sketches(anchors, 42) ^ hyperplanes.sketches(neighbors, 42)
    collides = (~(diff_bits[:, None] & tables.masks).any(axis=2)).any(axis=1)
    assert (
        np.mean(collides & (np.bitwise_count(diff_bits).sum(axis=1) <= tables.distance))
        > 0.98
    )


def test_points_in_same_core_are_not_paired(spark):
    schema = "point long, core int, bucket long, table int, " + " long, ".join(
        [*embedding_dedup._SKETCH_COLUMNS, "copies long"]
    )
    rows = [(n, 0 if n < 1000 else -1, 7, 0, 0, 0, 0, 0, 1) for n in range(1005)]
    assignments_df = embedding_dedup._assign_tile_pairs(
        make_df(spark, schema, rows), tile_points=10
    )
    assert assignments_df.count() == 1000 + 5 * (100 + 1)


def test_invalid_vectors_have_no_links_and_all_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0])]
    rows += [
        (23, [1.0, -1.0]),
        (23, [1.0, -1.0]),
        (None, [2.0, -2.0]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(24, [3.0, 1.0, 0.0, 0.0]), (25, [3.0, 0.0, 1.0, 0.0]), (None, None)]
    vectors = with_colliding_columns(make_embeddings_df(spark, rows))
    assert collect_sorted_tuples(
        near_duplicate_vectors(vectors, CosineSearchConfig(recall=HIGH_RECALL))
    ) == [
        *[(None, 0, None, False)] * 2,
        (None, 2, 23, False),
        *((n, 0, n, True) for n in range(14)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[(23, 2, 23, True)] * 2,
        *[(24, 1, 24, True), (25, 1, 24, False)],
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [(2, [1.0, 0.1]), (1, [1.0, 0.0]), (3, [0.0, 1.0])]
    deduped_df = embedding_dedup.drop_near_duplicates(
        with_colliding_columns(make_embeddings_df(spark, rows, "float"))
    )
    assert_colliding_columns_preserved(deduped_df)
    assert collect_sorted_tuples(deduped_df, "vec_id") == [(1,), (3,)]


def test_empty_table_has_no_clusters(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_embedding_classes_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_stored_rows(sample_dir, "embeddings")
    ]
    result_df = queries.embedding_classes(spark, str(sample_dir))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_sorted_tuples(result_df) == brute_force_pairs(rows)


@pytest.mark.parametrize("block_points", [100, 8192])
def test_exact_links_match_brute_force_for_any_block_size(
    spark, clustered, block_points
):
    result_df = exact_links(
        make_embeddings_df(spark, clustered), col("vec_id") % 3 == 0, 0.9, block_points
    )
    assert collect_sorted_tuples(result_df) == [
        row[:2] for row in brute_force_pairs(clustered) if row[0] % 3 == 0
    ]


def test_exact_links_handle_edge_case_vectors(spark):
    rows = list(
        enumerate([None, [], [0.0], [1.0, None], [math.nan], [1.0], [2.0], [1.0, 0.0]])
    )
    rows += [(8, [0.1, 0.7]), (8, [0.1, 0.7]), (None, [3.0])]
    result_df = exact_links(
        with_colliding_columns(make_embeddings_df(spark, rows)),
        col("vec_id") >= 0,
        1.0,
        1,
    )
    assert collect_sorted_tuples(result_df) == [
        *((n, 0) for n in range(5)),
        (5, 2),
        (6, 2),
        (7, 0),
        (8, 1),
        (8, 1),
    ]


def test_measure_recall_detects_missed_links(spark, clustered):
    vectors = make_embeddings_df(spark, clustered)
    clusters_df = near_duplicate_vectors(vectors, CosineSearchConfig(recall=0.3))
    recall = measure_recall(vectors, clusters_df, col("vec_id") % 2 == 0)
    assert recall.exact == sum(
        row[1] for row in brute_force_pairs(clustered) if row[0] % 2 == 0
    )
    assert 0.3 < recall.share < 1


def test_recall_is_undefined_for_empty_table(spark):
    clusters_df = make_df(spark, "vec_id long, n_links long", [])
    recall = measure_recall(make_embeddings_df(spark, []), clusters_df, lit(True))
    assert recall == Recall(0, 0, 0) and recall.share is None
