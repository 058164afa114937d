"""Test source mixing against hand-computed targets and check that samples meet them."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from loadline.llm import mixing, queries
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    with_colliding_columns,
    split_words,
)
from tests.support import (
    make_df,
    physical_plan,
    records,
    settings,
    collect_sorted_tuples,
)

SCHEMA = "doc_id long, text string, source string"


def corpus(**words_by_source: int) -> list[tuple]:
    sources = [
        name for name, n_words in words_by_source.items() for _ in range(n_words // 10)
    ]
    return [
        (n, "x " * (5 if n % 2 else 15), source) for n, source in enumerate(sources)
    ]


def assert_targets_met(plan_rows: list[dict], targets: dict) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row["source"]].append(row)
    assert {
        name: rows[0]["target"] for name, rows in by_source.items()
    } == pytest.approx(targets)
    for rows in by_source.values():
        sizes = [len(split_words(row["text"])) for row in rows]
        assert [row["size"] for row in rows] == sizes and rows[0]["source_size"] == sum(
            sizes
        )
        sampled_words = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_words - rows[0]["target"]) <= max(sizes) / 2
        copies = {row["copies"] for row in rows}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Splitting 6,000 words 5:2:1:5 caps Z at 200. Splitting the remaining 5,800 2:1:5 caps null
    # at 2,000. Splitting the last 3,800 2:1 caps a at 1,800, which leaves 2,000 for b.
    docs = make_df(spark, SCHEMA, corpus(b=2000, a=900, Z=100, null=1000)).replace(
        "null", None
    )
    plan_df = mixing.plan_mix(docs, mixing.cyclic_weights([5, 2, 1]), 1.5)
    assert_targets_met(records(plan_df), {"Z": 200, "a": 1800, "b": 2000, None: 2000})
    assert "Python" not in physical_plan(plan_df)


def test_assigns_weights_in_code_point_order_across_partitions(spark):
    names = [
        *sorted(f"{letter}{n}" for letter in "aZé\uffff😀" for n in range(100)),
        None,
    ]
    docs = make_df(spark, SCHEMA, [(n, "x y z", name) for n, name in enumerate(names)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = mixing.plan_mix(docs.repartition(4), mixing.cyclic_weights([4, 3, 2]))
    assert collect_sorted_tuples(plan_df, "doc_id", "target") == [
        (n, 4 - n % 3) for n in range(501)
    ]


def test_fractional_sampling_is_uniform_and_depends_only_on_seed(spark):
    docs = make_df(spark, SCHEMA, corpus(a=30_000, b=10_000))
    weight = lit(1)
    plan_rows = records(mixing.plan_mix(docs, weight, 0.6))
    assert_targets_met(plan_rows, {"a": 12_000, "b": 12_000})
    sampled_by_bucket = Counter(
        row["doc_id"] // 1000 for row in plan_rows if row["copies"]
    )
    assert all(340 < sampled_by_bucket[bucket] < 460 for bucket in range(3))

    sampled_ids = sorted(
        (row["doc_id"],) for row in plan_rows for _ in range(row["copies"])
    )
    assert (
        collect_sorted_tuples(mixing.mix(docs.repartition(5), weight, 0.6), "doc_id")
        == sampled_ids
    )
    assert (
        collect_sorted_tuples(mixing.mix(docs, weight, 0.6, seed=1), "doc_id")
        != sampled_ids
    )


def test_duplicate_rows_are_sampled_individually(spark):
    docs = make_df(spark, SCHEMA, [(None, "x y", "a")] * 1000).repartition(4)
    plan_df = mixing.plan_mix(docs, lit(1), 1.25)
    assert Counter(collect_sorted_tuples(plan_df, "copies")) == {(1,): 750, (2,): 250}


def test_unweighted_or_empty_sources_get_zero_target_and_caps_override_budget(spark):
    rows = [*corpus(a=100, b=100), (98, None, "empty"), (*LONG_ROW, None)]
    weight = mixing.named_weights({"a": 1, "empty": 9, None: 1})
    plan_rows = records(mixing.plan_mix(make_df(spark, SCHEMA, rows), weight, epochs=5))
    assert_targets_met(plan_rows, {"a": 200, "b": 0, "empty": 0, None: 240_000})


def test_edge_case_rows_extra_columns_and_empty_tables(spark):
    docs = with_colliding_columns(
        make_df(spark, SCHEMA, [(*row, None) for row in EDGE_CASE_ROWS])
    )
    assert_colliding_columns_preserved(mixing.plan_mix(docs, lit(1)), "size")
    mixed_df = mixing.mix(docs, lit(1), epochs=2)
    assert mixed_df.columns == docs.columns and collect_sorted_tuples(
        mixed_df
    ) == collect_sorted_tuples(docs.union(docs))
    assert mixing.mix(make_df(spark, SCHEMA, []), lit(1)).isEmpty()


def reference_targets(plan_rows: list[dict]) -> dict:
    """Compute water-filling targets for 5:2:1 weights, capping sources at two epochs in turn."""
    sizes = Counter()
    for row in plan_rows:
        sizes[row["source"]] += row["size"]
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [5, 2, 1][rank % 3] for rank, name in enumerate(names)}
    capped, budget = {}, 1.5 * sizes.total()
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [
                name for name, share in shares.items() if share > 2 * sizes[name]
            ]
        ):
            return capped | shares
        capped[over_cap[0]] = 2 * sizes[over_cap[0]]
        budget -= capped[over_cap[0]]
        del weights[over_cap[0]]


def test_targets_match_reference_water_filling_for_random_sources(spark):
    rng = random.Random(1)
    sizes = {f"s{n}": 20 * rng.choice([1, 3, 10, 40, 90]) for n in range(40)}
    docs = make_df(spark, SCHEMA, corpus(**sizes))
    plan_rows = records(mixing.plan_mix(docs, mixing.cyclic_weights([5, 2, 1]), 1.5))
    assert_targets_met(plan_rows, reference_targets(plan_rows))


def test_source_mix_query_derives_targets_from_stored_documents(spark, sample_dir):
    plan_rows = records(queries.source_mix(spark, str(sample_dir)))
    for source, target in reference_targets(plan_rows).items():
        rows = [row for row in plan_rows if row["source"] == source]
        assert rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        assert all(row["taken"] <= 2 * row["size"] for row in rows)
