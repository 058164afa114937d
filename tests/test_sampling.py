"""Test that holdout splits and training batches are exactly sized, pseudorandom and deterministic."""

import itertools

import pytest

from loadline.operators import sampling
from loadline.plans.catalog import load_sql
from loadline.plans.features.queries import holdout_split, training_batches
from loadline.session import SLICE_ROWS
from tests.support import records, run_sql, settings, collect_sorted_tuples
from tests.test_training_passes import count_table_scans


def held_out(df, size_fn=sampling.fifth_rounded_up) -> list[int]:
    validation_df = sampling.with_holdout_split(df, size_fn).filter(
        "split = 'validation'"
    )
    return [
        record_id for (record_id,) in collect_sorted_tuples(validation_df, "record_id")
    ]


@pytest.mark.parametrize(
    ("count", "up", "down"), [(0, 0, 0), (1, 1, 0), (5, 1, 1), (11, 3, 2)]
)
def test_holdout_sizes_are_exact(spark, count, up, down):
    df = spark.range(count).toDF("record_id")
    assert (len(held_out(df)), len(held_out(df, sampling.fifth_rounded_down))) == (
        up,
        down,
    )


def test_holdout_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_001).toDF("record_id")
    holdout_ids = held_out(df)
    with settings(spark, {SLICE_ROWS: 3}):
        assert held_out(df.repartition(5)) == holdout_ids
    assert len(holdout_ids) == 4001
    for decile in range(10):
        assert (
            330 <= sum(record_id // 2000 == decile for record_id in holdout_ids) <= 470
        )


def test_large_holdout_split_scans_input_only_twice(spark):
    df = spark.range(20_001).toDF("record_id")
    with settings(spark, {SLICE_ROWS: 1000}):
        assert (
            count_table_scans(
                df,
                lambda input_df: sampling.with_holdout_split(
                    input_df, sampling.fifth_rounded_up
                ),
            )
            == 2
        )


@pytest.mark.parametrize("slice_rows", [100, 100_000])
def test_batches_contain_each_sample_once_per_epoch(spark, sample_dir, slice_rows):
    sample_ids = run_sql(load_sql("feature_dataset"), sample_dir)[
        "record_id"
    ].to_pylist()
    with settings(spark, {SLICE_ROWS: slice_rows}):
        splits = records(holdout_split(spark, str(sample_dir)))
        batches = collect_sorted_tuples(training_batches(spark, str(sample_dir)))
    assert sorted(row["record_id"] for row in splits) == sorted(sample_ids)
    assert sum(row["forest_split"] == "validation" for row in splits) == -(
        -len(sample_ids) // 5
    )
    assert (
        sum(row["sequence_split"] == "validation" for row in splits)
        == len(sample_ids) // 5
    )

    epoch_orders = {"train": [], "validation": []}
    for (_, split), group in itertools.groupby(batches, key=lambda batch: batch[:2]):
        _, _, batch_numbers, sizes, batch_record_ids = zip(*group)
        assert batch_numbers == tuple(range(1, len(batch_numbers) + 1))
        assert (
            sizes == tuple(map(len, batch_record_ids))
            and set(sizes[:-1]) == {64}
            and 0 < sizes[-1] <= 64
        )
        epoch_order = tuple(itertools.chain(*batch_record_ids))
        expected = [
            row["record_id"] for row in splits if row["sequence_split"] == split
        ]
        assert sorted(epoch_order) == sorted(expected)
        epoch_orders[split].append(epoch_order)
    assert len(set(epoch_orders["train"])) == 15
    assert (
        epoch_orders["validation"]
        == [tuple(sorted(epoch_orders["validation"][0]))] * 15
    )
