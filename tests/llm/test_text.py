"""Tests for the array expressions shared by several operators."""

import itertools
import random

from pyspark.sql.functions import col

from loadline.llm import text
from tests.support import make_df, records


def test_running_totals_for_varying_array_lengths(spark):
    df = make_df(
        spark, "numbers array<int>", [(list(range(3, 3 + n)),) for n in range(20)]
    )
    for row in records(df.withColumn("totals", text.running_totals(col("numbers")))):
        assert row["totals"] == list(itertools.accumulate(row["numbers"]))


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    rng = random.Random(0)
    start_lists = (rng.choices(range(30), k=count % 9) for count in range(200))
    rows = [
        ([{"start": i, "end": i + rng.randint(1, 8)} for i in starts],)
        for starts in start_lists
    ]
    df = make_df(spark, "spans array<struct<start:int,end:int>>", rows)
    for row in records(df.withColumn("merged", text.merge_spans(col("spans")))):
        covered = {i for span in row["spans"] for i in range(*span.values())}
        assert [i for span in row["merged"] for i in range(*span.values())] == sorted(
            covered
        )
        assert not covered & {span["end"] for span in row["merged"]}
