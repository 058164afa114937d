"""Test shard assignment against a recursive reference implementation of extendible hashing."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64

from loadline.llm import queries, sharding
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import (
    physical_plan,
    records,
    read_stored_rows,
    collect_sorted_tuples,
)

ROWS = [(n, "é" * (n * 37 % 200)) for n in range(400)]


def weight(text: str | None) -> int:
    return max(len((text or "").encode()), 1)


def split(rows: list[dict], limit: int, prefix: str = "") -> dict[int, str]:
    if sum(weight(row["text"]) for row in rows) <= limit or len(rows) == 1:
        return {row["doc_id"]: prefix for row in rows}
    buckets = (
        [row for row in rows if row["bits"].startswith(prefix + bit)] for bit in "01"
    )
    return split(next(buckets), limit, prefix + "0") | split(
        next(buckets), limit, prefix + "1"
    )


def test_splits_only_oversized_buckets_even_with_oversized_row(spark):
    docs = documents(spark, [*ROWS, LONG_ROW])
    hashed_df = docs.withColumn(
        "bits", lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    )
    sharded_df = sharding.assign_shards(docs, 3000)
    assert dict(collect_sorted_tuples(sharded_df, "doc_id", "shard_prefix")) == split(
        records(hashed_df), 3000
    )
    assert "Python" not in physical_plan(sharded_df)


def test_adding_rows_only_extends_existing_shard_prefixes(spark):
    before, after = (
        dict(
            collect_sorted_tuples(
                sharding.assign_shards(documents(spark, rows), 5000),
                "doc_id",
                "shard_prefix",
            )
        )
        for rows in (ROWS[:300], ROWS)
    )
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert any(after[doc_id] == prefix for doc_id, prefix in before.items())


def test_duplicate_rows_are_split_across_shards_independently_of_partitioning(spark):
    rows = [
        *ROWS[:50],
        *EDGE_CASE_ROWS,
        *[(7, "same " * 10)] * 300,
        *[(None, None)] * 2500,
    ]
    docs = documents(spark, rows)
    actual = records(sharding.assign_shards(docs, 2000))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row["shard"]] += weight(row["text"])
    assert all(
        row["shard_bytes"] == shard_sizes[row["shard"]] <= 2000 for row in actual
    )
    resharded_df = sharding.assign_shards(docs.repartition(7), 2000)
    assert Counter(collect_sorted_tuples(resharded_df)) == Counter(
        tuple(row.values()) for row in actual
    )


def test_table_exactly_at_size_limit_fits_one_shard(spark):
    docs = documents(spark, [(1, "abc"), (2, "de")])
    assert (
        collect_sorted_tuples(sharding.assign_shards(docs, 5), "shard", "shard_prefix")
        == [(1, "")] * 2
    )
    assert sharding.assign_shards(docs, 4).select("shard").distinct().count() == 2


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = sharding.assign_shards(documents(spark, ROWS), 20_000)
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *sharded_df.columns
    ) == collect_sorted_tuples(sharded_df)
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in tmp_path.glob("shards/shard=*")
    } == {1}


def test_extra_columns_and_empty_tables(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    assert_colliding_columns_preserved(sharding.assign_shards(docs, 700))
    assert sharding.assign_shards(documents(spark, [])).isEmpty()


def test_document_shards_query_assigns_every_stored_document(spark, sample_dir):
    ids = sorted(row["doc_id"] for row in read_stored_rows(sample_dir, "documents"))
    sharded_df = queries.document_shards(spark, str(sample_dir))
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard_prefix") == [
        (doc_id, "") for doc_id in ids
    ]
