"""Test the named queries and the end-to-end pipeline on a small synthetic dataset."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from loadline.llm import queries
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(50, 20)
ROWS = [
    *((n, generate_text(n, 100), "en", f"source {n % 3}", 0) for n in range(30)),
    (30, generate_text(3, 100).upper().replace("É", "é"), "en", "source 0", 0),
    (31, generate_text(6, 100).replace("w", "W", 9), "en", "source 0", 0),
    (32, f"{generate_text(32, 90)} {BENCHMARK_ITEM}", "en", "source 0", 0),
    # Dummy password, used only for this test.
    (33, "é password=opensesame", None, None, None),
    (*LONG_ROW, "en", "source 2", 0),
    *EDGE_CASE_ROWS,
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    with_colliding_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    items = make_df(
        spark, "item_id long, text string", [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)]
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_every_stage(spark, folder):
    sharded_df = corpus_pipeline.run(spark, folder)
    columns = queries.read_table(spark, folder, "documents").columns
    assert sharded_df.columns == [*columns, "shard", "shard_prefix", "shard_bytes"]
    copies = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(sharded_df, "doc_id")
    )
    # Uppercase (30), duplicate (31), contaminated (32), short and repetitive documents are dropped.
    assert set(copies) == {*range(30), 906, 999, None}
    # The long document dominates the corpus, so all other sources are small enough to be capped.
    assert all(copies[doc_id] == 2 for doc_id in range(30) if doc_id % 3 != 2)
    assert (copies[906], copies[None]) == (4, 2)


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_secret_spans_and_item_ids_are_serialized_and_hashed(spark, folder):
    assert collect_sorted_tuples(
        queries.secret_spans(spark, folder).filter("doc_id in (33, 900)")
    ) == [
        (33, 1, 0, 0, digest("assign:2:21"), "assign:2:21"),
        (900, 0, 0, 0, digest(""), ""),
    ]
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, folder).filter("doc_id in (32, 900)")
    ) == [
        (32, 110, 20, 2, digest("10,9"), True),
        (900, 0, 0, 0, digest(""), False),
    ]


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, folder):
    word_hash = spark.sql("select lower(hex(xxhash64('one')))").first()[0]
    assert collect_sorted_tuples(
        queries.simhash_classes(spark, folder).filter("doc_id in (901, 903)")
    ) == [
        (901, "0" * 16, 900),
        (903, word_hash.zfill(16), 903),
    ]
