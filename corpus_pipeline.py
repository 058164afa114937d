"""Build a sharded training dataset: filter, deduplicate, decontaminate, mix and shard documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT

TABLES contains ``documents.parquet`` and ``benchmark.parquet``. Output is written to OUT, one
directory per shard.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loadline.llm import decontamination, mixing, quality, queries, sharding, simhash
from loadline.session import build_session
from loadline.workspace import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Upsampled documents repeat with the same id."""
    weight = mixing.cyclic_weights(queries.MIX_WEIGHTS)
    return mixing.mix(docs, weight, queries.MIX_EPOCHS, queries.MIX_MAX_EPOCHS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard without dropping any rows."""
    return sharding.assign_shards(docs)


# See each operator's docstring for how it handles nulls, duplicates and extra columns.
STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result to shared storage."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages`` stages, cleaning up each input once its output is written."""
    if not num_stages:
        return queries.read_documents(spark, sf_dir)
    _, stage = STAGES[num_stages - 1]
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    options = parser.parse_args()
    sharding.write_shards(run(build_session(), options.tables), options.out)


if __name__ == "__main__":
    main()
