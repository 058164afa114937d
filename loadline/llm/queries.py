"""Named queries that run each operator with its production settings on a directory of tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from loadline.frames import repartition_if_needed
from loadline.llm import (
    chat,
    decontamination,
    embedding_dedup,
    language_model,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    token_alignment,
    urls,
    vocabularies,
)

# Weights are assigned to sources round-robin. The mix totals MIX_EPOCHS times the corpus size.
MIX_WEIGHTS = (5, 2, 1)
MIX_EPOCHS = 1.5
MIX_MAX_EPOCHS = 2

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and pass/fail result.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        ((n_words < 50) | (2 * n_repeat_words > n_words)).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash for known patterns."""
    secrets = col("secrets")
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of at most 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    return substrings.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "shares_passage", "n_removed", "source_ids", "removed_spans", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL_RULES, falling back to its URL's words."""
    pages = repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    texts = pages.select(urls.strip_html_tags(col("html")).alias("text"))
    return urls.classify_urls(pages, texts, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score", "listed"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on a 90% split selected by id hash."""
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    return language_model.score_documents(read_documents(spark, data_dir), is_training)


def formatted_conversations(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Format each conversation as canonical JSON, validating its tool calls against ``tools``."""
    turns = read_table(spark, data_dir, "conversations")
    return chat.format_conversations(*chat.split_turns(turns), tools or {})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    weight = mixing.cyclic_weights(MIX_WEIGHTS)
    mix_plan = mixing.plan_mix(
        read_documents(spark, data_dir), weight, MIX_EPOCHS, MIX_MAX_EPOCHS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and the smallest id in its cluster."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across ALIGNED_TOKENIZERS and add a digest of the alignment."""
    a, b = (vocabularies.load(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    aligned = token_alignment.align_documents(read_documents(spark, data_dir), a, b)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
