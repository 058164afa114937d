"""Substring deduplication: find and remove passages that are near-duplicates of an earlier document.

Uses the compact window algorithm (Peng, Wang and Deng, "Near-Duplicate Sequence Search at
Scale", 2023). For each of several hash functions, a Cartesian tree over a document's shingles
groups all the passages that share a min-hash into one window. Intersecting the windows of a band
of hash functions gives intervals of passages with the same signature.

1. Join each interval to the earliest with its signature (``window_index``), so a passage in n
   documents yields n rows, not n * n. Intervals that point to one location form a candidate match.
2. Compare the two excerpts of each candidate match exactly (``passage_meetings``).
3. A passage may duplicate a later document with its signature rather than the earliest. Both then
   diverge from the earliest with the same words (a departure). Match all documents that share a
   departure against each other in tiles, and compare each remaining passage with its best match.
4. Also match passages that collide in every band by a hash of all their shingles, so that exact
   duplicates are always detected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadline.frames import union_by_name
from loadline.llm import passage_meetings as kernels
from loadline.llm.arrays import pack, split_batches_by_size, rebatch_by_key
from loadline.llm.compact_windows import PassageSearchConfig, shingle_hashes
from loadline.llm.passage_meetings import RowKind
from loadline.llm.rows import (
    ROW_KEY_TYPE,
    add_lookup_columns,
    broadcast_if_small,
    build_document_key,
    extract_doc_id,
)
from loadline.llm.text import (
    SPACE_PATTERN,
    WORD_PATTERN,
    document_text,
    let,
    extract_matches,
    merge_spans,
    index_range,
    span,
    sum_span_lengths,
)
from loadline.llm.window_index import BATCH_BYTES, find_duplicate_windows
from loadline.operators.ordered import number_rows
from loadline.operators.skew import salted_join
from loadline.session import overriding
from loadline.workspace import materialize, materialize_with_cleanup

_TILE_ROWS = 512

_SPARK_CONF = {
    # Both the JVM and Python retain the buffers allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # AQE uses a shuffled hash join, avoiding a sort, if every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return word spans (``doc_id``, ``start``, ``end``) duplicating ``source_id`` at ``source_start``.

    End offsets are exclusive, and the spans of a document may overlap.
    """
    return _find_repeated_spans(docs, search).select(
        extract_doc_id(col("key")).alias("doc_id"),
        "start",
        "end",
        extract_doc_id(col("source")).alias("source_id"),
        (col("start") - col("shift")).alias("source_start"),
    )


def remove_repeats(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that duplicate a document with a smaller id.

    Adds ``n_removed`` (a word count), ``removed_spans``, the ``source_ids`` of those spans, and
    ``shares_passage``, which is also true for the source documents. Matching ignores ASCII case,
    and each word is removed with its trailing whitespace. Duplicates within a document are kept.

    All input rows are preserved. Null, empty and short texts are unchanged. Rows with the same id
    and text count as one document and get the same result. Null ids sort last, and a hash breaks
    ties between texts with the same id. Texts are never truncated, and empty input yields no rows.
    """
    duplicates = _find_repeated_spans(docs, search)
    sources = duplicates.select(col("source").alias("key")).distinct()
    duplicate_span = when(isnotnull("source"), span(col("start"), col("end")))
    duplicates_by_doc = (
        union_by_name(duplicates, sources)
        .groupBy("key")
        .agg(
            merge_spans(collect_set(duplicate_span)).alias("spans"),
            sort_array(collect_set(extract_doc_id(col("source")))).alias("sources"),
        )
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        spans = coalesce(lookup_row["spans"], array())
        text = col("text")
        return {
            "text": when(size(spans) > 0, _remove_spans(text, spans)).otherwise(text),
            "n_removed": sum_span_lengths(spans),
            "removed_spans": spans,
            "source_ids": coalesce(lookup_row["sources"], array()),
            "shares_passage": lookup_row.isNotNull(),
        }

    return add_lookup_columns(
        docs, build_document_key(), materialize(duplicates_by_doc), build_output_columns
    )


def _find_repeated_spans(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that occur ``shift`` words earlier in ``source``."""
    spark = docs.sparkSession

    def build_spans() -> DataFrame:
        texts = _number_documents(docs)
        candidates = materialize_with_cleanup(
            spark,
            lambda: _find_candidate_matches(
                find_duplicate_windows(texts, search), search
            ),
        )
        shingles = materialize_with_cleanup(
            spark, lambda: _build_candidate_shingles(texts, candidates, search)
        )
        findings = materialize_with_cleanup(
            spark, lambda: _compared(candidates, shingles, search)
        )
        spans = findings.where(_is_kind(RowKind.CUT))
        offers = _filter_requested_offers(findings.where(~_is_kind(RowKind.CUT)))
        spans = materialize(
            union_by_name(
                spans,
                _find_exact_matches(offers.where(_is_kind(RowKind.PASSAGE)), search),
            )
        )

        best_sources = _find_best_sources(
            offers.where(_is_kind(RowKind.DEPARTURE)), shingles, search
        )
        candidates = materialize(
            _exclude_covered_matches(
                candidates, _find_candidate_matches(best_sources, search), shingles
            )
        )
        removed_spans = spans.join(candidates, "doc", "left_semi").select(
            "doc", "kind", "first", "end"
        )
        spans = union_by_name(
            spans,
            _compared(union_by_name(candidates, removed_spans), shingles, search).where(
                _is_kind(RowKind.CUT)
            ),
        )

        keys = shingles.select("doc", "key")
        word_end = col("end") + search.shingle_words - 1
        return (
            spans.join(keys, "doc")
            .join(keys.toDF("source", "source_key"), "source")
            .select("key", "first", word_end, "source_key", "shift")
            .toDF("key", "start", "end", "source", "shift")
        )

    with overriding(spark, _SPARK_CONF):
        return materialize_with_cleanup(spark, build_spans)


def _is_kind(kind: RowKind) -> Column:
    return col("kind") == kind.value


def _number_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents and add an order-preserving ``doc`` number, reusing the ids if unique."""
    texts = docs.select(
        build_document_key().alias("key"), document_text().alias("text")
    )
    if texts.groupBy("key.id").count().where("count > 1").isEmpty():
        return texts.withColumn("doc", col("key.id"))
    keys = number_rows(
        materialize(texts.select("key.*").distinct()), [], ["id", "digest"], "doc"
    )
    doc_numbers = keys.select(
        struct("id", "digest").cast(ROW_KEY_TYPE).alias("key"), "doc"
    )
    return texts.dropDuplicates(["key"]).join(materialize(doc_numbers), "key")


def _apply_per_group(
    df: DataFrame, key: str, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to Arrow batches in which each ``key`` group is complete and contiguous."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, key):
            yield from func(batch).to_batches()

    partitioned = df.repartition(key).sortWithinPartitions(key)
    return partitioned.mapInArrow(process_partition, from_arrow_schema(schema))


def _find_candidate_matches(
    windows: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    return _apply_per_group(
        windows,
        "doc",
        lambda batch: kernels.build_comparisons(batch, search),
        kernels.COMPARISONS_SCHEMA,
    )


def _exclude_covered_matches(
    previous: DataFrame, candidates: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Drop candidate matches whose excerpts are both contained in those of a previous candidate."""
    sizes = shingles.select("doc", "size")
    with_sizes = candidates.join(sizes, "doc").join(
        sizes.toDF("source", "their_size"), "source"
    )
    is_covered = expr(
        "new.doc = old.doc AND new.source = old.source"
        " AND old.first <= new.first AND least(new.end, size) <= old.end"
        " AND old.their_first <= new.their_first"
        " AND least(new.their_end, their_size) <= old.their_end"
    )
    return (
        with_sizes.alias("new")
        .join(previous.alias("old"), is_covered, "anti")
        .select(*candidates.columns)
    )


def _build_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Compute packed ``shingles`` and their count (``size``) for each document in a candidate match."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            hashes, counts = shingle_hashes(batch["text"], search.shingle_words)
            packed = pack(hashes.astype(kernels.SHINGLE_DTYPE), counts)
            key_columns = {"doc": batch["doc"], "key": batch["key"]}
            yield pa.record_batch({**key_columns, "size": counts, "shingles": packed})

    candidate_docs = candidates.select(
        explode(array("doc", "source")).alias("doc")
    ).distinct()
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidate_docs)), "doc", "left_semi"
    )
    return candidate_texts.mapInArrow(
        hash_batches, f"doc long, key {ROW_KEY_TYPE}, size long, shingles binary"
    )


def _slice_shingles(first: Column, end: Column) -> Column:
    item_size = np.dtype(kernels.SHINGLE_DTYPE).itemsize
    return substring("shingles", item_size * first + 1, item_size * (end - first))


def _compared(
    known: DataFrame, shingles: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Compare each document with its sources, sliced to excerpts to avoid shuffling them in full."""
    shingles = shingles.select("doc", "shingles")
    sources = shingles.withColumnRenamed("doc", "source")
    excerpts = salted_join(
        known.where(_is_kind(RowKind.MEETING)), sources, "source", "doc", "inner"
    ).withColumn("shingles", _slice_shingles(col("their_first"), col("their_end")))
    doc_shingles = shingles.join(
        broadcast_if_small(known.select("doc")), "doc", "left_semi"
    )
    doc_shingles = doc_shingles.withColumn("kind", lit(RowKind.TEXT.value))
    combined = union_by_name(
        excerpts, known.where(~_is_kind(RowKind.MEETING)), doc_shingles
    )
    return _apply_per_group(
        combined,
        "doc",
        lambda batch: kernels.compare_passages(batch, search),
        kernels.FINDINGS_SCHEMA,
    )


def _filter_requested_offers(offers: DataFrame) -> DataFrame:
    """Keep offers whose ``hash`` is queried (``asks``) by a document after its earliest ``source``."""
    last_query_doc = F.max(when(col("asks"), col("doc"))).alias("last")
    doc_ranges = offers.groupBy("hash").agg(
        F.min("doc").alias("source"), last_query_doc
    )
    requested_hashes = broadcast_if_small(
        materialize(doc_ranges.where("source < last"))
    )
    matched = offers.select("kind", "hash", "doc", "first", "asks").join(
        requested_hashes, "hash"
    )
    return materialize(matched.where("doc <= last").drop("last"))


def _find_exact_matches(passages: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the spans where query passages (``asks``) exactly match their sources."""
    source_offsets = (
        passages.where("doc = source")
        .groupBy("hash")
        .agg(F.min("first").alias("theirs"))
    )
    passage_span = span(col("first"), col("first") + search.shingles)
    return (
        passages.where("asks and doc > source")
        .join(materialize(source_offsets), "hash")
        .groupBy("doc", "source", expr("first - theirs AS shift"))
        .agg(inline(merge_spans(collect_set(passage_span))).alias("first", "end"))
        .withColumn("kind", lit(RowKind.CUT.value))
    )


def _find_best_sources(
    departures: DataFrame, shingles: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find the earlier document with the most overlap for each passage around a queried departure.

    Documents with identical context are deduplicated to the earliest. For a frequent departure, the
    rest are split into tiles, and each pair of query and source tiles is processed independently.
    """
    offset = col("first")
    start = greatest(offset - search.shingles + 1, lit(0))
    contexts = materialize(
        departures.join(shingles, "doc")
        .withColumns(
            {
                "back": offset - start,
                "shingles": _slice_shingles(start, offset + search.shingles),
            }
        )
        .groupBy("hash", "back", "shingles")
        .agg(F.min(struct("doc", "first", "asks", "size")).alias("earliest"))
        .select("hash", "back", "shingles", "earliest.*")
    )
    tile_counts = contexts.groupBy("hash").agg(
        *(
            ceil(count_if(condition) / _TILE_ROWS)
            for condition in (col("asks"), lit(True))
        )
    )
    tile_counts = materialize(
        tile_counts.toDF("hash", "asking", "holding").where("asking > 0")
    )
    with_tile_counts = contexts.join(broadcast_if_small(tile_counts), "hash")

    def assign_tiles(df: DataFrame, bucket_col: str, replicate_col: str) -> DataFrame:
        bucketed = df.withColumn(bucket_col, pmod(xxhash64("doc"), col(bucket_col)))
        return bucketed.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )

    tiled = union_by_name(
        assign_tiles(with_tile_counts.where("asks"), "asking", "holding"),
        assign_tiles(with_tile_counts, "holding", "asking").withColumn(
            "asks", lit(False)
        ),
    ).withColumn("tile", xxhash64("hash", "asking", "holding"))
    best_matches = _apply_per_group(
        tiled,
        "tile",
        lambda batch: kernels.find_best_matches(batch, search),
        kernels.BEST_MATCHES_SCHEMA,
    )
    return (
        best_matches.groupBy("doc", "root", "hash", "passage")
        .agg(F.min(struct(-col("shared"), "source", "theirs")).alias("best"))
        .selectExpr(
            "doc", "root", "root AS first", "root AS end", "best.source", "best.theirs"
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        remaining_indices = flatten(
            zip_with(starts, ends, lambda start, end: index_range(start, end))
        )
        return array_join(transform(remaining_indices, lambda i: words[i]), "")

    return let(
        extract_matches(text, f"{SPACE_PATTERN}*+{WORD_PATTERN}{SPACE_PATTERN}*"),
        join_remaining_words,
    )
