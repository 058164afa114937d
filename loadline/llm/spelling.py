"""Group spelling variants by mapping each rare spelling to a more frequent neighbor.

Two words are neighbors if they differ by one insertion, deletion or substitution, so they must match
on the left or right half of the shorter word. The vocabulary is sharded by those halves. Each task
builds a bidirectional FM-index over its shard, matches the shared half exactly and extends across
the other half allowing one error. No task holds the full vocabulary or compares words pairwise.

If too many words share a half, such as a common prefix, the remainder of those words is bisected
again until every shard is small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    left,
    lit,
    lower,
    octet_length,
    right,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from loadline.frames import union_by_name
from loadline.llm.arrays import SMALL_BATCH_CONF, rebatch_by_key
from loadline.llm.fm_index import LEFTWARDS, RIGHTWARDS, VocabularyIndex
from loadline.llm.rows import broadcast_if_small
from loadline.llm.text import ascii_lower, extract_matches
from loadline.session import overriding, slice_rows
from loadline.workspace import materialize, materialize_with_cleanup

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2

_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def extract_word_occurrences(
    docs: DataFrame, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per token of at least ``min_letters`` Latin-1 letters.

    Only A-Z is lowercased. Null and empty texts yield no words, long texts are never truncated,
    and input rows are not deduplicated.
    """
    tokens = extract_matches(col("text"), f"{LETTER_PATTERN}{{{min_letters},}}")
    token = col("run")
    is_ascii = octet_length(token) == F.length(token)
    word = when(is_ascii, lower(token)).otherwise(ascii_lower(token))
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the vocabulary (``word``, ``n``) of words that meet the minimum length and count."""
    long_words = occurrences.filter(F.length("word") >= min_letters)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, dominance: float = DOMINANCE_RATIO
) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``, ``form``, ``form_n``, ``root``, ``n_near``.

    ``form`` is the most frequent neighbor if it is at least ``dominance`` times as frequent as the
    word itself, and null otherwise. Ties are broken by code point order. ``root`` is the final word
    reached by following ``form`` transitively.

    Counts of duplicate words are summed, so vocabularies from several corpora can be unioned. Null
    and empty words and those without a positive count are dropped, other columns are ignored, and
    empty input returns no rows. Words may have any length and contain any letters.
    """
    if dominance <= 1:
        raise ValueError("Need dominance > 1, or two words could be each other's form")

    def build_variant_groups() -> DataFrame:
        words = _prepare_vocabulary(vocabulary)
        sort_key = struct((-col("other_n")).alias("rarity"), "other")
        top_neighbor = array_min("near")
        is_dominant = -top_neighbor["rarity"] >= dominance * col("n")
        forms = materialize(
            union_by_name(words, _find_neighbor_pairs(words))
            .repartition("word")
            .groupBy("word", "n")
            .agg(collect_set(when(isnotnull("other"), sort_key)).alias("near"))
            .select(
                "word",
                when(is_dominant, top_neighbor["other"]).alias("form"),
                "n",
                size("near").cast("long").alias("n_near"),
                when(is_dominant, -top_neighbor["rarity"]).alias("form_n"),
            )
        )
        return forms.join(_resolve_roots(forms), "word", "left").select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    with overriding(vocabulary.sparkSession, SMALL_BATCH_CONF):
        return materialize_with_cleanup(vocabulary.sparkSession, build_variant_groups)


def find_edit_neighbors(vocabulary: DataFrame) -> DataFrame:
    """Return all (``word``, ``other``) pairs at edit distance 1, with both counts."""
    return _find_neighbor_pairs(_prepare_vocabulary(vocabulary)).distinct()


def _prepare_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Aggregate to one positive count per word.

    Counts then strictly increase along a chain of forms, which rules out cycles.
    """
    total = F.sum(col("n").cast("long")).alias("n")
    words = vocabulary.filter(F.length("word") > 0).groupBy("word").agg(total)
    return materialize_with_cleanup(
        vocabulary.sparkSession, lambda: words.filter(col("n") > 0)
    )


def _find_neighbor_pairs(words: DataFrame) -> DataFrame:
    """Return neighbor pairs in both directions, without deduplicating across shards."""
    # Each word is indexed with words of the same length, and also searches those one letter shorter.
    lengths = array(F.length("word"), F.length("word") - 1)
    pending = (
        words.withColumn("length", explode(lengths))
        .filter(col("length") > 0)
        .withColumns({"start": lit(0), "end": col("length")})
    )
    finalized_shards = []
    while True:
        pending = _bisect_search_spans(pending)
        shard_sizes = (
            pending.filter(col("end") - col("start") > 1).groupBy("shard").count()
        )
        oversized_shards = materialize(
            shard_sizes.filter(col("count") > slice_rows(words.sparkSession))
        )
        if oversized_shards.isEmpty():
            break
        pending = materialize(pending)
        oversized_shards = broadcast_if_small(oversized_shards)
        finalized_shards.append(pending.join(oversized_shards, "shard", "left_anti"))
        pending = pending.join(oversized_shards, "shard", "left_semi")
    shards = (
        union_by_name(*finalized_shards, pending)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return shards.mapInArrow(_search_shards, _PAIRS_SCHEMA)


def _bisect_search_spans(searches: DataFrame) -> DataFrame:
    """Bisect the span that may contain the edit, keying each ``shard`` by the text outside its span."""
    start, end, length = map(col, ("start", "end", "length"))
    middle = shiftright(start + end, 1)
    halves = array(array(start, middle), array(middle, end))
    prefix_and_suffix = left("word", start), right("word", length - end)
    return (
        searches.withColumn("half", explode(halves))
        .withColumns({"start": col("half")[0], "end": col("half")[1]})
        .withColumn("shard", xxhash64(length, start, end, *prefix_and_suffix))
        .drop("half")
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one batch of complete shards at a time, and run each word's search scheme against it."""
    for batch in rebatch_by_key(batches, "shard"):
        _, shard_indices, shard_sizes = np.unique(
            batch["shard"], return_inverse=True, return_counts=True
        )
        batch = batch.filter(shard_sizes[shard_indices] > 1)
        encoded = batch["word"].dictionary_encode()
        words = encoded.dictionary.to_pylist()
        word_ids = encoded.indices.to_numpy()
        length, start, end = (
            batch[name].to_numpy() for name in ("length", "start", "end")
        )
        length_diff = (
            np.fromiter(map(len, words), np.int64, len(words))[word_ids] - length
        )
        if length_diff.all():
            continue
        index = VocabularyIndex(words, word_ids[length_diff == 0])
        in_right_half = start >= length // 2
        pairs = np.hstack(
            [
                index.within_one_edit(
                    word_ids[in_right_half], start[in_right_half], RIGHTWARDS
                ),
                index.within_one_edit(
                    word_ids[~in_right_half],
                    (end + length_diff)[~in_right_half],
                    LEFTWARDS,
                ),
            ]
        )
        packed_pairs = np.unique(
            np.append(pairs[0] << 32 | pairs[1], pairs[1] << 32 | pairs[0])
        )
        entries = batch.select(["word", "n"]).take(
            np.unique(word_ids, return_index=True)[1]
        )
        word_cols, neighbor_cols = (
            entries.take(ids).columns for ids in np.divmod(packed_pairs, 1 << 32)
        )
        yield pa.record_batch(
            [*word_cols, *neighbor_cols], ["word", "n", "other", "other_n"]
        )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each pass."""
    roots = forms.filter(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        observation = Observation()
        roots = materialize(
            roots.join(roots.toDF("root", "further"), "root", "left")
            .observe(observation, count("further").alias("moved"))
            .select("word", coalesce("further", "root").alias("root"))
        )
        if not observation.get["moved"]:
            return roots
