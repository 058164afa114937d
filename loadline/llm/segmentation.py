"""Segment concatenated names such as "cheapflights" into their most likely words."""

import bisect
import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    flatten,
    least,
    lit,
    log,
    lower,
    md5,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)

from loadline.frames import create_small_df, union_by_name
from loadline.llm.text import extract_matches, index_range
from loadline.workspace import materialize

# Maximum length of the word prefix used as the join key. Candidates are then matched in full.
_STEM = 24
_NAME_PATTERN = r"\p{L}+"
_LEXICON_PROBABILITY = 1e-4
_COST_PER_UNKNOWN_LETTER = math.log(10)


def extract_names(text: Column) -> Column:
    """Extract the lowercased sequences of consecutive letters from a text."""
    return extract_matches(lower(text), _NAME_PATTERN)


def segment_names(
    names: DataFrame, corpus: DataFrame, lexicon: Collection[str] = ()
) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words`` under a unigram model.

    Word counts come from the ``text`` column of ``corpus``. Words in ``lexicon`` get at least the
    probability of a common word. Each letter makes an out-of-vocabulary word ten times less likely.
    The vocabulary stays distributed and is joined to the substrings of the names. Names and words
    may have any length.
    """
    tokens = corpus.select(explode(extract_names(col("text"))).alias("word"))
    counts = materialize(tokens.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    lexicon_df = create_small_df(
        names.sparkSession, "word string", [{"word": word} for word in lexicon]
    )
    cost = -log(coalesce(col("count") / total, lit(_LEXICON_PROBABILITY)))
    vocabulary = union_by_name(counts, lexicon_df).select(
        substring("word", 1, _STEM).alias("stem"), cost.alias("cost"), "word"
    )
    # Key by digest to avoid shuffling the full name with each of its substrings.
    distinct_names = materialize(
        names.select("name", unhex(md5("name")).alias("digest")).distinct()
    )
    candidates = (
        distinct_names.select("digest", explode(_substrings(col("name"))).alias("stem"))
        .join(vocabulary, "stem")
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("cost", "word")), asc=False).alias("known"))
    )
    known_words = F.filter(
        coalesce("known", array()), lambda entry: contains("name", entry["word"])
    )
    lattices = distinct_names.join(candidates, "digest", "left").withColumn(
        "known", known_words
    )

    @arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, candidate_batch: pa.Array) -> pa.Array:
        cost_maps = (
            {entry["word"]: entry["cost"] for entry in entries}
            for entries in candidate_batch.to_pylist()
        )
        pairs = zip(name_batch.to_pylist(), cost_maps)
        words = [viterbi(name, costs, math.log(total + 1)) for name, costs in pairs]
        return pa.array(words, pa.list_(pa.string()))

    return lattices.select("name", segment_batch("name", "known").alias("words"))


def viterbi(name: str, costs: dict[str, float], unknown_cost: float) -> list[str]:
    """Return the minimum-cost segmentation, breaking ties by the longest last word.

    All unknown words have the same per-letter cost, so the ranking of their candidate start
    positions does not depend on the end position.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    lengths = {len(word) for word in costs}
    ranked_starts = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = (end - length for length in lengths if length <= end)
        last_word_costs = {
            start: costs[word] for start in starts if (word := name[start:end]) in costs
        }
        for _, start in ranked_starts:
            if start not in last_word_costs:
                last_word_costs[start] = unknown_cost + _COST_PER_UNKNOWN_LETTER * (
                    end - start
                )
                break
        best.append(
            min(
                (best[start][0] + cost, start)
                for start, cost in last_word_costs.items()
            )
        )
        bisect.insort(
            ranked_starts, (best[end][0] - _COST_PER_UNKNOWN_LETTER * end, end)
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _substrings(name: Column) -> Column:
    def get_substrings_at(start: Column) -> Column:
        lengths = sequence(lit(1), least(F.length(name) - start, lit(_STEM)))
        return transform(lengths, lambda length: name.substr(start + 1, length))

    starts = index_range(lit(0), F.length(name))
    return array_distinct(flatten(transform(starts, get_substrings_at)))
