"""Quality rules: a table of thresholds, compiled into a single projection over the text.

The ratios follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
)

from loadline.llm.rows import add_derived_columns
from loadline.llm.text import (
    WORD_PATTERN,
    count_matches,
    document_text,
    let,
    extract_matches,
    merge_spans,
    map_sliding_windows,
    sum_span_lengths,
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

# Maps each metric to its (numerator, denominator) counts. Raw counts have no denominator.
METRICS = {
    "words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "short_line_share": ("n_short_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds that a metric must fall within for a document to pass."""

    measure: str
    least: float = -math.inf
    most: float = math.inf

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"No measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )


THRESHOLDS = (
    Threshold("words", least=50),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbols_per_word", most=0.1),
    Threshold("capital_share", most=0.3),
    Threshold("stop_word_share", least=0.06),
    Threshold("repeated_word_share", most=0.5),
    Threshold("duplicate_line_share", most=0.4),
    Threshold("short_line_share", most=0.8),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts used by METRICS, the out-of-bounds metrics (``failed``) and a ``kept`` flag.

    Each row is evaluated independently on its full text, so ids and duplicate rows do not matter.
    Null text is treated as empty, and 0/0 ratios are 0. Bounds are inclusive. An empty input
    returns no rows.
    """

    def build_quality_columns(counts: Column) -> dict[str, Column]:
        violations = (
            when(
                ~_compute_metric(counts, rule.measure).between(rule.least, rule.most),
                rule.measure,
            )
            for rule in thresholds
        )
        failed = array_compact(array(*violations).cast("array<string>"))
        names = dict.fromkeys(
            name for pair in METRICS.values() for name in pair if name
        )
        return {name: counts[name] for name in names} | {
            "failed": failed,
            "kept": size(failed) == 0,
        }

    return add_derived_columns(
        docs, _compute_text_counts(document_text(), stop_words), build_quality_columns
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with exactly the input columns."""
    packed = docs.select(struct("*").alias("row"), "text")
    return assess_quality(packed, thresholds, stop_words).filter("kept").select("row.*")


def _compute_metric(counts: Column, name: str) -> Column:
    numerator, denominator = METRICS[name]
    return (
        counts[numerator] / greatest(counts[denominator], lit(1))
        if denominator
        else counts[numerator]
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        matched_stop_words = F.filter(
            words, lambda word: lower(word).isin(*sorted(stop_words))
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_stop_words": size(matched_stop_words),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_short_lines": count_matching_lines(r"\A\s*+(?:\S++\s*+){1,3}\z"),
            "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•]"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_matches(text, WORD_PATTERN),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(ngram_words: list[Column], start: Column) -> Column:
        phrase = concat_ws(" ", *ngram_words).alias("phrase")
        return struct(
            phrase, start.alias("start"), (start + _REPEAT_WIDTH).alias("end")
        )

    def count_covered_words(ngrams: Column) -> Column:
        def has_adjacent_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == before) | (ngram["phrase"] == after)

        return sum_span_lengths(merge_spans(F.filter(ngrams, has_adjacent_duplicate)))

    return let(
        sort_array(map_sliding_windows(words, _REPEAT_WIDTH, build_ngram)),
        count_covered_words,
    )
