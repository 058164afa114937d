"""Scan text for secrets: known credential patterns and long tokens that appear random."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loadline.llm.randomness import fit_cutoffs
from loadline.llm.rows import add_derived_columns
from loadline.llm.text import document_text, let, extract_matches, running_totals


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags matches of ``pattern`` whose ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Password or key assignments, cloud access keys, and long hexadecimal keys.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    false_discovery_rate: float = 0.02,
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points, with exclusive ends.

    Matches of ``rules`` are always reported. Other long tokens are reported as kind "random" unless
    the ``randomness`` tests classify them as structured. The test cutoffs are fitted in a first
    pass over the distinct tokens of all documents.

    Spans are sorted by start, then by rule order, and spans of different kinds may overlap. All
    input rows are preserved, and null or empty texts have no secrets. Long texts are never
    truncated, and empty input returns no rows.
    """
    text = document_text()
    tokens = docs.select(
        explode(extract_matches(text, CANDIDATE_PATTERN.pattern)).alias("token")
    )
    cutoffs = fit_cutoffs(tokens, false_discovery_rate)
    span_arrays = [
        _find_match_spans(text, rule, rank) for rank, rule in enumerate(rules)
    ]
    span_arrays.append(
        _find_match_spans(text, CANDIDATE_PATTERN, len(rules), cutoffs.looks_random)
    )
    sorted_spans = transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return add_derived_columns(docs, sorted_spans, lambda secrets: {"secrets": secrets})


def _find_match_spans(
    text: Column,
    rule: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the spans of accepted matches. Offsets are running totals of match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            let(offset_deltas, running_totals),
            lambda match, end: struct(
                end - length(match), lit(rank), end, lit(rule.kind)
            ),
        )
        valid_spans = zip_with(
            spans,
            extract_matches(text, rule.pattern, rule.group) if rule.group else matches,
            lambda span, value: when(
                (length(value) >= rule.least) & predicate(value), span
            ),
        )
        return when(
            size(matches) > 0, array_compact(valid_spans).cast(_SPANS_SCHEMA)
        ).otherwise(array())

    return let(extract_matches(text, rule.pattern), build_spans)
