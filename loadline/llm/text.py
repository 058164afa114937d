"""Column expressions for text and word arrays, all running in time linear in the text length.

Inside a lambda, Spark's ``slice`` copies the entire array, so elements are accessed by index.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def index_range(start: Column, end: Column, step: int = 1) -> Column:
    """Return the integers in ``[start, end)``. Unlike ``sequence``, this never counts down."""
    return when(start < end, sequence(start, end - 1, lit(step))).otherwise(array())


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each window of ``width`` items. Bind ``items`` with ``let``."""
    return transform(
        index_range(lit(0), size(items) - (width - 1)),
        lambda i: func(
            [items[i], *(items[i + offset] for offset in range(1, width))], i
        ),
    )


def running_totals(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) doubling steps."""
    steps = index_range(lit(0), ceil(log2(size(numbers) + 1)).cast("int"))
    return aggregate(
        transform(steps, lambda step: F.pow(2, step).cast("int")),
        numbers,
        lambda sums, offset: transform(
            sums, lambda total, i: total + coalesce(get(sums, i - offset), lit(0))
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (start, end) spans into a sorted array. Ends are exclusive.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1), end + 1) > end
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_and_merge(bound_spans: Column) -> Column:
        starts, ends = (sort_array(bound_spans[name]) for name in ("start", "end"))
        return let(
            starts,
            lambda bound_starts: let(
                ends, lambda bound_ends: merge_sorted(bound_starts, bound_ends)
            ),
        )

    return let(spans, sort_and_merge)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def sum_span_lengths(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
