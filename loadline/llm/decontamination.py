"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every w consecutive k-grams, the one with the lowest hash is kept as a fingerprint. Two texts
that share w + k - 1 words thus share a fingerprint, although only 2 / (w + 1) of the k-grams are
joined. Each hit is expanded to the surrounding word windows, which are compared exactly.

Items shorter than a window need denser fingerprints. They use separate winnowing configs to avoid
raising the fingerprint density for other items. All configs run in one scan of the documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadline.llm.rows import (
    add_lookup_columns,
    broadcast_if_small,
    build_document_key,
    get_unused_column_name,
)
from loadline.llm.text import (
    ascii_lower,
    count_matches,
    document_text,
    let,
    extract_matches,
    merge_spans,
    index_range,
    map_sliding_windows,
    span,
    sum_span_lengths,
)
from loadline.workspace import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Digits, ASCII letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BLOCK_WORDS = 512
_POSITION_MASK = 2**20 - 1


@dataclass(frozen=True)
class _WinnowingConfig:
    """Winnowing parameters that guarantee detection of windows of the given lengths."""

    gram: int
    lengths: tuple[int, ...]

    @property
    def width(self) -> int:
        return min(self.lengths) - self.gram + 1

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of a k-gram."""
        return max(self.lengths) - self.gram


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Matching ignores ASCII case and punctuation. A window is ``window`` consecutive words of an
    item, or all the words of a shorter item. Every word inside an occurrence of a window is a hit.
    ``gram`` affects only performance. Adds ``n_words``, ``n_hit``, ``hit_spans`` (word positions,
    end-exclusive), the sorted ``item_ids`` and ``contaminated``.

    All input rows are preserved, and duplicate rows get identical results. Null and empty texts
    have no words in either input. An item with a null id contaminates but is not listed, and items
    that share an id are listed once. Texts are never truncated. Empty ``docs`` produce no rows,
    and an empty benchmark produces no hits.
    """
    windows = materialize(_extract_item_windows(benchmark, window))
    hits = materialize(_find_occurrences(docs, windows, window, gram))
    distinct_spans = collect_set(span(col("start"), col("end")))
    spans = hits.groupBy("key").agg(merge_spans(distinct_spans).alias("spans"))
    items = (
        hits.select("key", "phrase")
        .distinct()
        .join(windows, "phrase")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        hit_spans = coalesce(lookup_row["spans"], array())
        return {
            "n_words": count_matches(document_text(), _WORD).cast("long"),
            "n_hit": sum_span_lengths(hit_spans),
            "hit_spans": hit_spans,
            "item_ids": coalesce(lookup_row["items"], array()),
            "contaminated": lookup_row.isNotNull(),
        }

    return add_lookup_columns(
        docs,
        build_document_key(),
        materialize(spans.join(items, "key")),
        build_output_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input schema."""
    hits = _find_occurrences(
        docs, materialize(_extract_item_windows(benchmark, window)), window, gram
    )
    key_column = get_unused_column_name(docs, "key")
    contaminated_keys = materialize(
        hits.select(col("key").alias(key_column)).distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        build_document_key() == col(key_column),
        "left_anti",
    )


def winnow(words: Column, gram: int, width: int) -> Column:
    """Return the start positions of a block's fingerprints. Hash ties go to the leftmost k-gram."""

    def hash_with_position(tokens: list[Column], start: Column) -> Column:
        return xxhash64(*tokens).bitwiseAND(~_POSITION_MASK) + start

    min_hashes = let(
        map_sliding_windows(words, gram, hash_with_position),
        lambda hashes: map_sliding_windows(
            hashes, width, lambda values, _: least(*values) if width > 1 else values[0]
        ),
    )
    return transform(
        array_distinct(min_hashes), lambda x: x.bitwiseAND(_POSITION_MASK).cast("int")
    )


def _words() -> Column:
    return extract_matches(ascii_lower(document_text()), _WORD)


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct pairs of ``item_id`` and window text (``phrase``)."""

    def build_phrases(words: Column) -> Column:
        single_phrase = when(
            size(words).between(1, window), array(array_join(words, " "))
        )
        return single_phrase.otherwise(
            map_sliding_windows(
                words, window, lambda tokens, _: concat_ws(" ", *tokens)
            )
        )

    return benchmark.select(
        "item_id", explode(let(_words(), build_phrases)).alias("phrase")
    ).distinct()


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, window: int, gram: int
) -> DataFrame:
    """Find every occurrence (``key``, ``start``, ``end``) of a window. May return duplicates."""
    items = windows.select(split("phrase", " ").alias("words"))
    lengths = [length for (length,) in items.select(size("words")).distinct().collect()]
    configs = _build_winnowing_configs(lengths or [window], window, gram)
    matches_config_length = _select_by_winnowing_config(
        configs, lambda config: size("words").isin(*config.lengths)
    )
    item_fingerprints = (
        _compute_fingerprints(items, configs)
        .filter(matches_config_length)
        .select("fingerprint")
        .distinct()
    )
    doc_fingerprints = _compute_fingerprints(
        _split_into_blocks(docs, window - 1), configs
    )
    hits = doc_fingerprints.join(
        broadcast_if_small(materialize(item_fingerprints)), "fingerprint", "left_semi"
    )
    return _expand_hits_to_windows(hits, configs).join(windows, "phrase", "left_semi")


def _build_winnowing_configs(
    lengths: Sequence[int], window: int, gram: int
) -> list[_WinnowingConfig]:
    """Group the window lengths into winnowing configs.

    Full windows share one config, and shorter items with at least one k-gram share another. Each
    remaining length gets its own.
    """
    full_lengths = [length for length in lengths if length == window]
    partial_lengths = [length for length in lengths if gram <= length < window]
    sub_gram_groups = (
        [length] for length in sorted(lengths) if length < min(gram, window)
    )
    groups = filter(None, [full_lengths, partial_lengths, *sub_gram_groups])
    return [
        _WinnowingConfig(min(gram, *group), tuple(sorted(group))) for group in groups
    ]


def _select_by_winnowing_config(
    configs: Sequence[_WinnowingConfig],
    get_value: Callable[[_WinnowingConfig], Column | int],
) -> Column:
    """Select ``get_value(config)`` for the config whose index is in the ``sieve`` column."""
    case_expr = lit(get_value(configs[0]))
    for index, config in enumerate(configs[1:], 1):
        case_expr = when(col("sieve") == index, get_value(config)).otherwise(case_expr)
    return case_expr


def _split_into_blocks(docs: DataFrame, overlap: int) -> DataFrame:
    """Split each document's ``words`` into overlapping blocks to bound downstream row size."""

    def split_words(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            positions = index_range(
                offset, least(offset + _BLOCK_WORDS + overlap, size(words))
            )
            block_words = transform(positions, lambda position: words[position])
            return struct(offset.alias("offset"), block_words.alias("words"))

        return transform(index_range(lit(0), size(words), _BLOCK_WORDS), build_block)

    keyed_docs = docs.select(build_document_key().alias("key"), "text")
    return keyed_docs.select("key", inline(let(_words(), split_words)))


def _compute_fingerprints(
    blocks: DataFrame, configs: Sequence[_WinnowingConfig]
) -> DataFrame:
    """Return one row per config (``sieve``) and fingerprint, with the context a window can span."""
    position = col("at")
    radius = _select_by_winnowing_config(configs, lambda config: config.reach)
    start = greatest(position - radius, lit(0))
    end = (
        position
        + _select_by_winnowing_config(configs, lambda config: config.gram)
        + radius
    )

    def hash_gram(config: _WinnowingConfig) -> Column:
        tokens = (get("words", position + offset) for offset in range(config.gram))
        return xxhash64("sieve", *tokens)

    positions_per_config = array(
        *(winnow(col("words"), config.gram, config.width) for config in configs)
    )
    return (
        blocks.withColumn("picks", positions_per_config)
        # A non-outer explode would evaluate "picks" twice, first to filter out empty arrays.
        .select(*blocks.columns, posexplode_outer("picks").alias("sieve", "own_picks"))
        .withColumn("at", explode_outer("own_picks"))
        .filter(position.isNotNull())
        .withColumns(
            {
                "fingerprint": _select_by_winnowing_config(configs, hash_gram),
                "first": start,
                "context": F.slice("words", start + 1, end - start),
            }
        )
    )


def _expand_hits_to_windows(
    hits: DataFrame, configs: Sequence[_WinnowingConfig]
) -> DataFrame:
    """Return the candidate windows within the context of each hit."""

    def build_candidate(tokens: list[Column], position: Column) -> Column:
        start = col("offset") + col("first") + position
        return span(start, start + len(tokens)).withField(
            "phrase", concat_ws(" ", *tokens)
        )

    def expand_context(config: _WinnowingConfig) -> Column:
        return concat(
            *(
                map_sliding_windows(col("context"), length, build_candidate)
                for length in config.lengths
            )
        )

    return hits.select(
        "key", inline(_select_by_winnowing_config(configs, expand_context))
    )
