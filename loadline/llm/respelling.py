"""Replace spelling variants in document text with their root spelling.

Only each document's distinct words are joined to the variants, so a document receives just the
replacements it needs. No task holds the full vocabulary.
"""

import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    when,
)

from loadline.llm.rows import add_lookup_columns, build_document_key
from loadline.llm.spelling import LETTER_PATTERN, MIN_LETTERS
from loadline.llm.text import ascii_lower, extract_matches
from loadline.workspace import materialize, materialize_with_cleanup

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Replace whole-word matches in ``text`` using the ``word`` to ``root`` mapping in ``variants``.

    ``variants`` is the output of ``spelling.group_variants``, which also groups valid words that
    happen to resemble a more frequent one, so pass only rows you trust. If a word is listed more
    than once, its first root in code point order is used. Initial capitals and all caps are
    preserved for A-Z.

    Null and empty texts are unchanged, and long texts are never truncated. Ids may be null or
    duplicated, other columns are preserved, and empty input returns no rows.
    """

    def build_replacements() -> DataFrame:
        corrections = variants.filter(col("word") != col("root"))
        # Materialize so that Spark knows the size and can split partitions skewed by frequent words.
        roots = materialize(
            corrections.groupBy("word").agg(F.min("root").alias("root"))
        )
        tokens = array_distinct(
            extract_matches(
                ascii_lower(col("text")), f"{LETTER_PATTERN}{{{min_letters},}}"
            )
        )
        words = docs.select(
            build_document_key().alias("key"), explode(tokens).alias("word")
        )
        pairs = collect_set(array("word", "root")).alias("pairs")
        return words.join(roots, "word").groupBy("key").agg(pairs)

    def apply_replacements(lookup_row: Column) -> dict[str, Column]:
        affected_text = when(isnotnull(lookup_row), col("text"))
        rewritten = arrow_udf(_rewrite_texts, "string")(
            affected_text, lookup_row["pairs"]
        )
        return {"text": coalesce(rewritten, col("text"))}

    return add_lookup_columns(
        docs,
        build_document_key(),
        materialize_with_cleanup(docs.sparkSession, build_replacements),
        apply_replacements,
    )


def _rewrite_texts(texts: pa.Array, pairs: pa.Array) -> pa.Array:
    def rewrite(text: str, roots: dict[str, str]) -> str:
        return re.sub(
            f"{LETTER_PATTERN}+", lambda match: _root_of(match[0], roots), text
        )

    rows = (
        (text.as_py(), replacements.as_py()) for text, replacements in zip(texts, pairs)
    )
    return pa.array(
        (text and rewrite(text, dict(replacements)) for text, replacements in rows),
        pa.string(),
    )


def _root_of(token: str, roots: dict[str, str]) -> str:
    word = token.translate(_LOWER)
    if (root := roots.get(word)) is None:
        return token
    if word != token == token.translate(_UPPER):
        return root.translate(_UPPER)
    return root if token[0] == word[0] else root[:1].translate(_UPPER) + root[1:]
