"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    *"key _key __KEY row words count hash _hash _found _record _draw _bucket _slice".split(),
    *"size kept place content first host".split(),
)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words mixed with stop words, twelve per line."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(["the", "of", "and", "with"])
            if rng.random() < 0.2
            else _make_word(n)
        )
        for n in rng.choices(range(vocabulary), k=num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def _make_word(number: int) -> str:
    return "w" + "".join("aéioukltmn"[int(digit)] for digit in f"{number:04}")


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "É é\u00a0K \u212a\x1c😀\x00 İ\u2003x\x85y"),
    (905, "a " * 300),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (906, generate_text(907, 70)),
    (None, generate_text(908, 80)),
    (None, None),
    (-(2**63), "\n\nlowest id\n"),
]
LONG_ROW = (999, generate_text(999, 120_000, vocabulary=9999))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        name for name in (*COLLIDING_COLUMNS, "a.b") if name not in df.columns
    )
    return df.withColumns(dict.fromkeys(extra_columns, lit("mine")))


def assert_colliding_columns_preserved(df: DataFrame, *output_columns: str) -> None:
    """Assert that each colliding column appears once and is unchanged, except output columns."""
    table = df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in {*COLLIDING_COLUMNS, "a.b"}.difference(output_columns):
        assert set(table[name].to_pylist()) == {"mine"}
