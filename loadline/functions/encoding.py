"""Encode body measurements and categorical survey answers as numeric features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from loadline.functions import vocabulary
from loadline.functions.basics import ColumnOrName, column, finite


def bmi(height_cm: ColumnOrName, weight_kg: ColumnOrName) -> Column:
    """Return the body mass index, or null if the height is 0."""
    height_m = column(height_cm) / 100
    return finite(try_divide(weight_kg, height_m * height_m))


def _encode_ordinal(value: ColumnOrName, *scales: Sequence[str]) -> Column:
    """Encode the lowest level of any scale as 0, the highest as 2, and anything else as 1."""
    low, _, high = zip(*scales)
    return (
        when(column(value).isin(*low), 0)
        .when(column(value).isin(*high), 2)
        .otherwise(1)
    )


def answer_code(answer: ColumnOrName) -> Column:
    """Encode an end-of-day survey answer. All three questions share one mapping."""
    return _encode_ordinal(
        answer, vocabulary.VOLUMES, vocabulary.FATIGUES, vocabulary.WORKLOAD_PREFERENCES
    )


def condition_code(status: ColumnOrName) -> Column:
    return _encode_ordinal(status, vocabulary.CONDITIONS)


def career_code(career: ColumnOrName) -> Column:
    """Encode a career level. Only English values are mapped; Korean values default to 1."""
    return _encode_ordinal(career, vocabulary.CAREERS)


def codes() -> dict[str, Column]:
    """Return the encoded feature columns for the career level and the four survey answers."""
    return {
        "career_enc": career_code("career"),
        "finish1_enc": answer_code("finish1"),
        "finish2_enc": answer_code("finish2"),
        "finish3_enc": answer_code("finish3"),
        "condition_enc": condition_code("condition_status"),
    }
