"""Test whether tokens could have been drawn uniformly from the alphabet of their encoding.

Three tests (Knuth, TAOCP vol. 2, 3.3.2) look for structure, and Simes' method combines them into
one p-value. The Benjamini-Hochberg procedure then decides which tokens to reject as non-random. It
is stratified by encoding and length bucket, because the tests have low power on short tokens and
high power on long ones. The false discovery rate is the expected fraction of rejected tokens that
are truly random.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_remove,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    inline,
    instr,
    isnotnull,
    least,
    lit,
    log2,
    octet_length,
    pi,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from loadline.llm.text import count_matches, let, map_sliding_windows

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

_CLASSES = ("[0-9]", "[A-Z]", "[^0-9A-Z]")

# P-values are rounded up to 2 ** (-grade / _GRADES_PER_BIT), so a histogram can replace a sort.
_GRADES_PER_BIT = 16
_TOP_GRADE = 64 * _GRADES_PER_BIT


@dataclass(frozen=True)
class Cutoffs:
    """The minimum grade at which a token is rejected as non-random, per stratum."""

    grades: dict[str, int]

    def looks_random(self, token: Column) -> Column:
        """Return whether the token passes the randomness tests, or null if no encoding matches."""
        pairs = (lit(part) for pair in self.grades.items() for part in pair)
        grades = create_map(*pairs).cast("map<string,int>")

        def is_below_cutoff(result: Column) -> Column:
            cutoff = try_element_at(grades, result["stratum"])
            return _grade(result["p"]) < coalesce(cutoff, lit(_TOP_GRADE))

        return let(run_randomness_tests(token), is_below_cutoff)


def fit_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> Cutoffs:
    """Run Benjamini-Hochberg on all distinct values of ``token``.

    Only one row per stratum is collected: at most eight encodings times 31 length buckets.
    """
    histogram = (
        tokens.select("token")
        .distinct()
        .select(inline(array(run_randomness_tests(col("token")))))
        .filter(isnotnull("p"))
        .groupBy("stratum", _grade(col("p")).alias("grade"))
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    min_grades = (
        histogram.withColumn("allowed", critical_value)
        .filter(F.pow(2, -col("grade") / _GRADES_PER_BIT) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("grade"))
    )
    return Cutoffs(dict(min_grades.collect()))


def run_randomness_tests(token: Column) -> Column:
    """Return each test's p-value, the combined ``p`` and ``stratum``; null if no encoding fits."""

    def run_tests(encoding: Column) -> Column:
        p_values = struct(
            _uniformity_test(token, encoding).alias("uniformity"),
            _runs_test(token, encoding).alias("runs"),
            _serial_correlation_test(token, encoding["alphabet"]).alias("serial"),
        )
        stratum = concat_ws("/", encoding["name"], floor(log2(F.length(token))))
        result = let(
            p_values,
            lambda p: p.withField("p", _simes(p)).withField("stratum", stratum),
        )
        return when(encoding.isNotNull(), result)

    return let(_detect_encoding(token), run_tests)


def _detect_encoding(token: Column) -> Column:
    """Return the matching encoding with the smallest alphabet.

    Single-case encodings require a digit, since they would otherwise match ordinary words.
    """
    choices = []
    for name, alphabet in ALPHABETS.items():
        digit_lookahead = "(?=.*[0-9])" if len(alphabet) < len(_BASE62) else ""
        class_probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet) for pattern in _CLASSES
        ]
        fields = {"name": name, "alphabet": alphabet, "class_shares": class_probs}
        choices.append(
            when(
                token.rlike(rf"\A{digit_lookahead}[{re.escape(alphabet)}]++\z"),
                struct(*(lit(value).alias(field) for field, value in fields.items())),
            )
        )
    return coalesce(*choices)


def _uniformity_test(token: Column, encoding: Column) -> Column:
    """Run chi-squared tests on symbol and character class frequencies.

    Character classes get enough observations per bin even for short tokens.
    """
    length = F.length(token)
    size = F.length(encoding["alphabet"])
    squared_counts = transform(
        split(encoding["alphabet"], ""),
        lambda symbol: F.pow(
            octet_length(token) - octet_length(replace(token, symbol)), 2
        ),
    )
    symbol_p_value = _chi_squared_tail(
        _total(squared_counts) * size / length - length, size - 1
    )

    class_probs = encoding["class_shares"]
    terms = zip_with(
        array(*(count_matches(token, pattern) for pattern in _CLASSES)),
        class_probs,
        lambda observed, prob: try_divide(
            F.pow(observed - length * prob, 2), length * prob
        ),
    )
    n_classes = F.size(array_remove(class_probs, 0.0))
    class_p_value = _chi_squared_tail(_total(array_compact(terms)), n_classes - 1)
    return least(2 * symbol_p_value, 2 * class_p_value, lit(1.0))


def _runs_test(token: Column, encoding: Column) -> Column:
    """Test whether transitions between digits, uppercase and other symbols match chance rates."""
    n_pairs = F.length(token) - 1
    p_same_pair = _total(transform(encoding["class_shares"], lambda prob: prob**2))
    p_same_triple = _total(transform(encoding["class_shares"], lambda prob: prob**3))
    transitions = (
        count_matches(token, "|".join(f"{pattern}+" for pattern in _CLASSES)) - 1
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2.0 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _two_sided_p_value(
        try_divide(transitions - n_pairs * (1 - p_same_pair), sqrt(variance))
    )


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    """Test for lag-1 autocorrelation in the symbols' alphabet positions."""
    size = F.length(alphabet)
    centered = transform(
        split(token, ""), lambda char: instr(alphabet, char) - (size + 1) / 2
    )
    products = let(
        centered,
        lambda positions: map_sliding_windows(
            positions, 2, lambda pair, _: pair[0] * pair[1]
        ),
    )
    stddev = (size * size - 1) / 12 * sqrt(F.length(token) - 1)
    return _two_sided_p_value(try_divide(_total(products), stddev))


def _simes(p_values: Column) -> Column:
    ranked = sort_array(
        array(p_values["uniformity"], p_values["runs"], p_values["serial"])
    )
    return array_min(transform(ranked, lambda p, rank: 3 * p / (rank + 1)))


def _grade(p: Column) -> Column:
    """Quantize a p-value to a grade, preserving nulls.

    A p-value of 0 gets the top grade, because log2(0) is null and ``least`` skips nulls.
    """
    grade = least(floor(-log2(p) * _GRADES_PER_BIT), lit(_TOP_GRADE))
    return when(p.isNotNull(), grade.cast("int"))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    z = (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    return let(
        z,
        lambda x: when(x > 0, _two_sided_p_value(x) / 2).otherwise(
            1 - _two_sided_p_value(x) / 2
        ),
    )


def _two_sided_p_value(z: Column) -> Column:
    """Approximate P(|Z| > |z|) for a standard normal Z (Abramowitz and Stegun, formula 26.2.16)."""

    def compute_tail_probability(x: Column) -> Column:
        t = 1 / (1 + 0.33267 * x)
        density = exp(-x * x / 2) / sqrt(2 * pi())
        return 2 * density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))

    return let(F.abs(z), compute_tail_probability)
