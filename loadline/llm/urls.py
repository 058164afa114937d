"""URL filtering: apply explicit rules first, then naive Bayes on host and path tokens."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    md5,
    regexp_extract,
    regexp_replace,
    struct,
    unhex,
    when,
)

from loadline.frames import union_by_name
from loadline.llm.rows import add_lookup_columns
from loadline.llm.segmentation import extract_names, segment_names
from loadline.llm.text import ascii_lower
from loadline.operators.skew import salted_join
from loadline.workspace import materialize, materialize_with_cleanup

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate a gambling, adult, drug, piracy, spam or advertising site.
BLOCKED_WORDS = frozenset("""
    bets betting casino gambling jackpot poker roulette slots
    adult escort porn xxx
    pills steroids viagra
    keygen torrent warez
    ads clickbait malware phishing spam
    """.split())

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    texts: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score``, ``verdict`` and ``listed`` per ``url``.

    The longest matching rule applies, with ties broken by list order. If none matches, a URL is
    blocked if its score, the multinomial naive Bayes log odds, is above 0. Hosts are segmented into
    words using the word frequencies in the ``text`` column of ``texts``.

    The model is trained on all distinct ``examples`` (``url``, ``blocked``). If omitted, it is
    trained on the pages themselves, labelled as blocked if ``listed``, i.e. if a host word is in
    ``blocked_words``. Those words are then excluded from the features, so the verdict depends on
    the rest of the host and path and may differ from the label in either direction. A model
    trained on a single class predicts that class.

    All input rows are preserved. A null URL, or one without "://", has an empty host and path. A
    URL with no letters in its host or path has no score and is allowed. Unlabelled examples are
    ignored. URLs and texts are never truncated, and empty input yields no rows.
    """

    def build_scores() -> DataFrame:
        urls = (
            pages.select("url")
            if examples is None
            else union_by_name(pages.select("url"), examples)
        )
        tokens = materialize(_tokenize_urls(urls, texts, blocked_words))
        is_blocked_word = col("in_host") & col("token").isin(*sorted(blocked_words))
        blocklist_flags = materialize(
            tokens.groupBy("key").agg(bool_or(is_blocked_word).alias("listed"))
        )
        if examples is None:
            labels = blocklist_flags.toDF("key", "blocked")
            tokens = tokens.filter(~is_blocked_word)
        else:
            labels = (
                examples.select(_address_key().alias("key"), "blocked")
                .dropna()
                .distinct()
            )
        return _with_log_odds(blocklist_flags, tokens.drop("in_host"), labels)

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        rule = _match_longest_rule(rules)
        model_verdict = when(lookup_row["score"] > 0, BLOCK).otherwise(ALLOW)
        return {
            "rule": rule["name"],
            "block_score": lookup_row["score"],
            "verdict": coalesce(rule["verdict"], model_verdict),
            "listed": coalesce(lookup_row["listed"], lit(False)),
        }

    parsed = pages.withColumns({"host": _host(), "path": _path()})
    return add_lookup_columns(
        parsed,
        _address_key(),
        materialize_with_cleanup(pages.sparkSession, build_scores),
        build_output_columns,
    )


def strip_html_tags(html: Column) -> Column:
    """Replace HTML tags with spaces, which is sufficient for counting words."""
    return regexp_replace(html, "<[^<>]*+>", " ")


def _host() -> Column:
    return ascii_lower(coalesce(regexp_extract("url", _URL_PATTERN, 1), lit("")))


def _path() -> Column:
    return coalesce(regexp_extract("url", _URL_PATTERN, 2), lit(""))


def _address_key() -> Column:
    return unhex(md5(concat(_host(), _path())))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), col("host"))
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*rule_matches, lit(None).cast("struct<name:string,verdict:string>"))


def _tokenize_urls(
    urls: DataFrame, texts: DataFrame, lexicon: Collection[str]
) -> DataFrame:
    """Split each distinct address (``key``) into words (``token``), keeping duplicate tokens."""
    columns = _address_key().alias("key"), _host().alias("host"), _path().alias("path")
    addresses = materialize(urls.select(*columns).distinct())
    names = addresses.select("key", explode(extract_names(col("host"))).alias("name"))
    host_words = salted_join(
        names,
        materialize(segment_names(names, texts, lexicon)),
        "name",
        spread_by="key",
    )
    path_words = addresses.withColumn("words", extract_names(col("path")))
    return union_by_name(
        host_words.select(
            "key", explode("words").alias("token"), lit(True).alias("in_host")
        ),
        path_words.select(
            "key", explode("words").alias("token"), lit(False).alias("in_host")
        ),
    )


def _with_log_odds(
    addresses: DataFrame, tokens: DataFrame, labels: DataFrame
) -> DataFrame:
    """Fit naive Bayes on the labelled addresses and add a log-odds ``score`` to every address."""
    class_counts = count_if("blocked").alias("bad"), count_if(~col("blocked")).alias(
        "good"
    )
    token_counts = materialize(
        tokens.join(labels, "key").groupBy("token").agg(*class_counts)
    )
    n_blocked_urls, n_allowed_urls = labels.agg(*class_counts).first()
    n_blocked_tokens, n_allowed_tokens = token_counts.agg(
        F.sum("bad"), F.sum("good")
    ).first()

    # Smooth with pseudo-counts proportional to class size. Equal pseudo-counts would bias every rare
    # word towards the minority class, even a word seen only in the majority class.
    log_ratio = lit(0.0)
    if n_blocked_tokens and n_allowed_tokens:
        smoothing = 1 / (n_blocked_tokens + n_allowed_tokens)
        log_ratio = log(
            (col("bad") / n_blocked_tokens + smoothing)
            / (col("good") / n_allowed_tokens + smoothing)
        )
    # Decimal sums are independent of row order, which keeps borderline verdicts deterministic.
    weights = token_counts.select(
        "token", log_ratio.cast("decimal(8,6)").alias("weight")
    )
    prior = math.log((n_blocked_urls + 1) / (n_allowed_urls + 1))
    weight_sums = (
        salted_join(tokens, weights, "token", spread_by="key")
        .groupBy("key")
        .agg(F.sum("weight"))
    )
    scored = addresses.join(weight_sums.toDF("key", "score"), "key", "left")
    return scored.withColumn(
        "score", coalesce(col("score").cast("double"), lit(0.0)) + prior
    )
