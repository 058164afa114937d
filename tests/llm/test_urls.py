"""Tests for URL parsing, rules, word segmentation and classification. All URLs are synthetic."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from loadline.llm import queries, segmentation, urls
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import make_df, records, read_stored_rows, collect_sorted_tuples

BENIGN_WORDS = "garden city news roads library recipes school weather".split()
SUSPICIOUS_WORDS = "lucky bonus spin".split()


@pytest.fixture
def texts(spark):
    text = " ".join(
        BENIGN_WORDS
        + SUSPICIOUS_WORDS
        + "www test a an ro in cheap flights the rapist".split()
    )
    return make_df(
        spark, "text string", [(text.title(),), ("therapist " * 3,), (None,)]
    )


def pages(spark, *page_urls: str | None):
    return make_df(spark, "page_id long, url string", list(enumerate(page_urls)))


def test_parses_urls_and_applies_longest_matching_rule(spark, texts):
    cases = {
        "HTTP://Blog.Example.ORG/es/x?y#z": (
            "blog.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "x://com/de/a://b/c": ("com", "/de/a://b/c", "com/de/"),
        "http://a.org": ("a.org", "", None),
        "http://a.org?/es/": ("a.org", "", None),
        "http://ÉA.org:80/\n": ("Éa.org:80", "/\n", None),
        "://": ("", "", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://{'ab' * 5000}/{'x/' * 50_000}": (
            "ab" * 5000,
            "/" + "x/" * 50_000,
            None,
        ),
    }
    classified = records(
        urls.classify_urls(pages(spark, *cases, *cases), texts, queries.URL_RULES)
    )
    assert Counter(row["url"] for row in classified) == dict.fromkeys(cases, 2)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES} | {None: "allow"}
    for row in classified:
        assert (row["host"], row["path"], row["rule"]) == cases[row["url"]]
        assert row["verdict"] == verdicts[row["rule"]]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    for _ in range(100):
        name = "".join(rng.choices("ab", k=8))
        costs = {
            "".join(rng.choices("ab", k=n % 4 + 1)): rng.random() * 9 for n in range(9)
        }

        def total_cost(words: list[str]) -> float:
            return sum(costs.get(word, 3 + math.log(10) * len(word)) for word in words)

        splits = (
            [0, *offsets, 8]
            for n in range(8)
            for offsets in itertools.combinations(range(1, 8), n)
        )
        min_cost = min(
            total_cost([name[a:b] for a, b in itertools.pairwise(split)])
            for split in splits
        )
        words = segmentation.viterbi(name, costs, 3)
        assert "".join(words) == name and total_cost(words) == pytest.approx(min_cost)


def test_segments_names_by_corpus_word_frequency(spark, texts):
    expected = {
        "cheapflights": ["cheap", "flights"],
        "therapist": ["therapist"],
        "cityroads": ["city", "roads"],
        "qqqcasinonews": ["qqq", "casino", "news"],
    }
    names_df = make_df(spark, "name string", [(name,) for name in expected] * 2)
    segmented_df = segmentation.segment_names(names_df, texts, urls.BLOCKED_WORDS)
    assert collect_sorted_tuples(segmented_df) == sorted(expected.items())


def test_learns_to_block_words_that_cooccur_with_blocked_words(spark, texts):
    allowed = [
        f"http://www.{a}{b}.test/{b}"
        for a, b in itertools.permutations(BENIGN_WORDS, 2)
    ]
    blocked = [
        f"http://www.{a}{seed}{b}.test/"
        for seed in ("casino", "poker", "slots")
        for a, b in itertools.permutations(SUSPICIOUS_WORDS, 2)
    ]
    blocked.append("http://luckyspin.test/bonus")
    blocked_df = urls.classify_urls(pages(spark, *allowed, *blocked), texts).filter(
        "verdict = 'block'"
    )
    assert collect_sorted_tuples(blocked_df, "url") == [
        (url,) for url in sorted(blocked)
    ]


def test_scores_from_labelled_examples_match_naive_bayes_log_odds(spark, texts):
    labelled = [
        ("a://luckyspin", True),
        ("a://citynews/spin", False),
        ("a://news", False),
    ]
    examples_df = make_df(
        spark, "url string, blocked boolean", [*labelled * 2, ("a://city", None)]
    )
    scored_df = urls.classify_urls(
        pages(spark, "a://spinspin/news/new"), texts, examples=examples_df
    )
    spin = (1 / 2 + 1 / 6) / (1 / 4 + 1 / 6)
    news = (1 / 6) / (2 / 4 + 1 / 6)
    assert scored_df.first().block_score == pytest.approx(
        math.log(2 / 3 * spin**2 * news), abs=1e-5
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, texts):
    pages_df = with_colliding_columns(pages(spark, "http://casino.test/", None))
    assert_colliding_columns_preserved(
        urls.classify_urls(pages_df, with_colliding_columns(texts.limit(0))), "host"
    )
    assert urls.classify_urls(pages(spark), texts).isEmpty()


def test_long_words_and_names_stay_intact(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefgh", k=length)) for length in (24, 25, 63, 64, 3000)
    ]
    fragments = [fragment for word in words for fragment in (word[:12], word[12:])]
    texts_df = make_df(spark, "text string", [(" ".join(words * 500 + fragments),)])
    names_df = make_df(spark, "text string", [(word * 2,) for word in words])
    names_df = names_df.select(
        segmentation.extract_names(names_df.text)[0].alias("name")
    )
    assert collect_sorted_tuples(
        segmentation.segment_names(names_df, texts_df)
    ) == sorted((w * 2, [w, w]) for w in words)


def test_url_verdicts_query_matches_reference_naive_bayes(spark, larger_dir):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    html = (page["html"] or "" for page in read_stored_rows(larger_dir, "pages"))
    word_counts = Counter(
        word for text in html for word in tokenize(re.sub("<[^<>]*>", " ", text))
    )
    total = word_counts.total()
    costs = {word: -math.log(count / total) for word, count in word_counts.items()}
    costs |= {
        word: -math.log(max(word_counts[word] / total, 1e-4))
        for word in urls.BLOCKED_WORDS
    }

    classified = records(queries.url_verdicts(spark, str(larger_dir)))
    examples = {}
    names = {name for row in classified for name in tokenize(row["host"])}
    splits = {
        name: segmentation.viterbi(name, costs, math.log(total + 1)) for name in names
    }
    for row in classified:
        host_words = [word for name in tokenize(row["host"]) for word in splits[name]]
        features = [word for word in host_words if word not in urls.BLOCKED_WORDS]
        examples[row["host"], row["path"]] = (
            features != host_words,
            features + tokenize(row["path"]),
        )
    class_counts = Counter(label for label, _ in examples.values())
    token_counts = [Counter(), Counter()]
    for label, tokens in examples.values():
        token_counts[label].update(tokens)

    def log_likelihood(label: bool, tokens: list[str]) -> float:
        n_tokens = token_counts[label].total()
        smoothing = 1 / (token_counts[0].total() + token_counts[1].total())
        factors = [
            class_counts[label] + 1,
            *(token_counts[label][token] / n_tokens + smoothing for token in tokens),
        ]
        return sum(map(math.log, factors))

    for row in classified:
        label, tokens = examples[row["host"], row["path"]]
        score = log_likelihood(True, tokens) - log_likelihood(False, tokens)
        assert (row["listed"], row["block_score"]) == (
            label,
            pytest.approx(score, abs=1e-4),
        )
        assert row["rule"] or row["verdict"] == ("block" if score > 0 else "allow")
