"""Test language model scores against in-memory n-gram counts and on held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from loadline.llm import language_model, queries
from loadline.session import SLICE_ROWS
from tests.llm.corpus import (
    LONG_ROW,
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import records, settings, read_stored_rows, collect_sorted_tuples

TRAIN_FILTER = "doc_id % 5 <> 0"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def chain(seed: int, order: int) -> str:
    """Generate Markov text where the last ``order`` words nearly always determine the next."""
    rng = random.Random(seed)
    word_ids = rng.choices(range(12), k=2)
    for _ in range(100):
        use_context = order and rng.random() < 0.9
        word_ids.append(
            (sum(word_ids[-order:]) + 1) % 12 if use_context else rng.randrange(12)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture
def fitted(monkeypatch) -> list[np.ndarray]:
    """Record the interpolation weights of every model fitted during the test."""
    original_fit = language_model.fit_weights
    weights = []

    def fit_and_record(counts) -> np.ndarray:
        weights.append(original_fit(counts))
        return weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_and_record)
    return weights


def test_scores_match_reference_across_chunks_and_buckets(spark, fitted):
    rows = (
        [(n, generate_text(n, n, vocabulary=20)) for n in range(150)]
        + EDGE_CASE_ROWS
        + [LONG_ROW]
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    train_grams = [gram for text in train_texts for gram in trigrams(text)]
    counts = Counter(gram[skip:] for gram in train_grams for skip in range(3))
    context_counts = Counter(gram[skip:2] for gram in train_grams for skip in range(3))
    vocab_size = len({gram[2] for gram in train_grams})
    with settings(
        spark, {SLICE_ROWS: 200, "spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    ):
        scores_df = language_model.score_documents(
            with_colliding_columns(documents(spark, rows)), expr(TRAIN_FILTER)
        )

    def probability(gram: tuple) -> float:
        seen = [skip for skip in (2, 1, 0) if context_counts[gram[skip:2]]]
        count_bucket = context_counts[gram[seen[-1] : 2]].bit_length() * (len(seen) > 1)
        estimates = [
            counts[gram[skip:]] / context_counts[gram[skip:2]] for skip in seen
        ]
        weights = fitted[0][64 * len(seen) + count_bucket].tolist()
        return sum(w * p for w, p in zip(weights, [1 / (vocab_size + 1), *estimates]))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        grams = trigrams(text)
        smoothed_total = len(train_grams) + 0.1 * (vocab_size + 1)
        unigram_score = sum(
            math.log10((counts[gram[2:]] + 0.1) / smoothed_total) for gram in grams
        )
        score = sum(math.log10(probability(gram)) for gram in grams)
        n_in_vocab = sum(counts[gram[2:]] > 0 for gram in grams)
        held_out = doc_id is None or doc_id % 5 == 0
        return (
            doc_id,
            held_out,
            len(grams),
            n_in_vocab,
            len(train_grams),
            unigram_score,
            score,
        )

    actual = collect_sorted_tuples(scores_df.drop("perplexity"))
    expected_by_key = {
        row[:3]: row[3:] for row in (build_expected_row(*row) for row in rows)
    }
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in rows)
    assert all(
        row[3:] == pytest.approx(expected_by_key[row[:3]], rel=1e-9) for row in actual
    )
    # For any context, probabilities over the vocabulary plus one unknown token sum to 1.
    words = [*{gram[2] for gram in train_grams}, "unknown"]
    for context in [
        (None, None),
        ("the", "of"),
        ("unknown", "the"),
        ("the", "unknown"),
    ]:
        assert sum(probability((*context, word)) for word in words) == pytest.approx(1)


@pytest.mark.parametrize(("memory", "best_perplexity"), [(0, 13.5), (2, 2.2)])
def test_weights_reflect_predictive_power_of_context(
    spark, fitted, memory, best_perplexity
):
    docs = documents(spark, [(n, chain(n, memory)) for n in range(200)])
    held_out = records(
        language_model.score_documents(docs, expr(TRAIN_FILTER)).filter("held_out")
    )
    n_tokens, score = (
        sum(row[name] for row in held_out) for name in ("n_tokens", "score")
    )
    assert 10 ** (-score / n_tokens) < best_perplexity
    trigram_weight = fitted[0][3 * 64 + 7, 3]
    assert trigram_weight > 0.8 if memory else trigram_weight < 0.25


def test_empty_training_set_and_empty_table(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    scores_df = language_model.score_documents(docs, lit(False))
    assert collect_sorted_tuples(scores_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]
    assert language_model.score_documents(
        documents(spark, []), expr(TRAIN_FILTER), order=1
    ).isEmpty()


def test_weights_match_reference_expectation_maximisation(spark, fitted):
    rows = [(n, chain(n, n % 3)) for n in range(120)]
    language_model.score_documents(documents(spark, rows), lit(True))
    splits = [[], []]
    for _, text in rows:
        text_hash = int.from_bytes(
            xxhash.xxh64_digest(text.encode(), 42), "big", signed=True
        )
        splits[text_hash % 10 == 0] += trigrams(text)
    train_grams, validation_grams = splits
    counts = Counter(gram[skip:] for gram in train_grams for skip in range(3))
    context_counts = Counter(gram[skip:2] for gram in train_grams for skip in range(3))
    probs_by_bucket = defaultdict(list)
    uniform_prob = 1 / (len({gram[2] for gram in train_grams + validation_grams}) + 1)
    for gram in validation_grams:
        seen = [skip for skip in (2, 1, 0) if context_counts[gram[skip:2]]]
        bucket = 64 * len(seen) + context_counts[gram[seen[-1] : 2]].bit_length() * (
            len(seen) > 1
        )
        probs_by_bucket[bucket].append(
            [
                uniform_prob,
                *(counts[gram[skip:]] / context_counts[gram[skip:2]] for skip in seen),
            ]
        )

    weights = {
        bucket: np.full(len(probs[0]), 1 / len(probs[0]))
        for bucket, probs in probs_by_bucket.items()
    }
    log_likelihoods = [-math.inf]
    while len(log_likelihoods) < 2 or log_likelihoods[-1] - log_likelihoods[-2] >= 1e-3:
        log_likelihoods.append(0)
        for bucket, probs in probs_by_bucket.items():
            mixtures = np.array(probs) @ weights[bucket]
            log_likelihoods[-1] += np.log(mixtures).sum() / len(validation_grams)
            expected_counts = 1 + (probs * weights[bucket] / mixtures[:, None]).sum(
                axis=0
            )
            weights[bucket] = expected_counts / expected_counts.sum()
    for bucket, reference_weights in weights.items():
        assert fitted[0][bucket, : len(reference_weights)] == pytest.approx(
            reference_weights
        )


def test_scores_query_holds_out_one_tenth_by_crc32(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    token_counts = {row["doc_id"]: len(split_words(row["text"])) + 1 for row in docs}
    held_out = {
        doc_id for doc_id in token_counts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if doc_id not in held_out
    )
    scores_df = queries.language_model_scores(spark, str(sample_dir))
    assert collect_sorted_tuples(
        scores_df, "doc_id", "held_out", "n_tokens", "train_tokens"
    ) == sorted(
        (doc_id, doc_id in held_out, count, train_tokens)
        for doc_id, count in token_counts.items()
    )
