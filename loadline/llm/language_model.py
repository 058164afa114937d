"""Score documents with an n-gram model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), a token's probability interpolates a uniform distribution and
the maximum-likelihood estimates of every order. Weights are tied by band, defined by the length and
frequency of the longest context seen in training. A tenth of the training documents (the deleted
split) is excluded from the counts, and expectation-maximisation (EM) fits the weights that maximise
its likelihood given the remaining counts.
"""

import functools
import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, when, xxhash64

from loadline.llm.arrays import SMALL_BATCH_CONF, start_offsets
from loadline.llm.ngram_counts import CountedChunk, NgramCounts, SplitRole, Totals
from loadline.llm.text import document_text
from loadline.session import overriding
from loadline.workspace import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

ORDER = 3

_FOLDS = 10
_BANDS_PER_ORDER = 64
_MAX_STEPS = 50
_MIN_GAIN_PER_TOKEN = 1e-3

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = ORDER, pseudo_count: float = 0.1
) -> DataFrame:
    """Train on the rows matching ``is_training``, and return one row of scores per input row.

    Tokens are the words of a text, ignoring ASCII case, plus an end token. ``score`` is the text's
    log10 probability and ``perplexity`` its per-token perplexity. ``base_score`` is the log10
    probability under a unigram model with additive smoothing of ``pseudo_count``, and ``n_known``
    counts the tokens seen in training. Out-of-vocabulary words share one extra vocabulary entry.

    Only ``held_out`` rows have unbiased scores, since the model was trained on the others. Rows
    with a null predicate are held out, null text is treated as empty, and duplicate rows are each
    counted. Without training data, every token is unknown with probability 1, so all scores are 0.
    Texts are never truncated, and empty input returns no rows.
    """
    text = document_text()
    in_deleted_split = pmod(xxhash64(text), _FOLDS) == 0
    role = (
        when(is_training & in_deleted_split, SplitRole.DELETED.value)
        .when(is_training, SplitRole.KEPT.value)
        .otherwise(SplitRole.UNSEEN.value)
    )
    texts = docs.select(
        col("doc_id").cast("long"), role.alias("role"), text.alias("text")
    )

    def train_and_score() -> DataFrame:
        counts = NgramCounts(texts, order)
        score_fn = functools.partial(
            _score_chunk, weights=fit_weights(counts), pseudo_count=pseudo_count
        )
        return counts.over_all(score_fn, _SCORES_SCHEMA)

    with overriding(docs.sparkSession, SMALL_BATCH_CONF):
        scores = materialize_with_cleanup(docs.sparkSession, train_and_score)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def fit_weights(counts: NgramCounts) -> np.ndarray:
    """Fit ``weights[band, order]`` by EM. Each step aggregates the deleted split's events once."""
    names = [f"p{n}" for n in range(counts.order + 1)]
    events = counts.over_deleted(
        functools.partial(_count_events, names=names),
        f"band long, {', '.join(f'{name} double' for name in names)}, n long",
    )
    events = materialize(events.groupBy("band", *names).agg(F.sum("n").alias("n")))

    # A pseudo-count of one per usable order keeps those weights positive and initialises EM.
    prior = np.tri(counts.order + 1).repeat(_BANDS_PER_ORDER, axis=0)
    expected_counts, log_likelihood = prior, -np.inf
    for step in range(1, _MAX_STEPS + 1):
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        terms = [
            _double_array_literal(row)[col("band")] * col(p)
            for row, p in zip(weights.T, names)
        ]
        mixture, n = sum(terms[1:], terms[0]), col("n")
        sum_exprs = [n, n * F.log(mixture), *(n * term / mixture for term in terms)]
        band_stats = np.array(
            events.groupBy("band").agg(*map(F.sum, sum_exprs)).collect()
        )
        if not band_stats.size:
            break
        expected_counts = prior + _fill_from_nearest_band(
            band_stats[:, 0], band_stats[:, 3:], len(prior)
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = band_stats[:, 2].sum() / band_stats[:, 1].sum()
        if log_likelihood - prev_log_likelihood < _MIN_GAIN_PER_TOKEN:
            log.info(
                "The weights converged in %d steps, at %.4f nats a token",
                step,
                -log_likelihood,
            )
            break
    else:
        log.warning(
            "The weights still gained %g a token in step %d",
            log_likelihood - prev_log_likelihood,
            step,
        )
    return expected_counts / expected_counts.sum(axis=1, keepdims=True)


def _fill_from_nearest_band(
    bands: np.ndarray, values: np.ndarray, band_count: int
) -> np.ndarray:
    """Fill in bands that have no events from the nearest band with the same context length."""
    bands, values, all_bands = (
        np.sort(bands),
        values[bands.argsort()],
        np.arange(band_count)[:, None],
    )
    same_order = all_bands // _BANDS_PER_ORDER == bands // _BANDS_PER_ORDER
    nearest = np.where(same_order, abs(all_bands - bands), np.inf).argmin(axis=1)
    return values[nearest] * same_order.any(axis=1, keepdims=True)


def _double_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}D' for value in values)})")


def _estimate_probabilities(
    chunk: CountedChunk, totals: Totals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's band and its probability estimate for each order.

    A context is the (n-1)-gram ending at the previous token, so its count is already available.
    """
    context_counts = np.roll(chunk.counts, (1, 1), axis=(0, 1))
    context_counts[:, start_offsets(chunk.lengths)] = totals.documents
    context_counts[0] = totals.tokens
    usable_orders = np.count_nonzero(context_counts, axis=0)
    _, log2_bin = np.frexp(
        np.take_along_axis(context_counts, usable_orders[None] - 1, axis=0)[0]
    )
    uniform = np.full(len(usable_orders), 1 / (totals.vocabulary + 1))
    estimates = np.vstack([uniform, chunk.counts / np.maximum(context_counts, 1)])
    return usable_orders * _BANDS_PER_ORDER + log2_bin * (usable_orders > 1), estimates


def _count_events(chunk: CountedChunk, totals: Totals, names: list[str]) -> pa.Table:
    bands, estimates = _estimate_probabilities(chunk, totals)
    tokens = pa.table([bands, *estimates], ["band", *names])
    events = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return events.rename_columns({"count_all": "n"})


def _score_chunk(
    chunk: CountedChunk, totals: Totals, weights: np.ndarray, pseudo_count: float
) -> pa.Table:
    bands, estimates = _estimate_probabilities(chunk, totals)
    mixture = sum(
        weight[bands] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    smoothed_total = totals.tokens + pseudo_count * (totals.vocabulary + 1)
    sum_per_document = functools.partial(
        np.add.reduceat, indices=start_offsets(chunk.lengths)
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "held_out": np.full(len(chunk.lengths), chunk.role == SplitRole.UNSEEN),
            "n_tokens": chunk.lengths,
            "n_known": sum_per_document(chunk.counts[0] > 0, dtype=np.int64),
            "train_tokens": np.full(len(chunk.lengths), totals.tokens),
            "base_score": sum_per_document(
                np.log10((chunk.counts[0] + pseudo_count) / smoothed_total)
            ),
            "score": sum_per_document(np.log10(mixture)),
        }
    )
