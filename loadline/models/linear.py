"""A linear model over a week's standardised readings and their levels.

Based on Zeng et al., "Are Transformers Effective for Time Series Forecasting?" (2023). The squared
error depends only on the samples' second moments, so fitting takes a single pass over the data.
Scoring uses a native column expression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
)

from loadline.functions.basics import with_pushdown_barrier
from loadline.models.store import ModelStore
from loadline.operators.features import CHANNELS, TARGET, WINDOW
from loadline.operators.patches import with_model_inputs
from loadline.session import split_codegen_methods

NAME = "sequence"

State = dict[str, np.ndarray]

# The patches of a channel sum to zero (are collinear), so the closed-form fit needs a penalty.
_RIDGE_PENALTY = 1e-3
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearSequenceModel:
    """A fitted linear model. If the training set was empty, it has no weights and predicts null."""

    name = NAME

    window: int = WINDOW
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    @property
    def is_trained(self) -> bool:
        return bool(self.weights)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        if not self.is_trained:
            return df.withColumn(output_col, lit(None).cast("double"))
        terms = (
            f"inputs[{index}] * {weight!r}D"
            for index, weight in enumerate(self.weights)
        )
        # Block predicate pushdown, which would inline the whole standardisation into every term.
        prediction = with_pushdown_barrier(expr(" + ".join(terms)) + self.intercept)
        return with_model_inputs(df, self.window).select(
            *df.columns, prediction.alias(output_col)
        )

    def save(self, store: ModelStore) -> None:
        shape = {"window": self.window, "channels": CHANNELS}
        store.save(
            NAME, {**shape, "weights": self.weights, "intercept": self.intercept}
        )


def load_sequence_model(store: ModelStore) -> LinearSequenceModel:
    path, manifest = store.get(NAME)
    if tuple(manifest["channels"]) != CHANNELS:
        raise ValueError(f"{path} expects the channels {manifest['channels']}")
    return LinearSequenceModel(
        manifest["window"], tuple(manifest["weights"]), manifest["intercept"]
    )


def fit_linear(samples: DataFrame, window: int = WINDOW) -> LinearSequenceModel:
    """Fit a ridge regression on samples without nulls."""
    moments = _compute_second_moments(samples, window)
    if moments is None:
        return LinearSequenceModel(window)
    loss = _SquaredError(moments, window)
    return loss.model(loss.ridge_weights(_RIDGE_PENALTY))


class _SquaredError:
    """MSE loss as a quadratic function of the weights, with inputs scaled to unit variance."""

    def __init__(self, moments: np.ndarray, window: int) -> None:
        self._window = window
        self._mean = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(self._mean, self._mean)
        variance = covariance.diagonal()[:-1]
        has_variance = variance > _EPSILON * (1 + moments.diagonal()[1:-1])
        self._scaling = has_variance / np.sqrt(np.where(has_variance, variance, 1))
        self.curvature = covariance[:-1, :-1] * np.outer(self._scaling, self._scaling)
        self.slope = covariance[:-1, -1] * self._scaling
        self._target_variance = covariance[-1, -1]

    def ridge_weights(self, penalty: float) -> np.ndarray:
        """Solve for the scaled weights. As in MLlib, divide the penalty by the target's stddev."""
        if self._target_variance <= 0:
            return np.zeros_like(self.slope)
        ridge = penalty / math.sqrt(self._target_variance) * np.eye(len(self.slope))
        return np.linalg.solve(self.curvature + ridge, self.slope)

    def model(self, scaled_weights: np.ndarray) -> LinearSequenceModel:
        weights = scaled_weights * self._scaling
        intercept = float(self._mean[-1] - weights @ self._mean[:-1])
        return LinearSequenceModel(self._window, tuple(weights.tolist()), intercept)


class LinearTrainer:
    """Trains the linear model with one full-batch conjugate gradient step per epoch.

    Each step uses exact line search, so the training loss never increases.
    """

    def __init__(
        self, train: DataFrame, validation: DataFrame, window: int = WINDOW
    ) -> None:
        self._moments = [
            _compute_second_moments(split, window) for split in (train, validation)
        ]
        self._error = _SquaredError(self._moments[0], window)

    def start(self) -> State:
        zeros = np.zeros_like(self._error.slope)
        return {"weights": zeros, "direction": zeros, "descent_norm": np.array(1.0)}

    def advance(self, state: State) -> tuple[State, float, float]:
        """Run one epoch and return the new state, the training MSE and the validation MSE."""
        neg_gradient = self._error.slope - self._error.curvature @ state["weights"]
        squared_norm = neg_gradient @ neg_gradient
        direction = (
            neg_gradient + squared_norm / state["descent_norm"] * state["direction"]
        )
        curvature = direction @ self._error.curvature @ direction
        if min(squared_norm, curvature) > _EPSILON:
            weights = (
                state["weights"] + (neg_gradient @ direction) / curvature * direction
            )
            state = {
                "weights": weights,
                "direction": direction,
                "descent_norm": np.array(squared_norm),
            }
        model = self.model(state)
        residual = np.array([model.intercept, *model.weights, -1])
        return state, *(
            max(float(residual @ moments @ residual), 0.0) for moments in self._moments
        )

    def model(self, state: State) -> LinearSequenceModel:
        return self._error.model(state["weights"])


def _compute_second_moments(samples: DataFrame, window: int) -> np.ndarray | None:
    """Return the mean outer product of (1, inputs, target) with itself, or None for empty input."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            for batch in batches
        )
        sums = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    row = concat(array(lit(1.0)), "inputs", array(col(TARGET).cast("double")))
    # Add the partial sums in sorted order so the total does not depend on task completion order.
    total = aggregate(
        sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
    )
    with split_codegen_methods(samples.sparkSession):
        cells = (
            with_model_inputs(samples, window)
            .select(row.alias("row"))
            .mapInArrow(compute_partial_sums, "cell bigint, part double")
            .groupBy("cell")
            .agg(total.alias("total"))
            .collect()
        )
    if not cells:
        return None
    sums = np.array([cell.total for cell in sorted(cells)])
    return sums.reshape(math.isqrt(sums.size), -1) / sums[0]
