"""Predict capacities for roster entries using both saved models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from loadline.functions.basics import any_of, finite
from loadline.models.forest import Forest, load_forest
from loadline.models.linear import LinearSequenceModel, load_sequence_model
from loadline.models.store import ModelStore
from loadline.operators.entries import with_capacity

PREDICTION_COLUMNS = ("forest_pred", "sequence_pred")
EXPLANATION_COLUMNS = ("base", "has_health", "wish", *PREDICTION_COLUMNS)
CAPACITY_COLUMNS = ("roster_seq", "driver_id", *EXPLANATION_COLUMNS, "capacity")


@dataclass(frozen=True)
class CapacityModels:
    forest: Forest
    sequence: LinearSequenceModel

    @classmethod
    def load(cls, store: ModelStore) -> "CapacityModels":
        return cls(load_forest(store), load_sequence_model(store))

    @property
    def window(self) -> int:
        """The length of ``seq`` that the models expect."""
        return self.sequence.window

    def score(self, features: DataFrame) -> DataFrame:
        """Add both predictions and ``capacity`` to the serving features.

        Predictions are null for rows without health data. Otherwise, a null or non-finite one (e.g.
        from a model with no training data) defaults to ``base``; ``fallback`` flags those rows.
        """
        scored = self.forest.predict(features, "forest_pred")
        scored = self.sequence.predict(scored, "sequence_pred")
        has_health = col("has_health")
        predictions = {
            name: when(has_health, coalesce(finite(name), "base"))
            for name in PREDICTION_COLUMNS
        }
        fallback = has_health & any_of(
            isnull(finite(name)) for name in PREDICTION_COLUMNS
        )
        return with_capacity(scored.withColumns({**predictions, "fallback": fallback}))
