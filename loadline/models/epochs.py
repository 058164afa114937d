"""Resumable training loop with a checkpoint after each epoch."""

import logging

import numpy as np

from loadline.models.linear import LinearTrainer, State
from loadline.models.store import ModelStore

log = logging.getLogger(__name__)


def run_epochs(
    trainer: LinearTrainer, store: ModelStore, run_name: str, epochs: int
) -> tuple[State, list[list[float]]]:
    """Train up to ``epochs``, checkpointing each; return the final state and per-epoch losses.

    Resumes from the latest checkpoint saved under ``run_name``, if there is one.
    """
    state, losses = trainer.start(), []
    if checkpoint := store.find(run_name):
        state = {
            name: np.array(values)
            for name, values in checkpoint.manifest["state"].items()
        }
        losses = checkpoint.manifest["losses"]
    for epoch in range(len(losses) + 1, epochs + 1):
        state, train_mse, validation_mse = trainer.advance(state)
        losses.append([train_mse, validation_mse])
        serialized_state = {name: values.tolist() for name, values in state.items()}
        store.save(run_name, {"losses": losses, "state": serialized_state})
        log.info(
            "Epoch %d: train MSE %.3f, validation MSE %.3f",
            epoch,
            train_mse,
            validation_mse,
        )
    return state, losses
