"""Exact full-batch gradients in double precision, independent of how the data is partitioned."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.model import network
from barcast.model.matrices import sample_matrix, tree_sum_batches
from barcast.model.optimizer import Adam, TrainingOptions, summed_error
from barcast.model.registry import Forecaster
from barcast.runtime import checkpoint
from barcast.schema import SAMPLE_COLUMNS


class Evaluation(NamedTuple):
    """A model's training and validation MSE, and the gradient of the training loss."""

    model: Forecaster
    loss: float
    val_loss: float | None
    gradient: np.ndarray


@dataclass(frozen=True)
class FullBatch:
    """Training and validation samples for full-batch evaluation and gradient descent."""

    rows: DataFrame

    @classmethod
    def of(cls, samples: DataFrame) -> "FullBatch":
        train_val_df = samples.filter("subset IN ('train', 'val')")
        return cls(
            train_val_df.selectExpr("subset = 'train' AS is_train", *SAMPLE_COLUMNS)
        )

    def evaluate(self, model: Forecaster) -> Evaluation | None:
        """Compute both losses and the gradient in one pass, or None without training samples."""
        weights = model.weights.astype(np.float64)

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            matrix = sample_matrix(batch)
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            train, val = matrix[is_train], matrix[~is_train]
            inputs = network.truncate_history(train[:, :-1], model.history_length)
            train_error, gradient = network.loss_and_gradient(
                weights, inputs, train[:, -1]
            )
            val_error = summed_error(weights, val, model.history_length)
            return np.concatenate(
                [[len(train), train_error, len(val), val_error], gradient]
            )

        total = tree_sum_batches(self.rows, compute_batch_sums)
        if total is None or not total[0]:
            return None
        n_train, train_error, n_val, val_error = total[:4].tolist()
        val_loss = val_error / n_val if n_val else None
        return Evaluation(model, train_error / n_train, val_loss, total[4:] / n_train)

    def descend(
        self,
        model: Forecaster,
        steps: int,
        learning_rate: float = TrainingOptions.learning_rate,
    ) -> Iterator[Evaluation]:
        """Evaluate the model at the start and after each of ``steps`` synchronous Adam steps."""
        checkpointed = FullBatch(checkpoint(self.rows))
        adam = Adam.starting_at(model.weights.astype(np.float64))
        for _ in range(steps + 1):
            evaluation = checkpointed.evaluate(replace(model, weights=adam.weights))
            if evaluation is None:
                return
            yield evaluation
            adam = adam.step(evaluation.gradient, learning_rate)
