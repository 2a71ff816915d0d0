"""Train a TextClassifier one epoch at a time.

MLlib's logistic regression cannot resume from an earlier epoch, which checkpointing requires. Here
each epoch is one conjugate gradient step, preconditioned with the Hessian diagonal. The first pass
sums the gradient over all examples, and the second sums the loss at each candidate step size for a
line search. All aggregations are sums, so the model is independent of row order and partitioning.
Broadcast and collected data is bounded by the model size, which is set by `FeatureConfig.size`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from notesift.functions.matrices import list_parent_indices, softmax_rows
from notesift.models.classifier import FeatureConfig, TextClassifier, compute_logits
from notesift.models.sums import summed_over_rows

_STEP_SIZES = np.append(0, 2 ** np.arange(-12, 6, 0.5))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters that, together with the examples and features, determine the fitted weights.

    `balance_labels` weights examples by inverse label frequency, so every label has the same total
    weight. `damping` is added to the Hessian diagonal to keep rare features from overfitting.
    """

    balance_labels: bool = False
    damping: float = 20.0


class Trainer:
    """Holds the current model and the examples with `label_id` stored by `FeatureConfig.table`."""

    def __init__(
        self,
        examples: DataFrame,
        labels: Sequence[str],
        features: FeatureConfig,
        config: TrainingConfig = TrainingConfig(),
    ):
        self._examples = examples.select("features", "label_id")
        self._damping = config.damping
        self._label_weights = np.ones(len(labels))
        if config.balance_labels:
            counts = dict(examples.groupBy("label_id").count().collect())
            for label_id, count in counts.items():
                self._label_weights[label_id] = (
                    sum(counts.values()) / len(counts) / count
                )
        self._weights = self._direction = self._scaled = np.zeros(
            (features.size, len(labels))
        )
        self._slope = np.inf
        init_weights = self._weights.astype(np.float32)
        self.model = TextClassifier(
            examples.sparkSession, tuple(labels), features, init_weights
        )

    def run_epoch(self) -> TextClassifier:
        """Train for one epoch and return the updated model. The training loss never increases."""
        gradient, hessian_diag = self._summed(
            _accumulate_derivatives, (2, *self._weights.shape)
        )
        scaled_grad = gradient / (hessian_diag + self._damping)
        momentum = max(
            0.0, (gradient * (scaled_grad - self._scaled)).sum() / self._slope
        )
        self._direction = momentum * self._direction - scaled_grad
        self._scaled, self._slope = (
            scaled_grad,
            (gradient * scaled_grad).sum() or np.inf,
        )

        losses = self._summed(_accumulate_losses, _STEP_SIZES.shape)
        self._weights = self._weights + _STEP_SIZES[losses.argmin()] * self._direction
        self.model = replace(self.model, weights=self._weights.astype(np.float32))
        return self.model

    def fit(self, epochs: int) -> TextClassifier:
        for _ in range(epochs):
            self.run_epoch()
        return self.model

    def _summed(self, accumulate: Callable, shape: tuple[int, ...]) -> np.ndarray:
        sc = self._examples.sparkSession.sparkContext
        state = sc.broadcast((self._weights, self._direction, self._label_weights))
        try:
            return summed_over_rows(self._examples, partial(accumulate, state), shape)
        finally:
            state.unpersist()


def _accumulate_derivatives(
    state: Broadcast, total: np.ndarray, examples: pa.RecordBatch
) -> None:
    """Add the batch's cross-entropy gradient and Hessian diagonal to `total`."""
    weights, _, label_weights = state.value
    features = examples["features"]
    labels = examples["label_id"].to_numpy()
    probs = softmax_rows(compute_logits(weights, features))
    errors = probs - np.eye(weights.shape[1])[labels]
    feature_ids, inverse = np.unique(features.flatten().to_numpy(), return_inverse=True)
    for acc, derivatives in zip(total, (errors, probs * (1 - probs)), strict=True):
        by_feature = (derivatives * label_weights[labels, None])[
            list_parent_indices(features)
        ]
        acc[feature_ids] += np.stack(
            [np.bincount(inverse, col) for col in by_feature.T], axis=1
        )


def _accumulate_losses(
    state: Broadcast, total: np.ndarray, examples: pa.RecordBatch
) -> None:
    """Add the batch's cross-entropy loss at each candidate step size to `total`."""
    weights, direction, label_weights = state.value
    labels = examples["label_id"].to_numpy()
    base_logits, delta = (
        compute_logits(w, examples["features"]) for w in (weights, direction)
    )
    logits = base_logits + _STEP_SIZES[:, None, None] * delta
    losses = (
        np.logaddexp.reduce(logits, axis=2) - logits[:, np.arange(len(labels)), labels]
    )
    total += losses @ label_weights[labels]
