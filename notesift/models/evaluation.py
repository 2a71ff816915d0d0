"""Evaluate multiple models on multiple dataset splits in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from notesift.functions.scores import label_id
from notesift.models.classifier import TextClassifier, compute_logits
from notesift.models.sums import summed_over_rows


class ClassMetrics(NamedTuple):
    """Metrics for one class. A metric is 0 when its denominator is zero."""

    support: int
    precision: float
    recall: float
    f1: float


@dataclass(frozen=True)
class Evaluation:
    """Confusion matrix, indexed as `[label, predicted]`, and total loss for one split.

    `loss` and `accuracy` are None if the split is empty.
    """

    confusion: np.ndarray
    summed_loss: float

    @property
    def loss(self) -> float | None:
        """The mean cross-entropy."""
        return self._mean(self.summed_loss)

    @property
    def accuracy(self) -> float | None:
        return self._mean(self.confusion.trace())

    def per_class(self) -> list[ClassMetrics]:
        counts = [
            self.confusion.diagonal(),
            self.confusion.sum(axis=1),
            self.confusion.sum(axis=0),
        ]
        return [
            ClassMetrics(
                n_true,
                tp / max(n_pred, 1),
                tp / max(n_true, 1),
                2 * tp / max(n_true + n_pred, 1),
            )
            for tp, n_true, n_pred in np.transpose(counts).tolist()
        ]

    def _mean(self, total: float) -> float | None:
        return float(total / self.confusion.sum()) if self.confusion.any() else None


def measure(
    models: Sequence[TextClassifier], examples: DataFrame, *splits: str
) -> list[list[Evaluation]]:
    """Evaluate each model on each split. `examples` needs `split`, `label_id` and `features`."""
    indexed_df = examples.withColumn("split", label_id(col("split"), splits)).dropna()
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(
        [model.weights for model in models]
    )
    shape = (len(models), 2, len(splits), len(models[0].labels), len(models[0].labels))
    return [
        [
            Evaluation(counts.astype(int), losses.sum())
            for counts, losses in zip(*model_totals)
        ]
        for model_totals in summed_over_rows(
            indexed_df, partial(_accumulate_metrics, broadcast_weights), shape
        )
    ]


def _accumulate_metrics(
    all_weights: Broadcast, total: np.ndarray, examples: pa.RecordBatch
) -> None:
    splits = examples["split"].to_numpy()
    labels = examples["label_id"].to_numpy()
    for weights, (counts, losses) in zip(all_weights.value, total, strict=True):
        logits = compute_logits(weights, examples["features"])
        indices = splits, labels, logits.astype(np.float32).argmax(axis=1)
        cross_entropy = (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        )
        np.add.at(counts, indices, 1)
        np.add.at(losses, indices, cross_entropy)
