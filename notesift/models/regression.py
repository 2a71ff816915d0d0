"""Multinomial logistic regression with L2 regularization on unstandardized features.

MLlib's solver always scales features by their standard deviation and compensates in the penalty.
The effective penalty on a rare term then grows with the number of examples, so the solver needs
more and more passes, each of which sends a full gradient to the driver. This module minimizes the
same objective without standardization. The curvature then depends on the penalty and on the
frequent terms, and the number of passes does not grow with the dataset.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, unwrap_udt

from notesift.functions.matrices import list_parent_indices
from notesift.models.sums import summed_over_rows

_MAX_PASSES = 300
_GRADIENT_TOLERANCE = 1e-6
_REMEMBERED_STEPS = 10
_SUFFICIENT_DECREASE = 1e-4


def fit_logistic_regression(
    examples: DataFrame, counts_col: str, feature_scales: np.ndarray, penalty: float
) -> LogisticRegressionModel:
    """Fit `label_id` on the sparse vectors in `counts_col`, scaled by `feature_scales`.

    Examples are weighted by the `weight` column, and label ids must be contiguous from 0. Each pass
    is one Spark job that sums the loss and its gradient over all examples.
    """
    weight_by_label = sorted(examples.groupBy("label_id").sum("weight").collect())
    label_totals = np.array([weight for _, weight in weight_by_label])
    sparse_vector = unwrap_udt(col(counts_col))
    term_cols = sparse_vector["indices"].alias("slots"), sparse_vector["values"].alias(
        "counts"
    )
    train_df = examples.select("label_id", "weight", *term_cols)
    # The last column of the weights holds the intercepts, which are neither scaled nor regularized.
    scales = np.append(feature_scales, 1)
    l2_penalties = np.append(np.full(len(feature_scales), penalty), 0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        accumulate = partial(_accumulate_gradient, weights * scales)
        shape = (len(label_totals), len(scales) + 1)
        means = (
            summed_over_rows(train_df, accumulate, shape, max_collected_tasks=1)
            / label_totals.sum()
        )
        loss = means[:, -1].sum() + (l2_penalties * weights**2).sum() / 2
        return loss, means[:, :-1] * scales + l2_penalties * weights

    initial_weights = np.zeros((len(label_totals), len(scales)))
    initial_weights[:, -1] = np.log(label_totals) - np.log(label_totals).mean()
    return _to_mllib_model(
        examples.sparkSession, _minimize_lbfgs(objective, initial_weights), penalty
    )


def _accumulate_gradient(
    weights: np.ndarray, total: np.ndarray, examples: pa.RecordBatch
) -> None:
    """Add each label's coefficient gradients, intercept gradient and loss to its row of `total`."""
    feature_ids, counts = (
        examples[name].flatten().to_numpy() for name in ("slots", "counts")
    )
    labels = examples["label_id"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    row_indices = list_parent_indices(examples["slots"])
    logits = [
        np.bincount(row_indices, coefs[feature_ids] * counts, len(labels)) + coefs[-1]
        for coefs in weights
    ]
    for label, log_probs in enumerate(logits - np.logaddexp.reduce(logits)):
        residuals = sample_weights * (np.exp(log_probs) - (labels == label))
        total[label, :-2] += np.bincount(
            feature_ids, residuals[row_indices] * counts, total.shape[1] - 2
        )
        total[label, -2:] += (
            residuals.sum(),
            -(sample_weights * log_probs)[labels == label].sum(),
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a convex `objective` returning (loss, gradient) using L-BFGS with backtracking."""
    (loss, gradient), steps, step_size = (
        objective(x),
        deque(maxlen=_REMEMBERED_STEPS),
        1.0,
    )
    for _ in range(_MAX_PASSES):
        if np.linalg.norm(gradient) <= _GRADIENT_TOLERANCE:
            break
        step = step_size * _direction(gradient, steps)
        new_loss, new_gradient = objective(x + step)
        if new_loss <= loss + _SUFFICIENT_DECREASE * _dot(gradient, step):
            if (curvature := _dot(step, new_gradient - gradient)) > 0:
                steps.append((step, new_gradient - gradient, curvature))
            x = x + step
            loss = new_loss
            gradient = new_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return x


def _direction(gradient: np.ndarray, steps: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction from previous steps with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(steps):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if steps:
        _, gradient_delta, curvature = steps[-1]
        direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in steps:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("ij,ij->", left, right)


def _to_mllib_model(
    spark: SparkSession, weights: np.ndarray, penalty: float
) -> LogisticRegressionModel:
    """Build an MLlib model with the given weights.

    MLlib has no public constructor for this, so fit with equal lower and upper bounds. The fit runs
    zero iterations and only needs dummy rows in which every feature has nonzero variance.
    """
    num_labels = len(weights)
    num_features = weights.shape[1] - 1
    coefficients = DenseMatrix(
        num_labels, num_features, weights[:, :-1].ravel(order="F")
    )
    intercepts = DenseVector(weights[:, -1].copy())
    bounds = {
        "lowerBoundsOnCoefficients": coefficients,
        "upperBoundsOnCoefficients": coefficients,
        "lowerBoundsOnIntercepts": intercepts,
        "upperBoundsOnIntercepts": intercepts,
    }
    features = array_to_vector(
        array_repeat(col("label_id").cast("double"), num_features)
    )
    dummy_df = (
        spark.range(num_labels, numPartitions=1)
        .toDF("label_id")
        .withColumn("features", features)
    )
    model = LogisticRegression(
        family="multinomial",
        labelCol="label_id",
        regParam=penalty,
        standardization=False,
        maxIter=0,
        **bounds,
    ).fit(dummy_df)
    for name in bounds:
        model.clear(model.getParam(name))
    return model
