"""Classifier evaluation metrics. Examples are pre-aggregated to counts per (label, prediction).

Metrics are computed separately for each group defined by `group_cols`, such as the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from notesift.functions.columns import is_true, ratio_or_zero
from notesift.functions.scores import arg_max, label_id, label_name, log_softmax
from notesift.functions.vectors import is_vector
from notesift.schemas import INTENTS

_METRIC_NAMES = ("precision", "recall", "f1")


def filter_scorable(outputs: DataFrame, labels: Sequence[str] = INTENTS) -> DataFrame:
    """Return the rows with a known `label` and one finite value per label in `logits`."""
    return outputs.filter(
        col("label").isin(*labels) & is_vector(col("logits"), len(labels))
    )


def add_predictions(outputs: DataFrame, labels: Sequence[str] = INTENTS) -> DataFrame:
    """Add `label_id`, `predicted_id` and `predicted` to scorable rows."""
    predicted_id = arg_max(col("logits"))
    return outputs.withColumns(
        {
            "label_id": label_id(col("label"), labels),
            "predicted_id": predicted_id,
            "predicted": label_name(predicted_id, labels),
        }
    )


def compute_confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count every (label, predicted) pair over the classes that appear in either column."""
    cell = struct("label", "predicted")
    matrices = (
        _count_label_pairs(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            map_from_entries(collect_list(struct(cell, "count"))).alias("counts"),
            array_union(collect_set("label"), collect_set("predicted")).alias(
                "classes"
            ),
        )
    )
    count = zeroifnull(try_element_at("counts", cell))
    return (
        matrices.withColumn("label", explode("classes"))
        .withColumn("predicted", explode("classes"))
        .select(*group_cols, "label", "predicted", count.alias("n_examples"))
    )


def compute_class_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute support, precision, recall and F1 per class. A zero denominator yields 0."""
    return _compute_per_class_stats(predictions, group_cols).drop("hits")


def compute_overall_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and the macro and support-weighted averages of the per-class metrics."""
    n_examples = F.sum("support")
    macro = [avg(metric).alias(f"macro_{metric}") for metric in _METRIC_NAMES]
    weighted = [
        (F.sum(col(metric) * col("support")) / n_examples).alias(f"weighted_{metric}")
        for metric in _METRIC_NAMES
    ]
    accuracy = (F.sum("hits") / n_examples).alias("accuracy")
    class_stats = _compute_per_class_stats(predictions, group_cols)
    return class_stats.groupBy(*group_cols).agg(
        n_examples.alias("n_examples"), accuracy, *macro, *weighted
    )


def evaluate_loss(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy loss and accuracy from the output of `add_predictions`."""
    n_correct = count_if(col("label_id") == col("predicted_id"))
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_examples"),
        avg(-log_softmax(col("logits"), col("label_id"))).alias("loss"),
        try_divide(n_correct, F.count("*")).alias("accuracy"),
    )


def mark_checkpoints(epochs: DataFrame) -> DataFrame:
    """Given one row per epoch, add `saved` (accuracy exceeds all prior epochs) and `is_best`."""
    window = Window.orderBy("epoch")
    prior_best = F.max("accuracy").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    saved_later = F.max("saved").over(window.rowsBetween(1, Window.unboundedFollowing))
    return epochs.withColumn(
        "saved", is_true(col("accuracy") > zeroifnull(prior_best))
    ).withColumn("is_best", col("saved") & ~is_true(saved_later))


def sample_predictions(
    predictions: DataFrame, offset: int = 700, count: int = 5
) -> DataFrame:
    """Return `count` rows of the last epoch from `offset`, or its last rows if it is too short.

    `place` is the zero-based row index. Each task keeps only its top `offset + count` rows, which
    avoids a full sort of the epoch.
    """
    sort_keys = [desc("epoch"), "example_id"]
    window = Window.orderBy(*sort_keys)
    return (
        predictions.orderBy(*sort_keys)
        .limit(offset + count)
        .withColumn("place", row_number().over(window) - 1)
        .withColumn("_last_epoch", F.max("epoch").over(window))
        .filter(col("epoch") == col("_last_epoch"))
        .drop("_last_epoch")
        .orderBy(desc("place"))
        .limit(count)
        .orderBy("place")
    )


def _count_label_pairs(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*group_cols, "label", "predicted").count()


def _compute_per_class_stats(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    pairs_by_class = _count_label_pairs(predictions, group_cols).withColumn(
        "class", explode(array_distinct(array("label", "predicted")))
    )
    is_label = expr("class = label")
    is_prediction = expr("class = predicted")
    conditions = {
        "support": is_label,
        "n_predicted": is_prediction,
        "hits": is_label & is_prediction,
    }
    counts = pairs_by_class.groupBy(*group_cols, "class").agg(
        *(
            F.sum(when(c, col("count")).otherwise(0)).alias(name)
            for name, c in conditions.items()
        )
    )
    return counts.withColumnRenamed("class", "label").withColumns(
        {
            "precision": ratio_or_zero("hits", "n_predicted"),
            "recall": ratio_or_zero("hits", "support"),
            "f1": ratio_or_zero(2 * col("hits"), col("support") + col("n_predicted")),
        }
    )
