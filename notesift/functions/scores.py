"""Convert raw classifier outputs to labels and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    isnan,
    lit,
    log,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from notesift.functions.columns import array_literal, let


def label_id(label: Column, labels: Sequence[str]) -> Column:
    """Return the label's zero-based index in `labels`, or null for an unknown label."""
    label_to_id = map_from_arrays(
        array_literal(labels), array_literal(range(len(labels)), "int")
    )
    return try_element_at(label_to_id, label)


def label_name(class_id: Column, labels: Sequence[str]) -> Column:
    return get(array_literal(labels), class_id)


def arg_max(scores: Column) -> Column:
    """Return the zero-based index of the highest score; ties resolve to the first."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def log_softmax(logits: Column, class_id: Column) -> Column:
    """Return the log probability of one class. Numerically stable for large logits."""

    def shifted_log_softmax(max_logit: Column) -> Column:
        sum_exp = aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
        return get(logits, class_id) - max_logit - log(sum_exp)

    return let(array_max(logits).cast("double"), shifted_log_softmax)


def softmax(logits: Column) -> Column:
    """Return the probabilities of all classes."""
    return let(
        logits, lambda row: transform(row, lambda _, i: exp(log_softmax(row, i)))
    )


def labelled_scores(scores: Column, labels: Sequence[str]) -> Column:
    """Zip scores with their labels into an array of (label, score) structs."""
    return zip_with(
        array_literal(labels),
        scores,
        lambda label, score: struct(label.alias("label"), score.alias("score")),
    )


def top_label_score(scores: Column, labels: Sequence[str]) -> Column:
    """Return the highest-scoring (label, score) entry, or null if no entry is valid.

    Entries whose label is not in `labels`, or whose score is null or NaN, are ignored. Ties are
    broken by the order of `labels`.
    """
    label_order = array_literal(labels)
    valid_scores = F.filter(
        scores,
        lambda e: e["label"].isin(*labels)
        & e["score"].isNotNull()
        & ~isnan(e["score"]),
    )
    return array_max(
        transform(
            valid_scores,
            lambda e: struct(
                e["score"].alias("score"),
                (-array_position(label_order, e["label"])).alias("precedence"),
                e["label"].alias("label"),
            ),
        )
    )
