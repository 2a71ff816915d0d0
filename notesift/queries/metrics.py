"""Queries that evaluate a model's stored logits on held-out examples for each epoch."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import metrics
from notesift.queries.enrichment import is_vector_sql
from notesift.schemas import INTENTS

# Defines `scored` (predictions), `classes` (labels seen per epoch) and `per_class` (class metrics).
_PREDICTION_CTES = f"""
scored AS (
    SELECT *, (list_position({list(INTENTS)}, label) - 1)::INT AS label_id,
           (list_position(logits, list_max(logits)) - 1)::INT AS predicted_id,
           {list(INTENTS)}[predicted_id + 1] AS predicted, list_max(logits)::DOUBLE AS highest
    FROM heldout_logits WHERE label IN {INTENTS} AND {is_vector_sql("logits", 5)}),
classes AS (SELECT DISTINCT epoch, unnest([label, predicted]) AS class FROM scored),
per_class AS (
    SELECT epoch, class AS label, support, n_predicted,
           if(hits = 0, 0, hits / n_predicted) AS precision,
           if(hits = 0, 0, hits / support) AS recall,
           if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1, hits
    FROM (SELECT epoch, class, count(*) FILTER (label = class) AS support,
                 count(*) FILTER (predicted = class) AS n_predicted,
                 count(*) FILTER (label = class AND predicted = class) AS hits
          FROM classes JOIN scored USING (epoch) GROUP BY ALL))"""


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.add_predictions(
        metrics.filter_scorable(InputTables(spark, data_dir).table("heldout_logits"))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples by true and predicted intent for each epoch."""
    return metrics.compute_confusion_matrix(
        _load_predictions(spark, data_dir), ["epoch"]
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT epoch, label, predicted, count(example_id) AS n_examples
FROM (SELECT epoch, a.class AS label, b.class AS predicted
      FROM classes a JOIN classes b USING (epoch))
LEFT JOIN scored USING (epoch, label, predicted) GROUP BY ALL"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall and F1 per intent and epoch."""
    return metrics.compute_class_metrics(_load_predictions(spark, data_dir), ["epoch"])


CLASS_METRICS_SQL = f"WITH {_PREDICTION_CTES} SELECT * EXCLUDE (hits) FROM per_class"


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy plus macro and support-weighted precision, recall and F1 per epoch."""
    return metrics.compute_overall_metrics(
        _load_predictions(spark, data_dir), ["epoch"]
    )


OVERALL_METRICS_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT epoch, sum(support)::BIGINT AS n_examples, sum(hits) / sum(support) AS accuracy,
       avg("precision") AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
       weighted_avg("precision", support) AS weighted_precision,
       weighted_avg(recall, support) AS weighted_recall, weighted_avg(f1, support) AS weighted_f1
FROM per_class GROUP BY epoch"""


def select_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per epoch and flag the best checkpoint."""
    return metrics.mark_checkpoints(
        metrics.evaluate_loss(_load_predictions(spark, data_dir), ["epoch"])
    )


SELECT_BEST_CHECKPOINT_SQL = f"""
WITH {_PREDICTION_CTES},
epochs AS (
    SELECT epoch, count(*) AS n_examples,
           avg(ln(list_sum(list_transform(logits, lambda x: exp(x - highest))))
               + (highest - logits[label_id + 1])) AS loss,
           count(*) FILTER (label = predicted) / count(*) AS accuracy
    FROM scored GROUP BY epoch),
marked AS (
    SELECT *,
           accuracy > (SELECT coalesce(max(accuracy), 0) FROM epochs WHERE epoch < e.epoch) AS saved
    FROM epochs e)
SELECT *, saved AND epoch = max(if(saved, epoch, NULL)) OVER () AS is_best FROM marked"""


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five held-out sentences from the last epoch with their true and predicted intents."""
    return metrics.sample_predictions(_load_predictions(spark, data_dir)).select(
        "place",
        "example_id",
        "sentence_text",
        "label",
        "label_id",
        "predicted",
        "predicted_id",
    )


PREDICTION_SAMPLE_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT row_number() OVER (ORDER BY example_id)::INT - 1 AS place,
       example_id, sentence_text, label, label_id, predicted, predicted_id
FROM scored WHERE epoch = (SELECT max(epoch) FROM scored)
QUALIFY place BETWEEN least(count(*) OVER () - 5, 700) AND 704"""
