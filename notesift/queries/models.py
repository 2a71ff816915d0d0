"""Queries that train text models and score sentences with them."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notesift.functions.dates import midnight, parse_day
from notesift.functions.scores import arg_max, label_name, softmax
from notesift.inputs import InputTables
from notesift.models.classifier import ModelStore, TextClassifier
from notesift.models.prototypes import (
    SENTIMENT_DESCRIPTIONS,
    fit_from_label_descriptions,
)
from notesift.operators import enrich
from notesift.plans import training, tuning
from notesift.schemas import SENTENCE_KEY
from notesift.sources.readers import create_local_df
from notesift.sources.workspace import make_temp_path

# Sentences on or after this date are held out of sentiment model training for use as a test set.
HOLDOUT_START_DATE = "2023-03-01"

LABEL_SETS = {
    "sentiment": SENTIMENT_DESCRIPTIONS,
    "subject": ["tuition", "exam", "illness", "job", "laptop"],
}


def train_intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the intent model, and return its prediction for every example."""
    splits = training.build_training_splits(
        InputTables(spark, data_dir).table("raw_intents")
    )
    run = training.run_intent_training(
        splits, ModelStore(spark, make_temp_path(spark, "models"))
    )
    return enrich.classify_intent(splits, run.model.logits).select(
        "sentence_text",
        "label",
        "split",
        col("intent_type").alias("predicted"),
        col("intent_score").alias("score"),
    )


def train_intent_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the intent model for five epochs and return its learning curve with checkpoint flags."""
    splits = training.build_training_splits(
        InputTables(spark, data_dir).table("raw_intents")
    )
    store = ModelStore(spark, make_temp_path(spark, "models"))
    curve = training.select_best_model(splits, store, "intent-checkpoint").curve
    best_epoch = max((point.epoch for point in curve if point.saved), default=None)
    return create_local_df(
        spark,
        [(*point, point.epoch == best_epoch) for point in curve],
        "epoch int, train_loss double, test_loss double, train_accuracy double, "
        "test_accuracy double, saved boolean, is_best boolean",
    )


def tune_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the intent model with six hyperparameter settings and publish the best one.

    Validation accuracy is reported only for the best model.
    """
    splits = training.build_training_splits(
        InputTables(spark, data_dir).table("raw_intents")
    )
    trials = tuning.run_tuning(
        splits, ModelStore(spark, make_temp_path(spark, "models"))
    )
    return create_local_df(
        spark,
        [
            (
                n,
                *params,
                *chain(*zip(train, test)),
                validation is not None,
                validation and validation.accuracy,
            )
            for n, (params, train, test, validation) in enumerate(trials, start=1)
        ],
        "candidate int, max_ngram int, penalty double, n_train long, n_test long, "
        "train_loss double, test_loss double, train_accuracy double, test_accuracy double, "
        "is_best boolean, validation_accuracy double",
    )


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored intent with the prediction of a newly trained model, loaded by name."""
    inputs = InputTables(spark, data_dir)
    store = ModelStore(spark, make_temp_path(spark, "models"))
    store.save("intent", training.fit_intent_model(inputs.table("raw_intents")))
    history = inputs.history().withColumnRenamed("intent_type", "old_intent")
    return enrich.classify_intent(history, store.load("intent").logits).select(
        *SENTENCE_KEY,
        "old_intent",
        col("intent_type").alias("new_intent"),
        col("intent_score").alias("new_score"),
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored sentence with a sentiment model trained on data before the holdout date."""
    is_held_out = col("createdatetime") >= midnight(parse_day(HOLDOUT_START_DATE))
    history = InputTables(spark, data_dir).history()
    model = training.fit_sentiment_model(history.filter(~is_held_out))
    scored_df = _with_prediction(history, model)
    return scored_df.select(
        *SENTENCE_KEY, is_held_out.alias("held_out"), "predicted", "scores"
    )


def score_candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every stored sentence's sentiment and subject zero-shot from label descriptions."""
    inputs = InputTables(spark, data_dir)
    sentences = inputs.history(spread=True).select(*SENTENCE_KEY, "sentence_text")

    def score_label_set(name: str) -> DataFrame:
        model = fit_from_label_descriptions(
            sentences, LABEL_SETS[name], inputs.table("word_vectors")
        )
        output_cols = lit(name).alias("label_set"), *SENTENCE_KEY, "predicted", "scores"
        return _with_prediction(sentences, model).select(*output_cols)

    return score_label_set("sentiment").union(score_label_set("subject"))


def _with_prediction(sentences: DataFrame, model: TextClassifier) -> DataFrame:
    scored_df = sentences.withColumn(
        "scores", softmax(model.logits(col("sentence_text")))
    )
    return scored_df.withColumn(
        "predicted", label_name(arg_max(col("scores")), model.labels)
    )
