"""Jobs that prepare labelled examples and fit the intent and sentiment models."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from notesift.models.classifier import FeatureConfig, ModelStore, TextClassifier
from notesift.models.evaluation import Evaluation, measure
from notesift.models.trainer import TrainingConfig, Trainer
from notesift.operators.examples import (
    encode_labels,
    build_labelled_examples,
    compute_token_length_cap,
)
from notesift.operators.sampling import (
    DEFAULT_SEED,
    balance_classes,
    random_split,
    three_way_split,
)
from notesift.schemas import INTENTS, SENTIMENTS
from notesift.sources.tables import Table
from notesift.sources.workspace import checkpoint

log = logging.getLogger(__name__)

EPOCHS = 5


class EpochMetrics(NamedTuple):
    """Loss and accuracy for one epoch. Metrics are None for an empty split."""

    epoch: int
    train_loss: float | None
    test_loss: float | None
    train_accuracy: float | None
    test_accuracy: float | None
    saved: bool


@dataclass(frozen=True)
class TrainingRun:
    """The selected model reloaded from the store, its learning curve and its validation metrics."""

    model: TextClassifier
    curve: list[EpochMetrics]
    validation: Evaluation


def split_examples(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance the classes and set `split` to 'train', 'validation' or, if not sampled, 'unused'."""
    split_df = random_split(balance_classes(examples, seed), seed=seed)
    split = when(col("kept"), col("split")).otherwise("unused")
    return checkpoint(split_df.select(*examples.columns, split.alias("split")))


def run_prepare(
    raw_df: DataFrame, train: Table, validation: Table, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite the balanced training and validation tables; return all examples with `split`."""
    examples = split_examples(build_labelled_examples(raw_df).drop("label_id"), seed)
    for name, table in (("train", train), ("validation", validation)):
        table.replace(examples.filter(col("split") == name).drop("split"))
    for row in (
        examples.filter("split != 'unused'").groupBy("label").count().toLocalIterator()
    ):
        log.info("label %r has %d examples after balancing", row["label"], row["count"])
    return examples


def build_training_splits(raw_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split examples with a known intent like `split_examples`; move 10% of 'train' to 'test'."""
    return three_way_split(
        checkpoint(build_labelled_examples(raw_df).dropna(subset="label_id")), seed=seed
    )


def select_best_model(
    splits: DataFrame, store: ModelStore, name: str, epochs: int = EPOCHS
) -> TrainingRun:
    """Train on 'train', saving a checkpoint under `name` whenever 'test' accuracy improves.

    Select the most accurate model, breaking ties by earliest epoch. The checkpoint is reloaded
    and verified to reproduce its recorded accuracy before it is returned.
    """
    if epochs < 1:
        raise ValueError("training needs at least one epoch")
    max_length = (
        compute_token_length_cap(splits.filter("split = 'train'")).first().max_length
    )
    features = FeatureConfig(max_length=max_length)
    examples = features.table(splits.filter("split != 'unused'"), "split", "label_id")
    trainer = Trainer(examples.filter("split = 'train'"), INTENTS, features)
    models = [trainer.run_epoch() for _ in range(epochs)]
    best_accuracy = 0.0
    curve = []
    metrics = measure(models, examples, "train", "test")
    for epoch, (model, (train, test)) in enumerate(
        zip(models, metrics, strict=True), start=1
    ):
        improved = test.accuracy is not None and test.accuracy > best_accuracy
        if improved:
            store.save(name, model)
            best_accuracy = test.accuracy
        curve.append(
            EpochMetrics(
                epoch, train.loss, test.loss, train.accuracy, test.accuracy, improved
            )
        )
        log.info("%s", curve[-1])
    best_model = store.load(name) if best_accuracy else models[0]
    test, validation = measure([best_model], examples, "test", "validation")[0]
    if best_accuracy and test.accuracy != best_accuracy:
        raise RuntimeError(
            f"the checkpoint {name!r} no longer gives its test accuracy {best_accuracy}"
        )
    return TrainingRun(best_model, curve, validation)


def run_intent_training(
    splits: DataFrame, store: ModelStore, name: str = "intent", epochs: int = EPOCHS
) -> TrainingRun:
    """Train, publish the best checkpoint under `name`, and log its validation metrics."""
    run = select_best_model(splits, store, f"{name}-checkpoint", epochs)
    store.save(name, run.model)
    log.info("validation accuracy: %s", run.validation.accuracy)
    for label, metrics, row in zip(
        INTENTS, run.validation.per_class(), run.validation.confusion
    ):
        log.info("validation of %s: %s, predicted as %s", label, metrics, row.tolist())
    return TrainingRun(store.load(name), run.curve, run.validation)


def fit_intent_model(raw_df: DataFrame, epochs: int = EPOCHS) -> TextClassifier:
    """Fit on all examples with a known intent, with no holdout set and no truncation.

    Statements can outnumber the rarest intent 200:1, so rare intents get higher class weights.
    """
    examples = FeatureConfig().table(
        build_labelled_examples(raw_df).dropna(subset="label_id"), "label_id"
    )
    return Trainer(
        examples, INTENTS, FeatureConfig(), TrainingConfig(balance_labels=True)
    ).fit(epochs)


def fit_sentiment_model(sentences: DataFrame, epochs: int = EPOCHS) -> TextClassifier:
    """Fit a classifier that predicts the stored `sentiment` from the sentence text.

    Unigrams are enough to capture sentiment, so bigram features are disabled.
    """
    labelled_df = sentences.select("sentence_text", col("sentiment").alias("label"))
    features = FeatureConfig(token_pairs=False)
    encoded_df = encode_labels(labelled_df, SENTIMENTS).dropna(subset="label_id")
    return Trainer(features.table(encoded_df, "label_id"), SENTIMENTS, features).fit(
        epochs
    )
