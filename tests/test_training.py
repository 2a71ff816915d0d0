import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from notesift.inputs import InputTables
from notesift.models.classifier import FeatureConfig, ModelStore
from notesift.models.suite import TextModels
from notesift.models.trainer import TrainingConfig, Trainer
from notesift.operators import enrich, examples, metrics, sampling
from notesift.plans import training
from notesift.queries import examples as example_queries
from notesift.queries import models
from notesift.schemas import INTENTS, SENTENCE, SENTENCE_KEY, SENTIMENTS
from notesift.sources.readers import create_local_df
from notesift.sources.tables import Table
from notesift.sources.workspace import materialize
from tests.support import assert_same_rows, counting_jobs, rows, values


def labelled(spark, **class_sizes):
    records = [
        (f"{label} {n}", label)
        for label, size in class_sizes.items()
        for n in range(size)
    ]
    return materialize(
        create_local_df(spark, records, "sentence_text string, label string")
    )


def collect_sorted(df):
    return df.toArrow().sort_by("sentence_text")


@pytest.fixture(scope="module")
def splits(spark, medium):
    return training.build_training_splits(
        InputTables(spark, medium).table("raw_intents")
    )


@pytest.mark.parametrize("smallest", [1, 9_000])
def test_class_balancing_is_exact_and_independent_of_partitioning(spark, smallest):
    df = labelled(spark, hot=40_000, warm=9_001, rare=smallest)
    balanced_df = sampling.balance_classes(df)
    assert rows(
        balanced_df.where("kept").groupBy("class_size", "target_size").count()
    ) == [(size, smallest, smallest) for size in (smallest, 9_001, 40_000)]
    same_seed_df, other_seed_df = (
        sampling.balance_classes(df.repartition(5), seed) for seed in (42, 7)
    )
    assert (
        collect_sorted(same_seed_df)
        == collect_sorted(balanced_df)
        != collect_sorted(other_seed_df)
    )


def test_stratified_split_rounds_test_size_half_up(spark):
    split_df = sampling.stratified_split(
        labelled(spark, a=4, b=5, c=14, d=25, e=20_005)
    )
    test_counts_df = split_df.groupBy("label", "test_size").agg(
        count_if(col("split") == "test")
    )
    assert rows(test_counts_df) == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 1, 1),
        ("d", 3, 3),
        ("e", 2001, 2001),
    ]


def test_prepared_tables_are_balanced_and_split_roughly_80_20(spark, tmp_path):
    raw_df = labelled(spark, a=9_000, b=1_000).selectExpr(
        "'x' AS id", "label AS intent_type", "*"
    )
    train = Table(spark, str(tmp_path / "train"))
    validation = Table(spark, str(tmp_path / "other"))
    assigned_df = training.run_prepare(raw_df, train, validation)
    sampled_df = train.read().unionByName(validation.read())
    assert rows(sampled_df.groupBy("label").count()) == [("a", 1_000), ("b", 1_000)]
    assert rows(sampled_df) == rows(
        assigned_df.where("split != 'unused'").drop("split")
    )
    for _, count in rows(train.read().groupBy("label").count()):
        assert abs(count - 800) < 2 * math.sqrt(1_000)


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([1, 101], (2, 100.0, 100, 1)),
        ([0], (1, 0.0, 0, 0)),
        ([512, 700, 700], (3, 700.0, 512, 2)),
    ],
)
def test_computes_token_length_cap(spark, lengths, expected):
    texts_df = create_local_df(
        spark, [("w " * n,) for n in lengths], "sentence_text string"
    )
    assert rows(examples.compute_token_length_cap(texts_df)) == [expected]


def test_classification_metrics_match_hand_computed_values(spark):
    label_pairs = zip("aaabbc", "aabbab", strict=True)
    pairs_df = create_local_df(spark, label_pairs, "label string, predicted string")
    assert [n for *_, n in rows(metrics.compute_confusion_matrix(pairs_df))] == [
        2,
        1,
        0,
        1,
        1,
        0,
        0,
        1,
        0,
    ]
    assert_same_rows(
        metrics.compute_class_metrics(pairs_df).collect(),
        [
            ("a", 3, 3, 2 / 3, 2 / 3, 2 / 3),
            ("b", 2, 3, 1 / 3, 1 / 2, 0.4),
            ("c", 1, 0, 0, 0, 0),
        ],
    )
    overall = (
        metrics.compute_overall_metrics(pairs_df)
        .select("accuracy", "macro_f1", "weighted_f1")
        .first()
    )
    assert tuple(overall) == pytest.approx((0.5, 0.3556, 0.4667), abs=1e-4)


def test_best_checkpoint_breaks_accuracy_ties_by_earliest_epoch(spark):
    epochs_df = create_local_df(
        spark, enumerate([0, 0.5, 0.4, 0.7, 0.7]), "epoch int, accuracy double"
    )
    marked_df = metrics.mark_checkpoints(epochs_df)
    assert rows(marked_df.where("saved"), "epoch", "is_best") == [(1, False), (3, True)]
    assert marked_df.where("is_best").count() == 1


@pytest.mark.parametrize(("size", "first"), [(2_000, 700), (703, 698)])
def test_samples_five_consecutive_predictions_from_last_epoch(spark, size, first):
    outputs = [(1, n) for n in range(900)] + [(2, 3 * n) for n in reversed(range(size))]
    sample_df = metrics.sample_predictions(
        create_local_df(spark, outputs, "epoch int, example_id long")
    )
    assert rows(sample_df) == [
        (2, 3 * position, position) for position in range(first, first + 5)
    ]


def test_publishes_best_checkpoint(spark, splits, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    run = training.run_intent_training(splits, store, "intent")
    accuracies = [epoch.test_accuracy for epoch in run.curve]
    improved = [value > max([0, *accuracies[:n]]) for n, value in enumerate(accuracies)]
    assert [epoch.saved for epoch in run.curve] == improved
    assert Table(spark, str(tmp_path / "intent-checkpoint")).head().version == sum(
        improved
    )
    assert run.curve[-1].train_loss < run.curve[0].train_loss

    logits = store.load("intent").logits(col("sentence_text"))
    test_df = metrics.add_predictions(
        splits.where("split = 'test'").withColumn("logits", logits)
    )
    assert metrics.evaluate_loss(test_df).first().accuracy == max(accuracies)
    assert np.array_equal(store.load("intent-checkpoint").weights, run.model.weights)

    validation_df = metrics.add_predictions(
        splits.where("split = 'validation'").withColumn("logits", logits)
    )
    _, loss, accuracy = metrics.evaluate_loss(validation_df).first()
    assert (run.validation.loss, run.validation.accuracy) == pytest.approx(
        (loss, accuracy)
    )
    assert accuracy > 0.8
    assert_same_rows(
        [
            (label, *class_metrics)
            for label, class_metrics in zip(INTENTS, run.validation.per_class())
        ],
        metrics.compute_class_metrics(validation_df).drop("n_predicted").collect(),
    )


def test_learning_curve_marks_last_improvement_as_best(spark, medium):
    curve = sorted(models.train_intent_epochs(spark, medium).collect())
    accuracies = [epoch.test_accuracy for epoch in curve]
    assert [epoch.epoch for epoch in curve] == [1, 2, 3, 4, 5]
    assert [e.epoch for e in curve if e.is_best] == [
        accuracies.index(max(accuracies)) + 1
    ]
    assert max(accuracies) >= 0.55 and curve[-1].train_loss < curve[0].train_loss


def test_trained_classifier_predicts_every_example(spark, medium, splits):
    with counting_jobs(spark) as jobs:
        result_df = models.train_intent_classifier(spark, medium)
        predicted = rows(result_df, "sentence_text", "split")
    assert predicted == rows(splits, "sentence_text", "split") and len(jobs) < 30
    validation_pdf = result_df.where("split = 'validation'").toPandas()
    assert (
        validation_pdf.predicted == validation_pdf.label
    ).mean() > 0.8 and validation_pdf.score.between(0.2, 1).all()


def test_random_split_assigns_roughly_80_percent_to_training(spark, medium):
    split_df = example_queries.random_split(spark, medium)
    examples_df = example_queries.labelled_examples(spark, medium)
    assert rows(split_df, "sentence_text") == rows(examples_df, "sentence_text")
    sizes = dict(split_df.groupBy("split").count().collect())
    assert sizes["train"] / (sizes["train"] + sizes["validation"]) == pytest.approx(
        0.8, abs=0.03
    )


def test_majority_label_outweighs_label_noise(spark):
    # Twenty templated texts, each with 96 rows of its majority label and one row of every other label.
    notices_df = spark.range(2_000).selectExpr(
        "concat('Dear student, this is notice n', id % 20, ' about your account') AS sentence_text",
        f"array{SENTIMENTS}[int((id + greatest(id div 20 - 95, 0)) % 5)] AS sentiment",
    )
    model = training.fit_sentiment_model(notices_df)
    scored_df = enrich.score_sentiment(
        notices_df.withColumnRenamed("sentiment", "given"), model.scores
    )
    assert enrich.top_label(scored_df).where("sentiment = given").count() == 20 * 96


def test_training_splits_match_sampling_steps_run_separately(spark, medium, splits):
    labelled_df = example_queries.labelled_examples(spark, medium).dropna(
        subset="label_id"
    )
    split_df = training.split_examples(labelled_df)
    train_test_df = sampling.stratified_split(split_df.where("split = 'train'")).drop(
        "test_size"
    )
    expected_df = split_df.where("split != 'train'").unionByName(train_test_df)
    assert rows(splits, "sentence_text", "split") == rows(
        expected_df, "sentence_text", "split"
    )


def test_balance_labels_weights_classes_equally_under_extreme_imbalance(spark):
    df = spark.range(5_001).selectExpr(
        "'same text' AS sentence_text", "int(id = 0) AS label_id"
    )
    features = FeatureConfig().table(df, "label_id")
    model = Trainer(
        features, "ab", FeatureConfig(), TrainingConfig(balance_labels=True)
    ).fit(1)
    assert np.allclose(model.weights, 0, atol=1e-6)


@pytest.mark.parametrize("shards", [3, 12])
def test_model_is_independent_of_partitioning_arrow_batch_size_and_text_case(
    spark, configure, shards
):
    df = labelled(spark, statement=15_000, request=10_000).transform(
        examples.encode_labels
    )
    model = Trainer(
        FeatureConfig().table(df.coalesce(1), "label_id"), INTENTS, FeatureConfig()
    ).fit(2)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 777})
    repartitioned = FeatureConfig().table(df.repartition(shards), "label_id")
    assert np.allclose(
        Trainer(repartitioned, INTENTS, FeatureConfig()).fit(2).weights, model.weights
    )
    texts_df = create_local_df(
        spark, [("A REQUEST",), ("Statement!",)], "sentence_text string"
    )
    classified_df = enrich.classify_intent(texts_df, model.logits)
    assert values(classified_df, "intent_type") == ["request", "statement"]


def test_retrained_intent_model_mostly_agrees_with_stored_labels(spark, medium):
    result = models.classify_intent(spark, medium).toPandas()
    assert (result.old_intent == result.new_intent).groupby(
        result.old_intent
    ).mean().mean() > 0.8
    assert result.new_score.between(0.2, 1).all()


def test_sentiment_model_generalizes_to_held_out_sentences(spark, medium):
    history_df = InputTables(spark, medium).history().select(*SENTENCE_KEY, "sentiment")
    result = (
        models.score_sentiment(spark, medium).join(history_df, SENTENCE_KEY).toPandas()
    )
    scores = np.stack(result.scores)
    assert np.allclose(scores.sum(axis=1), 1, rtol=0, atol=1e-12)
    assert list(result.predicted) == [
        SENTIMENTS[index] for index in scores.argmax(axis=1)
    ]
    assert (result.predicted == result.sentiment)[result.held_out].mean() > 0.8


def test_trained_models_integrate_with_enrichment(spark, small):
    inputs = InputTables(spark, small)
    trained_models = TextModels(
        sentiment=training.fit_sentiment_model(inputs.history()).scores,
        intent=training.fit_intent_model(inputs.table("raw_intents")).logits,
    )
    enriched_df = enrich.enrich(
        inputs.history().select(*SENTENCE.names), inputs.encoder, trained_models
    )
    matched_df = enriched_df.join(
        inputs.history(), [*SENTENCE_KEY, "sentiment", "intent_type"]
    )
    assert matched_df.count() > 0.7 * enriched_df.count()
