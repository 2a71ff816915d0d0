"""Tests for the intent model's MLlib pipeline and its hyperparameter grid search."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from notesift.inputs import InputTables
from notesift.models import regression, term_pipeline
from notesift.models.classifier import ModelStore
from notesift.models.suite import TextModels
from notesift.models.term_pipeline import GridPoint, TermTable
from notesift.operators import enrich, metrics
from notesift.plans.training import build_training_splits
from notesift.plans.tuning import run_tuning
from notesift.schemas import INTENTS, SENTENCE, SENTENCE_KEY
from notesift.sources.readers import create_local_df
from notesift.sources.tables import Table
from tests.support import get_physical_plan, values

GRID = [GridPoint(1, 100.0), GridPoint(1, 0.1), GridPoint(2, 0.1), GridPoint(1, 0.1)]


@pytest.fixture(scope="module")
def splits(spark, medium):
    return build_training_splits(InputTables(spark, medium).table("raw_intents"))


@pytest.fixture(scope="module")
def tuned(spark, splits, tmp_path_factory):
    """Run tuning and return the model store, trials and physical plans of checkpointed DataFrames."""
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    plans = []
    original_checkpoint = term_pipeline.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(term_pipeline, "checkpoint", checkpoint_spy)
        return store, run_tuning(splits, store, "intent", GRID), plans


def examples(spark, *rows):
    return create_local_df(
        spark, rows, "sentence_text string, split string, label_id int"
    )


def test_publishes_first_best_trial_and_checkpoints_term_counts_once(tuned):
    _, trials, plans = tuned
    accuracies = [trial.test.accuracy for trial in trials]
    assert [trial.point for trial in trials] == GRID and len(plans) == 1
    assert (
        trials[0].train.loss
        > trials[1].train.loss
        == pytest.approx(trials[3].train.loss)
    )
    (best_index,) = (index for index, trial in enumerate(trials) if trial.validation)
    assert (
        best_index == accuracies.index(max(accuracies))
        and trials[best_index].validation.accuracy > 0.8
    )


def test_reloaded_model_reproduces_recorded_metrics_on_raw_text(splits, tuned):
    store, trials, _ = tuned
    (best_trial,) = (trial for trial in trials if trial.validation)
    scored_df = store.load_pipeline("intent").with_logits(
        splits.filter("split = 'test'"), "logits"
    )
    assert "Python" not in get_physical_plan(scored_df)
    test_metrics = metrics.evaluate_loss(metrics.add_predictions(scored_df)).first()
    assert tuple(test_metrics) == pytest.approx(best_trial.test, rel=1e-5)


def test_published_model_is_standard_mllib_and_integrates_with_enrichment(
    spark, small, tuned
):
    store = tuned[0]
    inputs = InputTables(spark, small)
    pipeline = PipelineModel.load(Table(spark, f"{store.folder}/intent").head().folder)
    stages = [type(stage).__name__ for stage in pipeline.stages]
    assert stages[-3:] == ["HashingTF", "IDFModel", "LogisticRegressionModel"]
    models = TextModels(intent=term_pipeline.TermModel(pipeline, INTENTS))
    enriched_df = enrich.enrich(
        inputs.history().select(*SENTENCE.names), inputs.encoder, models
    )
    matched_df = enriched_df.join(inputs.history(), [*SENTENCE_KEY, "intent_type"])
    assert matched_df.count() > 0.7 * inputs.history().count()


def test_fit_is_independent_of_partition_count(spark, configure, splits):
    def compute_logits(spark_conf: dict) -> np.ndarray:
        configure(spark_conf)
        model = TermTable(splits.filter("split = 'train'"), INTENTS, [2]).fit(
            GridPoint(2, 1.0)
        )
        scored_df = model.with_logits(
            splits.filter("split = 'test'").orderBy("sentence_text")
        )
        return np.array(values(scored_df, "intent_logits"))

    coalesced = compute_logits({})
    uncoalesced = compute_logits(
        {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert np.allclose(coalesced, uncoalesced, atol=1e-3)


def test_document_frequencies_use_only_truncated_training_texts(spark):
    rows = [
        ("Rare often cut", "train", 0),
        ("often", "train", 1),
        ("held held", "test", 1),
    ]
    model = TermTable(examples(spark, *rows), INTENTS, [1], max_length=2).fit(
        GridPoint(1, 0.1)
    )
    hashing_tf, idf_model, _ = model.pipeline.stages[-3:]
    doc_freqs = idf_model.docFreq
    actual = [
        doc_freqs[hashing_tf.indexOf(term)] for term in ("often", "rare", "cut", "held")
    ]
    assert actual == [2, 1, 0, 0]
    scored_df = model.with_logits(examples(spark, ("RARE", "", 0), (None, "", 0)))
    logits = np.array(values(scored_df, "intent_logits"))
    assert (
        logits.shape == (2, 5) and np.isfinite(logits).all() and logits[0].argmax() == 0
    )


def test_rejects_empty_or_invalid_grid(spark, splits, tmp_path):
    for grid in ([], [GridPoint(0, 1.0)], [GridPoint(1, -1.0)]):
        with pytest.raises(ValueError, match="grid"):
            run_tuning(splits, ModelStore(spark, str(tmp_path)), grid=grid)


def test_converges_to_mllib_optimum_in_few_passes_with_rare_terms(spark, monkeypatch):
    texts_df = spark.range(3_000).selectExpr(
        "concat('kind', id % 7 % 5, ' rare', int(3000 / (id + 1)), ' own', id) AS sentence_text",
        "'train' AS split",
        "int(if(id % 11 = 0, id, id % 7) % 5) AS label_id",
    )
    table = TermTable(texts_df, INTENTS, [1])
    calls = []
    original_sum = regression.summed_over_rows

    def sum_spy(*args, **kwargs):
        calls.append(kwargs)
        return original_sum(*args, **kwargs)

    monkeypatch.setattr(regression, "summed_over_rows", sum_spy)
    *feature_stages, fitted_model = table.fit(GridPoint(1, 1.0)).pipeline.stages
    features_df = PipelineModel(feature_stages).transform(texts_df.coalesce(1))
    estimator = LogisticRegression(
        labelCol="label_id", regParam=1.0, standardization=False, tol=1e-9
    )
    mllib_model = estimator.fit(features_df)
    assert len(calls) < 20 < mllib_model.summary.totalIterations
    assert all(kwargs == {"max_collected_tasks": 1} for kwargs in calls)
    for name in ("coefficientMatrix", "interceptVector"):
        actual, expected = (
            getattr(model, name).toArray() for model in (fitted_model, mllib_model)
        )
        assert np.allclose(actual, expected, rtol=0, atol=1e-3)
