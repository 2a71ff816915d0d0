import itertools
import json
import os
import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from notesift.inputs import InputTables
from notesift.models.suite import TextModels, make_pretrained_model
from notesift.operators import serving
from notesift.operators.enrich import enrich
from notesift.operators.tagging import tag_topics
from notesift.plans.enrich import run_enrich
from notesift.plans.ingest import run_ingest
from notesift.plans.nightly import NightlyTables, run_nightly
from notesift.plans.serving import export_serving
from notesift.queries.serving import sample_serving_documents
from notesift.rules.compose import every, make_leaf, similar_to
from notesift.rules.tree import InvalidRule
from notesift.schemas import ENRICHED, SENTENCE, SERVING, TAGGED
from notesift.sources.tables import Table
from tests.odd_inputs import make_edge_case_tables
from tests.support import (
    at,
    make_failing_models,
    make_df,
    rows,
    sentence,
    write_small_files,
    write_inputs,
)

PAYING = every(make_leaf("Lemma", "in", "pay"), similar_to("tuition bill", 0.5))
JANUARY = ("2023-01-01", "2023-01-31")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    text_by_day = {
        5: "I cannot pay the tuition bill",
        15: "We met",
        25: "She passed",
        6: "<br>",
    }
    notes = [
        {
            "id": f"m{day}",
            "created": at(f"2023-01-{day:02} 09:00"),
            "type": "Call",
            "text": text,
        }
        for day, text in text_by_day.items()
    ]
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        mentor_notes=notes,
        word_vectors=make_edge_case_tables()["word_vectors"],
        rulesets=[
            {"name": "PAYING", "expression": json.dumps(PAYING), "is_active": True}
        ],
    )


def test_ingest_returns_record_count_and_overwrites_table(spark, folder, tmp_path):
    inputs = InputTables(spark, folder)
    target = Table(spark, str(tmp_path))
    assert run_ingest(inputs, target, *JANUARY) == 4
    assert target.read().count() == 3
    assert run_ingest(inputs, target, run_date="2023-01-06") == 1
    assert rows(target.read(), "source_id") == [("m5",)]
    assert run_ingest(inputs, target, run_date="2020-01-01") == 0
    assert target.read().collect() == []
    assert target.read().schema == SENTENCE


@pytest.mark.parametrize("day", ["2023-06-01", "2001-01-01"])
def test_ingest_is_independent_of_input_file_layout(spark, small, tmp_path, day):
    base_inputs = InputTables(spark, small)
    feed_names = ["emails", "mentor_notes", "enrollment_notes"]
    for name in feed_names:
        write_small_files(base_inputs.table(name), tmp_path / name, rows_per_file=3)
    split_inputs = InputTables(
        spark, small, {name: str(tmp_path / name) for name in feed_names}
    )
    split_target = Table(spark, str(tmp_path / "first"))
    base_target = Table(spark, str(tmp_path / "second"))
    assert run_ingest(split_inputs, split_target, day, day) == run_ingest(
        base_inputs, base_target, day, day
    )
    assert rows(split_target.read()) == rows(base_target.read())


def test_ingest_rejects_malformed_dates_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="not a date"):
        run_ingest(
            InputTables(spark, "/nowhere"),
            Table(spark, str(tmp_path)),
            "June",
            "2023-06-01",
        )


def test_nightly_pipeline_rerun_after_failure_is_idempotent(spark, folder, tmp_path):
    tables = NightlyTables.under(spark, str(tmp_path))
    run_nightly(InputTables(spark, folder), tables, "2023-01-06")
    with pytest.raises(PySparkException, match="stop"):
        run_nightly(
            InputTables(spark, folder, models=make_failing_models("met")),
            tables,
            "2023-01-16",
        )
    assert rows(tables.history.read(), "source_id") == [("m5",)]
    for _ in range(2):
        run_nightly(InputTables(spark, folder), tables, "2023-01-16")
        tags = rows(tables.history.read(), "source_id", "topics")
        assert tags == [("m15", []), ("m5", ["PAYING"])]
    assert (tables.enriched.read().schema, tables.history.read().schema) == (
        ENRICHED,
        TAGGED,
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, configure, small, tmp_path):
    def load_crashing_model():
        call_counter = itertools.count()

        def predict_logits(texts):
            if next(call_counter) == 3 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return [
                [0.0, TaskContext.get().attemptNumber(), 0.0, 0.0, 0.0] for _ in texts
            ]

        return predict_logits

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    models = TextModels(
        intent=make_pretrained_model("intent_logits", load_crashing_model)
    )
    inputs = InputTables(spark, small, models=models)
    target = Table(spark, str(tmp_path))
    sentences_df = inputs.history().select(*SENTENCE.names).repartition(2)
    run_enrich(inputs, sentences_df, target)
    assert rows(target.read(), *SENTENCE.names) == rows(sentences_df)
    assert set(rows(target.read(), "intent_type")) == {("request",)}


def test_nightly_pipeline_rejects_invalid_rule_before_writing(spark, tmp_path):
    invalid_rulesets = [{"name": "BROKEN", "expression": "{}", "is_active": True}]
    inputs = InputTables(
        spark, write_inputs(spark, tmp_path / "inputs", rulesets=invalid_rulesets)
    )
    with pytest.raises(InvalidRule, match="BROKEN"):
        run_nightly(inputs, NightlyTables.under(spark, str(tmp_path / "store")))
    assert not (tmp_path / "store").exists()


def test_export_serving_splits_valid_and_rejected_rows(spark, tmp_path):
    target = Table(spark, str(tmp_path / "serving"))
    rejects = Table(spark, str(tmp_path / "bad"))

    def run_export(*sentences):
        export_serving(make_df(spark, TAGGED, sentences), target, rejects, dim=2)
        return [
            [key for (key,) in rows(table.read(), "source_id")]
            for table in (target, rejects)
        ]

    valid = sentence("good", embedding=[3.0, 4.0])
    wrong_dim = sentence("short", embedding=[1.0])
    assert run_export(valid, wrong_dim, sentence("roleless", goal=None)) == [
        ["good"],
        ["roleless", "short"],
    ]
    assert run_export() == [["good"], ["roleless", "short"]]
    assert run_export(sentence("other")) == [["other"], []]
    assert target.read().schema == SERVING
    assert run_export(wrong_dim) == [[], ["short"]]
    assert all("/bad/data/" in file for file in rejects.read().inputFiles())
    duplicates = [sentence("twice", text=text) for text in "ab"]
    null_sentiment = sentence("blank", sentiment=None)
    null_pidm = sentence("anonymous", pidm=None)
    assert run_export(*duplicates, null_sentiment, null_pidm) == [
        ["anonymous", "twice"],
        ["blank", "twice"],
    ]


@pytest.mark.parametrize("keys_fit", [True, False])
def test_export_serving_keeps_max_valid_row_per_key(
    spark, configure, monkeypatch, tmp_path, keys_fit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(serving, "keys_fit_broadcast", lambda _: keys_fit)
    candidates = [
        sentence(text="z", theme=None, embedding=[1.0]),
        sentence(text="y", embedding=[1.0, float("nan")]),
        *[sentence(text="b", lemma=["pay"])] * 2_000,
        sentence(text="b", lemma=[None, "pay"]),
        sentence(text="c", pidm=None),
        sentence("alone", text=""),
        sentence(None, text="keyless"),
    ]
    target = Table(spark, str(tmp_path / "serving"))
    rejects = Table(spark, str(tmp_path / "bad"))
    export_serving(
        make_df(spark, TAGGED, candidates).repartition(3), target, rejects, dim=2
    )
    assert rows(target.read(), "sentence_text", "lemma") == [("", []), ("b", ["pay"])]
    assert rejects.read().columns == [*SERVING.names, "status"]
    assert rows(rejects.read().groupBy("sentence_text", "status").count()) == [
        ("b", "repeated_key", 2_000),
        ("c", "repeated_key", 1),
        ("keyless", "null_required", 1),
        ("y", "bad_vector", 1),
        ("z", "null_required", 1),
    ]


def test_serving_sample_contains_complete_documents(spark, medium):
    report = sample_serving_documents(spark, medium).toPandas()
    assert (report.n_written == report.n_sentences * report.sampled).all()
    for _, group in [("all", report), *report.groupby("source")]:
        assert abs(group.sampled.sum() - 0.1 * len(group)) <= len(group) ** 0.5
