import json
import shutil

import pytest

from notesift.cli import main
from notesift.inputs import InputTables
from notesift.operators.enrich import audit_embeddings
from notesift.queries.topics import tag_topics
from notesift.rules.compose import every, make_leaf, similar_to
from notesift.schemas import INPUT_TABLES, SENTENCE_KEY
from notesift.sources.tables import Table
from tests.support import rows


@pytest.fixture
def notesift(spark, small, tmp_path):
    """Return a function that runs a CLI command against a temporary store."""
    return lambda command: main(
        ["--inputs", small, "--store", str(tmp_path), *command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def test_end_to_end_from_feeds_to_preview(
    spark, small, notesift, stored, tmp_path, capsys
):
    rule_path = tmp_path / "rule.json"
    rule_path.write_text(json.dumps(every(make_leaf("Regex", "match", "tuition"))))
    notesift("import-history")
    notesift("nightly --run-date 2023-06-02")
    notesift(f"retag TUITION_TALK {rule_path}")
    notesift("load-serving --fraction 0.9")
    notesift(f"preview {rule_path} --limit 2")
    output = capsys.readouterr().out
    assert output.count("[[") == 2 and "tuition" in output
    notesift("publish history tagged_history")
    assert (
        spark.table("tagged_history").count()
        > InputTables(spark, small).history().count()
    )
    assert (
        not stored("history").filter("array_contains(topics, 'TUITION_TALK')").isEmpty()
    )


def test_enrich_loads_trained_models_by_name(notesift, stored):
    notesift("import-history")
    notesift("prepare-training")
    notesift("train-intent intents --epochs 1")
    notesift("train-sentiment moods --epochs 1")
    notesift("ingest --start 2023-05-01 --end 2023-05-31 --backfill --bounds full")
    notesift("--intent-model intents --sentiment-model moods enrich")
    assert stored("enriched").count() == stored("sentences").count() > 0
    assert stored("train").count() > stored("validation").count()
    with pytest.raises(SystemExit):
        notesift("--intent-model moods enrich")


def test_bucketed_history_supports_repair_tagging_and_search(
    notesift, stored, tmp_path, capsys
):
    rule_path = tmp_path / "rule.json"
    rule_path.write_text(json.dumps(every(similar_to("the tuition bill", 0.3))))
    notesift("import-history --name bucketed_history --buckets 2")
    notesift("repair")
    expected_tags = rows(stored("history"), *SENTENCE_KEY, "topics")
    notesift("tag-catalog")
    assert rows(stored("history"), *SENTENCE_KEY, "topics") == expected_tags
    notesift("load-cells")
    notesift(f"preview {rule_path} --limit 3 --sentences cells")
    assert capsys.readouterr().out.count("[[") == 3


def test_enrich_with_tuned_and_label_description_models_and_hashing_encoder(
    notesift, stored
):
    notesift("import-history")
    notesift("tune-intent tuned --max-ngrams 1 --penalties 1")
    notesift("describe-labels moods")
    notesift("ingest --start 2023-05-01 --end 2023-05-31")
    notesift("--intent-model tuned --sentiment-model moods --encoder hashing enrich")
    assert stored("enriched").dropna(subset=["sentiment", "intent_type"]).count() > 0


def test_backfill_can_initialize_history(notesift, stored):
    notesift("backfill 2023-04-01 2023-05-31 --chunks 2")
    notesift("refresh --batch backfill")
    keys_df = (
        stored("backfill").select("source", "source_id", "sentence_pos").distinct()
    )
    assert stored("history").count() == keys_df.count() > 0


def test_tag_and_reembed_recompute_history_topics_and_embeddings(
    spark, small, notesift, stored
):
    notesift("import-history")
    notesift("tag")
    assert rows(stored("history"), *SENTENCE_KEY, "topics") == rows(
        tag_topics(spark, small)
    )
    notesift("reembed")
    assert rows(audit_embeddings(stored("history"), by=[]), "status") == [
        ("unit",),
        ("zero",),
    ]


def test_stream_commands_process_landing_directory(small, notesift, stored, tmp_path):
    for name in INPUT_TABLES:
        (tmp_path / "landing" / name).mkdir(parents=True)
        shutil.copyfile(
            f"{small}/{name}.parquet", tmp_path / "landing" / name / "0.parquet"
        )
    commands = ["ingest", "edits", "enrich", "refresh", "counts"]
    targets = ["sentences", "notes", "tagged", "history", "counts"]
    for command, table in zip(commands, targets, strict=True):
        notesift(f"stream-{command} {tmp_path}/landing")
        assert not stored(f"live_{table}").isEmpty()


def test_query_prints_results_or_writes_parquet(spark, notesift, tmp_path, capsys):
    notesift("query label_distribution")
    assert "yes-no-question" in capsys.readouterr().out
    notesift(f"query label_distribution --output {tmp_path}/labels")
    assert spark.read.parquet(f"{tmp_path}/labels").count() == 5


@pytest.mark.parametrize(
    "line", ["ingest --start June", "ingest --start 2023-05-01", "enrich"]
)
def test_invalid_usage_exits_with_error_message(notesift, line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        notesift(line)
    assert exc_info.value.code != 0 and "notesift" in capsys.readouterr().err
