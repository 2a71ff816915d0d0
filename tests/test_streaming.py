"""Tests for streaming jobs. Batches run in separate query starts, which also exercises restarts."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from notesift.operators.addresses import StudentRegistry
from notesift.operators.feeds import Feeds
from notesift.rules.book import RuleBook
from notesift.rules.compose import every, similar_to
from notesift.schemas import INPUT_TABLES, PEOPLE, TAGGED
from notesift.sources.readers import read_parquet_stream
from notesift.sources.tables import Table
from notesift.streaming import feeds, topics
from notesift.streaming.schedule import StreamConfig
from tests.support import at, make_df, rows, sentence


class LandingZone:
    """Source directories for file streams, one per input table."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = itertools.count()
        for table_name in INPUT_TABLES:
            (folder / table_name).mkdir(parents=True)

    def deliver(self, table_name, *records):
        arrow_table = make_df(self._spark, INPUT_TABLES[table_name], records).toArrow()
        staging_path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(self._folder / table_name / staging_path.name)

    def stream(self, table_name):
        return read_parquet_stream(
            self._spark, str(self._folder / table_name), INPUT_TABLES[table_name], 1
        )


class CrashAfterWriteTable(Table):
    """A sink that fails after writing a micro-batch, before the stream commits its checkpoint."""

    def append(self, df, batch_id):
        super().append(df, batch_id)
        raise RuntimeError("stopped")

    def replace_months(self, df, affected, **properties):
        super().replace_months(df, affected, **properties)
        raise RuntimeError("stopped")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "target"))


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture(scope="module")
def eastern(spark, compass):
    return RuleBook.of(spark, {"EASTERN": every(similar_to("east", 0.5))}, compass)


def test_ingest_is_exactly_once_after_crash(spark, landing, target, schedule):
    registry = StudentRegistry(
        make_df(spark, PEOPLE, [{"pidm": 7, "email_2": "ann@example.edu"}])
    )

    def run_stream(table):
        streams = map(landing.stream, ["emails", "mentor_notes", "enrollment_notes"])
        feeds.start_ingest(
            Feeds(registry, *streams), table, schedule
        ).awaitTermination()

    note = {"id": "m", "created": at("2023-05-01"), "type": "Call", "text": "Hi"}
    landing.deliver("mentor_notes", note, note, note | {"created": None})
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(CrashAfterWriteTable(spark, target.path))
    late_email = {
        "id": "e",
        "created": at("2001-01-01"),
        "recipient": "Ann@example.edu",
        "html": "<p>Yo",
    }
    landing.deliver("emails", late_email)
    run_stream(target)
    actual = rows(target.read(), "source_id", "pidm", "sentence_text")
    assert actual == [("e", 7, "Yo"), ("m", None, "Hi"), ("m", None, "Hi")]


def test_stream_with_new_checkpoint_does_not_overwrite_earlier_batches(
    landing, target, tmp_path
):
    landing.deliver("documents", {"doc_id": 1})
    for checkpoint_name in ("old", "new"):
        stream_config = StreamConfig(str(tmp_path / checkpoint_name))
        stream_config.start(
            landing.stream("documents"), target.append
        ).awaitTermination()
    assert target.read().count() == 2


def test_note_upserts_keep_latest_version(spark, landing, target, schedule):
    def upsert_note(modified_day, text, table=target):
        timestamps = {
            "created": at("2023-01-01"),
            "modified": modified_day and at(f"2023-01-0{modified_day}"),
        }
        landing.deliver(
            "enrollment_notes", {"id": "n", "pidm": " 07", "text": text, **timestamps}
        )
        notes_stream = landing.stream("enrollment_notes")
        feeds.start_note_upserts(notes_stream, table, schedule).awaitTermination()
        return rows(target.read(), "sentence_pos", "pidm", "sentence_text")

    long_text = " ".join(["word"] * 11)
    assert upsert_note(None, f"{long_text}. {long_text}") == [
        (0, 7, long_text),
        (1, 7, long_text),
    ]
    with pytest.raises(StreamingQueryException, match="stopped"):
        upsert_note(3, "Shorter now", CrashAfterWriteTable(spark, target.path))
    assert rows(target.read(), "sentence_text") == [("Shorter now",)]
    assert upsert_note(2, "An older version") == [(0, 7, "Shorter now")]
    assert upsert_note(5, None) == []
    assert upsert_note(4, "Still older than the empty one") == []


def test_running_stream_enriches_and_tags(landing, target, tmp_path, eastern, compass):
    stream_config = StreamConfig(
        str(tmp_path / "progress"), interval="100 milliseconds"
    )
    parsed_stream = landing.stream("parsed_sentences")
    query = topics.start_enrich_and_tag(
        parsed_stream, eastern, compass, target, stream_config
    )
    try:
        for text in ("we all go east", "we all go west"):
            landing.deliver("parsed_sentences", sentence(text=text))
            query.processAllAvailable()
    finally:
        query.stop()
    assert target.read().schema == TAGGED
    assert rows(target.read(), "sentence_text", "sentiment", "topics") == [
        ("we all go east", None, ["EASTERN"]),
        ("we all go west", None, []),
    ]


def test_refresh_prefers_max_streamed_row_over_history(
    spark, landing, target, schedule, eastern
):
    history_rows = [
        sentence("a", text="zzz"),
        sentence("b", embedding=[1.0, 0.0], topics=["RETIRED"]),
    ]

    def run_stream(table, rules=eastern):
        sentence_stream = landing.stream("sentence_batch")
        history_df = make_df(spark, TAGGED, history_rows)
        topics.start_refresh(
            sentence_stream, history_df, rules, table, schedule
        ).awaitTermination()

    landing.deliver("sentence_batch", sentence("a", text="mmm", embedding=[1.0, 0.0]))
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(CrashAfterWriteTable(spark, target.path))
    assert rows(target.read(), "source_id", "sentence_text") == [
        ("a", "mmm"),
        ("b", "Some text"),
    ]
    target.publish("live_history")
    head_before_replay = target.head()
    run_stream(target)
    assert target.head() == head_before_replay

    landing.deliver(
        "sentence_batch", sentence("a", text="aaa"), sentence("c", text="new")
    )
    run_stream(target)
    assert rows(spark.table("live_history"), *TAGGED.names) == rows(target.read())
    assert target.read().columns == TAGGED.names
    assert rows(target.read(), "source_id", "sentence_text", "topics") == [
        ("a", "mmm", ["EASTERN"]),
        ("b", "Some text", ["EASTERN"]),
        ("c", "new", []),
    ]

    landing.deliver(
        "sentence_batch", sentence("a", text="bbb"), sentence("b", text="Arrival")
    )
    run_stream(
        target, RuleBook.of(spark, {"EDITED": every({"id": "Regex", "value": "m|w"})})
    )
    assert rows(target.read(), "source_id", "sentence_text", "topics") == [
        ("a", "mmm", ["EDITED"]),
        ("b", "Arrival", []),
        ("c", "new", ["EDITED"]),
    ]


def test_daily_counts_limit_state_store_partitions(
    spark, configure, landing, target, schedule, eastern
):
    configure({"spark.sql.shuffle.partitions": 2_000})
    landing.deliver("sentence_batch", sentence(embedding=[1.0, 0.0]))
    query = topics.start_daily_counts(
        landing.stream("sentence_batch"), eastern, target, schedule
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16


def test_late_sentences_are_counted_by_event_date(landing, target, schedule, eastern):
    def process_sentence(event_date, sentiment):
        row = sentence(
            createdatetime=at(event_date), sentiment=sentiment, embedding=[1.0, 0.0]
        )
        landing.deliver("sentence_batch", row)
        sentence_stream = landing.stream("sentence_batch")
        topics.start_daily_counts(
            sentence_stream, eastern, target, schedule
        ).awaitTermination()
        return [(str(day), *counts) for _, day, *counts in rows(target.read())]

    assert process_sentence("2020-01-01", "neutral") == [("2020-01-01", 1, 0)]
    process_sentence("2023-06-01", "negative")
    assert process_sentence("2020-01-01", "very negative") == [
        ("2020-01-01", 2, 1),
        ("2023-06-01", 1, 1),
    ]
