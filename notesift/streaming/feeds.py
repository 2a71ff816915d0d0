"""Streaming jobs that segment incoming feed records into sentences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from notesift.functions.segments import Boundaries
from notesift.functions.text import parse_integer
from notesift.operators.feeds import Feeds, segment_records, build_unified_records
from notesift.operators.text import clean_html, segment_text
from notesift.schemas import SENTENCE
from notesift.skew import get_max_row_per_key
from notesift.sources.tables import BY_BATCH, BY_MONTH, ORIGIN, Table
from notesift.sources.upserts import upsert_by_key
from notesift.sources.workspace import materialize
from notesift.streaming.schedule import StreamConfig

# A note's latest version is the one that sorts highest by these columns.
_NOTE_VERSION_COLUMNS = ["modified", "created AS createdatetime", "text", "pidm"]


def start_ingest(
    feeds: Feeds,
    target: Table,
    config: StreamConfig,
    boundaries: Boundaries = "terminal",
) -> StreamingQuery:
    """Append the sentences of each incoming note and e-mail that has a creation timestamp."""
    records_df = build_unified_records(feeds.with_stored_directory()).dropna(
        subset="createdatetime"
    )
    target.create_if_missing(SENTENCE, BY_BATCH)
    return config.start(segment_records(records_df, boundaries), target.append)


def start_note_upserts(
    notes_df: DataFrame,
    target: Table,
    config: StreamConfig,
    boundaries: Boundaries = "terminal",
) -> StreamingQuery:
    """Upsert one row per sentence of each enrollment note's latest version into `target`.

    The latest version is also tracked in a `versions` table under the target's path, so a
    late-arriving older version cannot restore a note whose text has since been cleared.
    """
    updates_df = notes_df.dropna(subset="created").selectExpr(
        "id AS source_id", *_NOTE_VERSION_COLUMNS
    )
    versions_table = Table(target.spark, f"{target.path}/versions")
    versions_table.create_if_missing(updates_df.schema, BY_MONTH)
    target.create_if_missing(
        _split_notes_into_sentences(updates_df, boundaries).schema, BY_MONTH
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = batch_df.withColumn(ORIGIN, lit("stream"))
        keys_df = batch_df.select("source_id")

        def merge_versions(existing_df: DataFrame) -> DataFrame:
            # Commit the sentences first, so a replay recomputes the same latest versions.
            latest_df = materialize(
                get_max_row_per_key(existing_df.unionByName(batch_df), ["source_id"])
            )
            sentences_df = _split_notes_into_sentences(
                latest_df, boundaries
            ).withColumn(ORIGIN, lit("stream"))
            upsert_by_key(target, keys_df, lambda _: sentences_df, batch_id)
            return latest_df

        upsert_by_key(versions_table, keys_df, merge_versions, batch_id)

    return config.start(updates_df, write_batch)


def _split_notes_into_sentences(
    notes_df: DataFrame, boundaries: Boundaries
) -> DataFrame:
    return segment_text(clean_html(notes_df, "text"), "text", boundaries).select(
        "source_id",
        "sentence_pos",
        "createdatetime",
        "modified",
        parse_integer(col("pidm")).alias("pidm"),
        "sentence_text",
    )
