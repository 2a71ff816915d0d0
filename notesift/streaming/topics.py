"""Streaming topic tagging. Topic rules are validated up front and fixed for each run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from notesift.models.encoders import Encoder
from notesift.models.suite import TextModels
from notesift.operators.enrich import enrich
from notesift.operators.tagging import tag_topics
from notesift.operators.topic_reports import compute_daily_counts
from notesift.rules.book import RuleBook
from notesift.schemas import ENRICHED, SENTENCE_KEY, TAGGED
from notesift.skew import get_max_row_per_key
from notesift.sources.tables import BY_BATCH, ORIGIN, Table
from notesift.sources.upserts import upsert_by_key
from notesift.streaming.schedule import StreamConfig, limit_state_partitions


def start_enrich_and_tag(
    sentences_df: DataFrame,
    topics: RuleBook,
    encoder: Encoder,
    target: Table,
    config: StreamConfig,
    models: TextModels | None = None,
) -> StreamingQuery:
    """Enrich and tag incoming sentences, and append them to `target`."""
    models = models or TextModels()

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        target.append(tag_topics(enrich(batch_df, encoder, models), topics), batch_id)

    target.create_if_missing(TAGGED, BY_BATCH)
    return config.start(sentences_df, write_batch)


def start_refresh(
    sentences_df: DataFrame,
    history_df: DataFrame,
    topics: RuleBook,
    target: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Tag incoming enriched sentences and upsert them into `target`, which has one row per key.

    The first run backfills `target` by retagging `history_df`, and a restart with changed rules
    retags the whole table. A streamed row always replaces a history row, and streamed rows are
    deduplicated to the maximum row per key. A micro-batch rewrites only the month partitions that
    contain its keys.
    """

    def apply_tags(df: DataFrame) -> DataFrame:
        return tag_topics(df, topics).select(*TAGGED.names, ORIGIN)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        def merge_sentences(existing_df: DataFrame) -> DataFrame:
            streamed_df = existing_df.filter(col(ORIGIN) == "stream").select(
                *ENRICHED.names
            )
            deduped_df = get_max_row_per_key(
                streamed_df.union(batch_df.select(*ENRICHED.names)), SENTENCE_KEY
            )
            return apply_tags(deduped_df.withColumn(ORIGIN, lit("stream")))

        upsert_by_key(target, batch_df.select(*SENTENCE_KEY), merge_sentences, batch_id)

    head = target.settled_head()
    rule_properties = {"rules": topics.fingerprint}
    if head.version == 0:
        target.replace_by_month(
            apply_tags(history_df.withColumn(ORIGIN, lit("history"))), **rule_properties
        )
    elif head.properties["rules"] != topics.fingerprint:
        target.replace_by_month(
            apply_tags(target.read_with_origin()), **head.properties | rule_properties
        )
    return config.start(sentences_df, write_batch)


def start_daily_counts(
    sentences_df: DataFrame, topics: RuleBook, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain daily counts per topic in `target`.

    Both the state and the table, which is replaced after each micro-batch, hold one row per topic
    and day regardless of input volume. Sentences are not recounted when the rules change.
    """
    counts_df = compute_daily_counts(tag_topics(sentences_df, topics))
    target.create_if_missing(counts_df.schema)
    with limit_state_partitions(sentences_df.sparkSession):
        return config.start(
            counts_df,
            lambda batch_df, _: target.replace(batch_df),
            output_mode="complete",
        )
