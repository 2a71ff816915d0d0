"""Queries that return rule matches at the document level."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import documents
from notesift.plans.history import import_history
from notesift.plans.search import preview_stored
from notesift.queries.rule_sql import (
    WITH_TAGGED_HISTORY,
    rule_relation_sql,
    build_tagging_ctes,
)
from notesift.queries.scratch import create_scratch_table
from notesift.rules.compose import either, every, make_leaf, neither, similar_to

PAYMENT_CONCERNS_RULE = every(
    make_leaf("Source", "in", ["mentor note", "email"]),
    neither(make_leaf("Sentiment", "in", ["positive", "very positive"])),
    either(
        make_leaf("Lemma", "in", "pay,owe,afford"),
        similar_to("I cannot pay the tuition bill", 0.6),
    ),
)
EXAM_COMPLAINTS_RULE = every(
    make_leaf("Regex", "match", "exam|quiz"),
    make_leaf("Sentiment", "in", ["negative", "very negative"]),
)
LEAVING = every(make_leaf("Lemma", "in", "withdraw,quit"))

# Defines the `previews` CTE; requires a `hits` CTE.
_PREVIEW_CTES = """
oldest AS (
    SELECT topic, source, source_id, min(sentence_pos) AS sentence_pos,
           min(createdatetime) AS createdatetime,
           row_number() OVER (
               PARTITION BY topic ORDER BY min(createdatetime), source, source_id)::INT AS rank
    FROM hits GROUP BY topic, source, source_id QUALIFY rank <= 50),
previews AS (
    SELECT topic, rank, source, source_id, o.sentence_pos, o.createdatetime,
           list(sentence_text ORDER BY s.sentence_pos) AS full_text,
           string_agg(
               if(s.sentence_pos = o.sentence_pos, '[[' || sentence_text || ']]', sentence_text)
               || '.', ' ' ORDER BY s.sentence_pos) AS highlighted
    FROM oldest o JOIN sentence_history s USING (source, source_id) GROUP BY ALL)"""


def preview_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 oldest documents matching `PAYMENT_CONCERNS_RULE`, first match highlighted."""
    inputs = InputTables(spark, data_dir)
    return documents.preview_topic(
        inputs.history(), PAYMENT_CONCERNS_RULE, inputs.encoder
    )


PREVIEW_TOPIC_SQL = f"""
WITH RECURSIVE {build_tagging_ctes(rules=rule_relation_sql(PAYMENT_CONCERNS_RULE))}, {_PREVIEW_CTES}
SELECT * EXCLUDE (topic) FROM previews"""


def preview_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `preview_topic` on a month-partitioned history, scanning only the partitions needed."""
    inputs = InputTables(spark, data_dir)
    history = create_scratch_table(spark, "history")
    import_history(inputs, history)
    return preview_stored(history, PAYMENT_CONCERNS_RULE, inputs.encoder)


PREVIEW_STORED_HISTORY_SQL = PREVIEW_TOPIC_SQL


def preview_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 oldest matching documents for each active topic."""
    inputs = InputTables(spark, data_dir)
    return documents.preview_topics(inputs.history(), inputs.active_topics())


PREVIEW_ALL_TOPICS_SQL = f"""
{WITH_TAGGED_HISTORY}, {_PREVIEW_CTES} SELECT * EXCLUDE (highlighted) FROM previews"""


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the stored sentences into one row per document."""
    return documents.assemble_documents(InputTables(spark, data_dir).history())


ASSEMBLE_DOCUMENTS_SQL = """
SELECT source, source_id, min(createdatetime) AS createdatetime, count(*) AS n_sentences,
       list(sentence_text ORDER BY sentence_pos) AS full_text
FROM sentence_history GROUP BY source, source_id"""


def assemble_document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble documents in pages of 100 sentence positions, for those too long for one row."""
    return documents.assemble_documents(
        InputTables(spark, data_dir).history(), page_size=100
    )


ASSEMBLE_DOCUMENT_PAGES_SQL = """
SELECT source, source_id, floor(sentence_pos / 100)::INT AS page,
       min(createdatetime) AS createdatetime, count(*) AS n_sentences,
       list(sentence_text ORDER BY sentence_pos) AS full_text
FROM sentence_history GROUP BY source, source_id, page"""


def first_match_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sentence that matches `EXAM_COMPLAINTS_RULE` in each document."""
    return documents.get_first_matches(
        InputTables(spark, data_dir).history(), EXAM_COMPLAINTS_RULE
    )


FIRST_MATCH_PER_DOCUMENT_SQL = """
SELECT source, source_id, sentence_pos, createdatetime, sentence_text,
       count(*) OVER (PARTITION BY source, source_id) AS n_matches
FROM sentence_history
WHERE regexp_matches(sentence_text, 'exam|quiz') AND sentiment IN ('negative', 'very negative')
QUALIFY sentence_pos = min(sentence_pos) OVER (PARTITION BY source, source_id)"""


def matches_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sentences of the documents that match `LEAVING`, with the matches flagged."""
    return documents.get_matches_with_context(
        InputTables(spark, data_dir).history(), LEAVING
    )


MATCHES_WITH_CONTEXT_SQL = """
SELECT source, source_id, sentence_pos, sentence_text,
       coalesce(list_has_any(lemma, ['withdraw', 'quit']), false) AS is_match,
       min(if(is_match, sentence_pos, NULL)) OVER (PARTITION BY source, source_id)
           AS first_match_pos
FROM sentence_history QUALIFY first_match_pos IS NOT NULL"""
