"""Queries that filter stored sentences. Those for one predicate type cover both its operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notesift.inputs import InputTables
from notesift.operators.filters import filter_topic
from notesift.operators.tagging import find_topic_hits
from notesift.plans.search import filter_stored, write_partitioned_by_cell
from notesift.queries.rule_sql import (
    SIMILARITY_EXPR,
    phrase_relation_sql,
    rule_relation_sql,
    build_tagging_ctes,
)
from notesift.queries.scratch import create_scratch_table
from notesift.rules.book import RuleBook
from notesift.rules.compose import either, every, make_leaf, neither, similar_to
from notesift.schemas import SENTENCE, SENTENCE_KEY

WITHDRAWAL_PHRASE = "I want to withdraw from the program"

# Matches exam problems, excluding enrollment notes and payment-related sentences.
EXAM_TROUBLE_RULE = every(
    make_leaf("Date", "after", "2022-07-01"),
    either(
        make_leaf("Lemma", "in", "fail,retake"),
        make_leaf("Regex", "match", "exam|quiz"),
        every(
            make_leaf("Sentiment", "in", ["very negative"]),
            make_leaf("Intent", "not_in", ["statement"]),
        ),
    ),
    neither(
        make_leaf("Source", "in", ["enrollment note"]),
        similar_to("I cannot pay the tuition bill", 0.4),
    ),
)

_KEY_COLUMNS_SQL = "source, source_id, sentence_pos"


def _build_rules_by_operator(inputs: InputTables, *leaves: dict) -> RuleBook:
    """Build a `RuleBook` with one rule per leaf, keyed by the leaf's operator."""
    rules = {leaf["operator"]: every(leaf) for leaf in leaves}
    needs_encoder = any(leaf["id"] == "Similarity" for leaf in leaves)
    return RuleBook.of(inputs.spark, rules, inputs.encoder if needs_encoder else None)


def _find_leaf_matches(
    inputs: InputTables, extra_cols: list[str], *leaves: dict
) -> DataFrame:
    """Return one row per matching (leaf, sentence) pair, using a single filtered scan."""
    candidates_df = filter_topic(inputs.history(), either(*leaves))
    hits_df = find_topic_hits(candidates_df, _build_rules_by_operator(inputs, *leaves))
    return hits_df.select(
        col("topic").alias("operator"), *SENTENCE_KEY, *extra_cols, "sentence_text"
    )


def filter_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by source: in mentor or enrollment notes, and not in mentor notes."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        ["type"],
        make_leaf("Source", "in", ["mentor note", "enrollment note"]),
        make_leaf("Source", "not_in", ["mentor note"]),
    )


FILTER_SOURCE_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, type, sentence_text
FROM sentence_history, (VALUES ('in'), ('not_in')) AS o(operator)
WHERE if(operator = 'in', source IN ('MENTOR', 'ENROLLMENT'), source <> 'MENTOR')"""


def filter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by sentiment: negative or very negative, and not neutral, positive or negative."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        ["sentiment"],
        make_leaf("Sentiment", "in", ["negative", "very negative"]),
        make_leaf("Sentiment", "not_in", ["neutral", "positive", "negative"]),
    )


FILTER_SENTIMENT_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, sentiment, sentence_text
FROM sentence_history, (VALUES ('in'), ('not_in')) AS o(operator)
WHERE if(operator = 'in', sentiment IN ('negative', 'very negative'),
         sentiment NOT IN ('neutral', 'positive', 'negative'))"""


def filter_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by intent: requests or yes-no questions, and all intents except statements."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        ["intent_type"],
        make_leaf("Intent", "in", ["request", "yes-no-question"]),
        make_leaf("Intent", "not_in", ["statement"]),
    )


FILTER_INTENT_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, intent_type, sentence_text
FROM sentence_history, (VALUES ('in'), ('not_in')) AS o(operator)
WHERE if(operator = 'in', intent_type IN ('request', 'yes-no-question'),
         intent_type <> 'statement')"""


def filter_lemma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by verb lemma: any of 'pay', 'withdraw' or 'drop', and neither 'say' nor 'feel'."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        ["lemma"],
        make_leaf("Lemma", "in", "pay,withdraw,drop"),
        make_leaf("Lemma", "not_in", "say,feel"),
    )


FILTER_LEMMA_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, lemma, sentence_text
FROM sentence_history, (VALUES ('in'), ('not_in')) AS o(operator)
WHERE if(operator = 'in', list_has_any(lemma, ['pay', 'withdraw', 'drop']),
         NOT list_has_any(lemma, ['say', 'feel']))"""


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by regex: sentences with a cost term or course code, and those without 'the'."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        [],
        make_leaf("Regex", "match", "(tuition|loan|fee)( |,|$)|[A-Z]{2}[0-9]{3}"),
        make_leaf("Regex", "not_match", "(^| )the "),
    )


FILTER_REGEX_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, sentence_text
FROM sentence_history, (VALUES ('match'), ('not_match')) AS o(operator)
WHERE if(operator = 'match',
         regexp_matches(sentence_text, '(tuition|loan|fee)( |,|$)|[A-Z]{{2}}[0-9]{{3}}'),
         NOT regexp_matches(sentence_text, '(^| )the '))"""


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by creation time: after the start of one date, and before the start of another."""
    return _find_leaf_matches(
        InputTables(spark, data_dir),
        ["createdatetime"],
        make_leaf("Date", "after", "2023-03-01"),
        make_leaf("Date", "before", "2022-09-01"),
    )


FILTER_DATE_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, createdatetime, sentence_text
FROM sentence_history, (VALUES ('after'), ('before')) AS o(operator)
WHERE if(operator = 'after', createdatetime > '2023-03-01', createdatetime < '2022-09-01')"""


def filter_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by similarity to `WITHDRAWAL_PHRASE`: scores above 0.5, and scores below 0.05."""
    inputs = InputTables(spark, data_dir)
    rule_book = _build_rules_by_operator(
        inputs,
        similar_to(WITHDRAWAL_PHRASE, 0.5),
        similar_to(WITHDRAWAL_PHRASE, 0.05, "less"),
    )
    hits_df = find_topic_hits(inputs.history(), rule_book, score=rule_book.scores[0])
    return hits_df.select(
        col("topic").alias("operator"), *SENTENCE_KEY, "sentence_text", "score"
    )


FILTER_SIMILARITY_SQL = f"""
SELECT operator, {_KEY_COLUMNS_SQL}, sentence_text, {SIMILARITY_EXPR} AS score
FROM sentence_history, {phrase_relation_sql(WITHDRAWAL_PHRASE)},
     (VALUES ('greater'), ('less')) AS o(operator)
WHERE if(operator = 'greater', score > 0.5, score < 0.05)"""


def filter_similarity_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `filter_similarity` on a copy partitioned by cell, pruning partitions per predicate."""
    inputs = InputTables(spark, data_dir)
    cell_table = create_scratch_table(spark, "cells")
    write_partitioned_by_cell(
        inputs.history(), cell_table, inputs.encoder, inputs.active_topics().phrases
    )
    score = (
        _build_rules_by_operator(inputs, similar_to(WITHDRAWAL_PHRASE, 0))
        .scores[0]
        .alias("score")
    )

    def find_matches(operator: str, threshold: float) -> DataFrame:
        rule = every(similar_to(WITHDRAWAL_PHRASE, threshold, operator))
        output_cols = (
            lit(operator).alias("operator"),
            *SENTENCE_KEY,
            "sentence_text",
            score,
        )
        return filter_stored(cell_table, rule, inputs.encoder).select(*output_cols)

    return find_matches("greater", 0.5).union(find_matches("less", 0.05))


FILTER_SIMILARITY_BY_CELL_SQL = FILTER_SIMILARITY_SQL


def filter_topic_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by `EXAM_TROUBLE_RULE`, a nested rule that uses all seven predicate types."""
    inputs = InputTables(spark, data_dir)
    return filter_topic(inputs.history(), EXAM_TROUBLE_RULE, inputs.encoder).select(
        *SENTENCE.names
    )


FILTER_TOPIC_TREE_SQL = f"""
WITH RECURSIVE {build_tagging_ctes(rules=rule_relation_sql(EXAM_TROUBLE_RULE))}
SELECT {", ".join(SENTENCE.names)} FROM hits"""
