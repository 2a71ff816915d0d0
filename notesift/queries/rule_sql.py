"""Rule evaluation in DuckDB SQL, shared by the SQL versions of all queries that apply rules."""

import json

from notesift.queries.enrichment import is_vector_sql, text_vectors_sql
from notesift.schemas import INTENTS, SENTIMENTS, SOURCE_CODES

ACTIVE_RULES_SQL = "(SELECT name, expression FROM rulesets WHERE is_active)"

# Dot-product similarity of `embedding` and `vector`, or NULL if the embedding is invalid.
SIMILARITY_EXPR = f"""
if({is_vector_sql("embedding", 384)}, list_dot_product(embedding::DOUBLE[], vector), NULL)"""


def rule_relation_sql(rule: dict, name: str = "rule") -> str:
    """Return a single-row subquery with the rule's `name` and JSON `expression`."""
    escaped_json = json.dumps(rule).replace("'", "''")
    return f"(SELECT '{name}' AS name, '{escaped_json}' AS expression)"


def phrase_relation_sql(phrase: str) -> str:
    """Return a single-row subquery with the phrase's embedding as `vector`."""
    phrase_sql = "(SELECT '{}' AS text)".format(phrase.replace("'", "''"))
    return f"({text_vectors_sql(phrase_sql)})"


def build_tagging_ctes(
    sentences: str = "sentence_history", rules: str = ACTIVE_RULES_SQL
) -> str:
    """Build the recursive CTEs that apply `rules` to `sentences`.

    They define `scores` (one row per sentence and phrase), `leaf_truths` (per sentence and leaf),
    `hits` (per sentence and matching topic) and `tagged` (each sentence with its topics).
    Three-valued logic is encoded as 0 (false), 1 (unknown) and 2 (true), so AND is `min`, OR is
    `max` and NOT is `2 - truth`.
    """
    return f"""
tested AS MATERIALIZED (
    SELECT row_number() OVER () AS line, COLUMNS(lambda c: c <> 'topics') FROM {sentences}),
nodes(topic, path, node) AS (
    SELECT name, []::BIGINT[], expression::JSON FROM {rules}
    UNION ALL
    SELECT topic, list_append(path, i), json_extract(node, '$.rules[' || i || ']')
    FROM (SELECT *, unnest(range(json_array_length(node, '$.rules')::BIGINT)) AS i FROM nodes)),
leaves AS MATERIALIZED (
    SELECT topic, path, node->>'id' AS kind, node->>'operator' AS operator, node->>'value' AS value,
           if(value IS NULL, {[*SOURCE_CODES, *SENTIMENTS, *INTENTS]}, node->>'$.value[*]')
               AS choices,
           if(kind = 'Similarity', coalesce(value::JSON, node), NULL) AS nearness,
           nearness->>'text' AS text, (nearness->>'threshold')::DOUBLE AS threshold,
           if(kind = 'Date', value::TIMESTAMP, NULL) AS midnight
    FROM nodes WHERE coalesce(node->>'id', 'Group') <> 'Group'),
phrases AS MATERIALIZED ({text_vectors_sql("leaves")}),
scores AS MATERIALIZED (SELECT line, text, {SIMILARITY_EXPR} AS score FROM tested, phrases),
leaf_truths AS MATERIALIZED (
    SELECT tested.line, topic, path, kind, coalesce(2 * (CASE kind
        WHEN 'Source' THEN list_contains(choices, CASE source WHEN 'MENTOR' THEN 'mentor note'
            WHEN 'ENROLLMENT' THEN 'enrollment note' WHEN 'EMAIL' THEN 'email' ELSE '' END)
        WHEN 'Sentiment' THEN list_contains(choices, sentiment)
        WHEN 'Intent' THEN list_contains(choices, intent_type)
        WHEN 'Lemma' THEN list_has_any(lemma, string_split(coalesce(value, ''), ','))
        WHEN 'Regex' THEN regexp_matches(sentence_text, coalesce(value, ''))
        WHEN 'Date'
            THEN if(operator = 'before', createdatetime < midnight, createdatetime > midnight)
        ELSE if(operator = 'less', scores.score < threshold, scores.score > threshold)
        END <> coalesce(operator LIKE 'not%', false))::INT, 1) AS truth
    FROM tested JOIN leaves ON true
    LEFT JOIN scores ON scores.line = tested.line AND scores.text = leaves.text),
levels(level, line, topic, path, truth) AS (
    SELECT max(len(path)) OVER (PARTITION BY topic), line, topic, path, truth FROM leaf_truths
    UNION ALL
    SELECT level - 1, line, l.topic, l.path[:level - 1],
           abs(if((node->>'not')::BOOLEAN, 2, 0)
               - if((node->>'condition') = 'OR', max(truth), min(truth)))
    FROM levels l
    LEFT JOIN nodes n ON n.topic = l.topic AND n.path = if(len(l.path) = level, l.path[:-2], NULL)
    WHERE level > 0 GROUP BY 1, 2, 3, 4, node),
hits AS MATERIALIZED (
    SELECT tested.*, topic FROM tested JOIN levels USING (line) WHERE level = 0 AND truth = 2),
tagged AS (
    SELECT tested.*, coalesce(topics, []) AS topics FROM tested LEFT JOIN (
        SELECT line, list(topic ORDER BY topic) AS topics FROM hits GROUP BY line) USING (line))"""


# WITH clause that tags the sentence history with the active topics.
WITH_TAGGED_HISTORY = f"WITH RECURSIVE {build_tagging_ctes()}"
