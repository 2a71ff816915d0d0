"""Queries that enrich sentences with sentiment, intent, semantic roles and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, lit

from notesift.inputs import InputTables
from notesift.models.hashing import HashingEncoder
from notesift.models.suite import TextModels
from notesift.operators import enrich
from notesift.plans.enrich import run_enrich
from notesift.queries.scratch import create_scratch_table
from notesift.queries.text import segment_notes
from notesift.schemas import INTENTS, ROLES, SENTENCE_KEY, SENTIMENTS

_IS_SHORT_SQL = (
    r"len(regexp_extract_all(sentence_text, '[^\pZ\t-\r\x1c-\x1f\x85]+')) < 4"
)


def is_vector_sql(column: str, size: int) -> str:
    """Build a SQL predicate checking that a list column has exactly `size` values, all finite."""
    finite_count = f"len(list_filter({column}, lambda x: isfinite(x)))"
    return f"(len({column}) = {size} AND {finite_count} = {size})"


def text_vectors_sql(relation: str) -> str:
    """Build SQL that maps a relation's `text` column to (text, vector), omitting zero vectors."""
    return rf"""
    SELECT text, list_transform(sums, lambda x: x / size) AS vector FROM (
        SELECT text, list(total ORDER BY d) AS sums, sqrt(sum(total * total)) AS size FROM (
            SELECT text, d, sum(x::DOUBLE) AS total
            FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word
                  FROM (SELECT DISTINCT text FROM {relation}))
            JOIN (SELECT word, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS d
                  FROM word_vectors WHERE {is_vector_sql("embedding", 384)}) USING (word)
            GROUP BY ALL)
        GROUP BY text)
    WHERE size > 0"""


def embeddings_sql(relation: str) -> str:
    """Build SQL that computes the `embedding` of each distinct `sentence_text` in a relation."""
    eligible_texts = (
        f"(SELECT sentence_text AS text FROM {relation} WHERE NOT {_IS_SHORT_SQL})"
    )
    return f"""
    SELECT sentence_text, coalesce(vector, list_resize([]::DOUBLE[], 384, 0))::FLOAT[] AS embedding
    FROM (SELECT DISTINCT sentence_text FROM {relation})
    LEFT JOIN ({text_vectors_sql(eligible_texts)}) ON text = sentence_text"""


# Defines the `enriched` CTE: each parsed sentence with all of its derived columns.
ENRICHED_CTES = f"""
parsed AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM parsed_sentences),
moods AS (
    SELECT row_id, label AS sentiment, score
    FROM (SELECT row_id, unnest(sentiment_scores, recursive := true) FROM parsed)
    WHERE label IN {SENTIMENTS} AND NOT isnan(score)
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY score DESC, list_position({list(SENTIMENTS)}, label)) = 1),
intents AS (
    SELECT row_id, (list_position(intent_logits, highest) - 1)::INT AS class_id,
           {list(INTENTS)}[class_id + 1] AS intent_type,
           (1 / list_sum(list_transform(intent_logits, lambda x: exp(x::DOUBLE - highest))))::FLOAT
               AS intent_score
    FROM (SELECT *, list_max(intent_logits) AS highest FROM parsed)
    WHERE {is_vector_sql("intent_logits", 5)}),
words AS (
    SELECT * FROM (SELECT row_id, unnest(tokens, recursive := true) FROM parsed)
    WHERE COLUMNS(*) IS NOT NULL),
clauses AS (
    SELECT s.row_id, s.i AS subject, v.i AS verb, s.text AS agent, v.lemma AS action
    FROM words s JOIN words v ON v.row_id = s.row_id AND v.i = s.head
    WHERE s.dep = 'nsubj' AND v.pos = 'VERB'),
children AS (SELECT * FROM clauses JOIN words USING (row_id) WHERE head = verb AND i <> verb),
objects AS (
    SELECT c.row_id, subject, c.i, c.text AS preposition, o.i AS j, o.text
    FROM children c JOIN words o ON o.row_id = c.row_id AND o.head = c.i
    WHERE c.dep = 'prep' AND o.dep = 'pobj'),
roles AS (
    SELECT row_id, map(list(role), list(items)) AS roles FROM (
        SELECT row_id, role, list(word ORDER BY subject, i, j) AS items FROM (
            SELECT row_id, subject, 0 AS i, 0 AS j, 'agent' AS role, agent AS word FROM clauses
            UNION ALL SELECT row_id, subject, 0, 0, 'lemma', action FROM clauses
            UNION ALL SELECT DISTINCT row_id, subject, i, -1, 'goal', preposition FROM objects
            UNION ALL SELECT row_id, subject, i, j, 'goal', text FROM objects
            UNION ALL SELECT row_id, subject, i, 0, if(dep = 'dobj', 'theme', 'beneficiary'), text
                      FROM children WHERE dep IN ('dobj', 'dative')
            UNION ALL SELECT row_id, subject, i, 0, 'entities_related_to_lemma',
                             if(pos = 'VERB', lemma, text)
                      FROM children WHERE dep NOT IN ('nsubj', 'dobj', 'dative') AND NOT is_punct)
        GROUP BY ALL)
    GROUP BY row_id),
sentence_vectors AS (
    {text_vectors_sql(f"(SELECT sentence_text AS text FROM parsed WHERE NOT {_IS_SHORT_SQL})")}),
enriched AS (
    SELECT parsed.* EXCLUDE (row_id, sentiment_scores, intent_logits, tokens),
           sentiment, score, class_id, intent_type, intent_score,
           {", ".join(f"coalesce(roles.roles['{role}'], []) AS {role}" for role in ROLES)},
           coalesce(vector, list_resize([]::DOUBLE[], 384, 0))::FLOAT[] AS embedding
    FROM parsed LEFT JOIN moods USING (row_id) LEFT JOIN intents USING (row_id)
    LEFT JOIN roles USING (row_id) LEFT JOIN sentence_vectors ON text = sentence_text)"""

_SELECT_KEY_SQL = f"WITH {ENRICHED_CTES} SELECT source, source_id, sentence_pos"


def enrich_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enriched table, built from sentences with raw model outputs."""
    inputs = InputTables(spark, data_dir)
    target = create_scratch_table(spark, "enriched")
    run_enrich(inputs, inputs.table("parsed_sentences", spread=True), target)
    return target.read()


ENRICH_SENTENCES_SQL = (
    f"WITH {ENRICHED_CTES} SELECT * EXCLUDE (score, class_id) FROM enriched"
)


def top_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring sentiment label for each sentence."""
    parsed_df = InputTables(spark, data_dir).table("parsed_sentences")
    return enrich.top_label(parsed_df).select(*SENTENCE_KEY, "sentiment", "score")


TOP_SENTIMENT_LABEL_SQL = f"{_SELECT_KEY_SQL}, sentiment, score FROM enriched"


def intent_from_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable intent and its probability for each sentence."""
    scored_df = enrich.intent_from_logits(
        InputTables(spark, data_dir).table("parsed_sentences")
    )
    return scored_df.select(*SENTENCE_KEY, "class_id", "intent_type", "intent_score")


INTENT_FROM_LOGITS_SQL = (
    f"{_SELECT_KEY_SQL}, class_id, intent_type, intent_score FROM enriched"
)


def extract_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract semantic roles from each sentence's stored dependency parse."""
    parsed_df = InputTables(spark, data_dir).table("parsed_sentences", spread=True)
    return enrich.extract_roles(parsed_df).select(*SENTENCE_KEY, *ROLES)


EXTRACT_ROLES_SQL = f"{_SELECT_KEY_SQL}, {', '.join(ROLES)} FROM enriched"


def embed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each sentence as a mean-pooled unit vector, or a zero vector if it is very short."""
    inputs = InputTables(spark, data_dir)
    embedded_df = enrich.embed_sentences(
        inputs.table("parsed_sentences"), inputs.encoder
    )
    return embedded_df.select(*SENTENCE_KEY, "embedding")


EMBED_SENTENCES_SQL = f"{_SELECT_KEY_SQL}, embedding FROM enriched"


def embed_open_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each sentence with feature hashing, so tokens such as names and typos also count."""
    parsed_df = InputTables(spark, data_dir).table("parsed_sentences", spread=True)
    embedded_df = enrich.embed_sentences(parsed_df, HashingEncoder(spark))
    return embedded_df.select(*SENTENCE_KEY, "sentence_text", "embedding")


EMBED_OPEN_VOCABULARY_SQL = rf"""
WITH codes AS (
    SELECT text, ('0x' || md5(token)[:8])::BIGINT % 768 AS code FROM (
        SELECT text, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token
        FROM (SELECT DISTINCT sentence_text AS text FROM parsed_sentences WHERE NOT {_IS_SHORT_SQL}))),
sums AS (
    SELECT text, code // 2 AS place, sum(1 - 2 * (code % 2)) AS signed, count(*) AS n
    FROM codes GROUP BY ALL),
vectors AS (
    SELECT text, map(list(place), list(value)) AS by_place, sqrt(sum(value * value)) AS size
    FROM (SELECT *, if(bool_or(signed <> 0) OVER (PARTITION BY text), signed, n) AS value FROM sums)
    GROUP BY ALL)
SELECT source, source_id, sentence_pos, sentence_text,
       list_transform(range(384), lambda place: coalesce(by_place[place] / size, 0))::FLOAT[]
           AS embedding
FROM parsed_sentences LEFT JOIN vectors ON text = sentence_text"""


def audit_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history and batch embeddings by status: unit norm, or the check that failed."""
    inputs = InputTables(spark, data_dir)
    history_df = inputs.history().drop("topics").withColumn("origin", lit("history"))
    batch_df = inputs.table("sentence_batch").withColumn("origin", lit("batch"))
    return enrich.audit_embeddings(
        history_df.unionByName(batch_df), by=["origin", "source"]
    )


AUDIT_EMBEDDINGS_SQL = f"""
SELECT origin, source, CASE
           WHEN embedding IS NULL THEN 'missing'
           WHEN len(embedding) <> 384 THEN 'wrong_size'
           WHEN NOT {is_vector_sql("embedding", 384)} THEN 'not_finite'
           WHEN size = 0 THEN 'zero'
           WHEN abs(size - 1) <= 0.00001 THEN 'unit'
           ELSE 'not_unit' END AS status,
       count(*) AS n_sentences, count(*) FILTER ({_IS_SHORT_SQL}) AS n_short
FROM (SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS size FROM (
      SELECT 'history' AS origin, source, sentence_text, embedding FROM sentence_history
      UNION ALL SELECT 'batch', source, sentence_text, embedding FROM sentence_batch))
GROUP BY ALL"""


def annotate_tokens(
    spark: SparkSession, data_dir: str, *, models: TextModels | None = None
) -> DataFrame:
    """Parse mentor note sentences with the parser in `models` and return one row per token."""
    parser = InputTables(spark, data_dir, models=models).models.parser
    parsed_df = enrich.annotate_tokens(segment_notes(spark, data_dir), parser)
    return parsed_df.select("id", "sentence_pos", inline_outer("tokens"))


def zero_shot_sentiment(
    spark: SparkSession, data_dir: str, *, models: TextModels | None = None
) -> DataFrame:
    """Score mentor note sentences with the sentiment model in `models`, without any training."""
    model = InputTables(spark, data_dir, models=models).models.sentiment
    scored_df = enrich.top_label(
        enrich.score_sentiment(segment_notes(spark, data_dir), model)
    )
    scores = col("sentiment_scores.score").alias("scores")
    return scored_df.select(
        "id", "sentence_pos", "sentence_text", "sentiment", "score", scores
    )
