"""Queries on embeddings: phrase similarity, nearest neighbours and clustering."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import clustering, neighbours, similarity
from notesift.queries.rule_sql import (
    SIMILARITY_EXPR,
    WITH_TAGGED_HISTORY,
    phrase_relation_sql,
)
from notesift.schemas import SENTENCE_KEY
from notesift.skew import get_max_row_per_key

TECH_PHRASE = "Laptop problems: password!"


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every stored sentence's cosine similarity to `TECH_PHRASE`."""
    inputs = InputTables(spark, data_dir)
    scored_df = similarity.add_cosine_score(
        inputs.history(), TECH_PHRASE, inputs.encoder
    )
    return scored_df.select(*SENTENCE_KEY, "score")


SIMILARITY_SCORES_SQL = f"""
SELECT source, source_id, sentence_pos, {SIMILARITY_EXPR} AS score
FROM sentence_history, {phrase_relation_sql(TECH_PHRASE)}"""


def nearest_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 sentences most similar to each phrase in the active topics."""
    inputs = InputTables(spark, data_dir)
    return similarity.find_nearest_sentences(inputs.history(), inputs.active_topics())


NEAREST_SENTENCES_SQL = f"""
{WITH_TAGGED_HISTORY}
SELECT text AS phrase,
       row_number() OVER (PARTITION BY text
           ORDER BY round(score, 9) DESC, source, source_id, sentence_pos)::INT AS rank,
       source, source_id, sentence_pos, sentence_text, score
FROM scores JOIN tested USING (line) WHERE score IS NOT NULL QUALIFY rank <= 50"""


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences that each phrase in the active topics would match at every threshold."""
    inputs = InputTables(spark, data_dir)
    return similarity.sweep_thresholds(inputs.history(), inputs.active_topics())


SIMILARITY_THRESHOLD_SWEEP_SQL = f"""
{WITH_TAGGED_HISTORY}
SELECT text AS phrase, pct::INT AS threshold_pct, count(*) FILTER (score > pct / 100) AS n_greater,
       count(*) FILTER (score < pct / 100) AS n_less
FROM phrases LEFT JOIN scores USING (text), range(-100, 101) AS t(pct) GROUP BY ALL"""


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each phrase's similarity thresholds at the 50th, 90th, 95th and 99th percentiles."""
    inputs = InputTables(spark, data_dir)
    return similarity.compute_approx_quantiles(inputs.history(), inputs.active_topics())


def approx_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new sentence's five approximate nearest neighbours in other stored documents."""
    inputs = InputTables(spark, data_dir)
    deduplicated_batch = get_max_row_per_key(
        inputs.table("sentence_batch"), SENTENCE_KEY
    )
    return neighbours.find_similar_sentences(deduplicated_batch, inputs.history())


def cluster_untagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sentences that match no active topic into 12 clusters to suggest missing topics."""
    inputs = InputTables(spark, data_dir)
    untagged_df = clustering.filter_untagged(inputs.history(), inputs.active_topics())
    return clustering.cluster_sentences(untagged_df)
