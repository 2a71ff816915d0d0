"""Queries that validate, sample and load the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from notesift.inputs import InputTables
from notesift.models.encoders import require_unit_norm
from notesift.operators.enrich import enrich
from notesift.operators.sampling import is_sampled_document
from notesift.operators.serving import LOADED, REQUIRED, report_constraint_violations
from notesift.plans.serving import export_serving, run_sample
from notesift.queries.enrichment import ENRICHED_CTES, is_vector_sql
from notesift.queries.history import SHOWN
from notesift.queries.scratch import create_scratch_table
from notesift.schemas import DOCUMENT_KEY, QUARANTINE, ROLES, SERVING

SAMPLE_FRACTION = 0.1


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving table with the stored sentences that meet its constraints, and return it."""
    history = InputTables(spark, data_dir).history(spread=True)
    target = create_scratch_table(spark, "serving", SERVING)
    export_serving(
        history, target, create_scratch_table(spark, "rejects"), unique_keys=True
    )
    return target.read()


LOAD_SERVING_TABLE_SQL = f"""
SELECT * EXCLUDE (intent_score, topics) FROM sentence_history
WHERE {" AND ".join(f"{role} IS NOT NULL" for role in ROLES)}
  AND (embedding IS NULL OR {is_vector_sql("embedding", 384)})"""


def enforce_serving_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch and the newly enriched sentences, and return every row's load status."""
    inputs = InputTables(spark, data_dir)
    require_unit_norm(inputs.encoder)
    enriched_df = enrich(
        inputs.table("parsed_sentences", spread=True), inputs.encoder, inputs.models
    )
    target = create_scratch_table(spark, "serving", SERVING)
    quarantine = create_scratch_table(spark, "rejects", QUARANTINE)
    export_serving(
        inputs.table("sentence_batch").unionByName(enriched_df), target, quarantine
    )
    loaded_df = target.read().withColumn("status", lit(LOADED))
    return loaded_df.unionByName(quarantine.read()).select(*SHOWN, "status")


ENFORCE_SERVING_CONSTRAINTS_SQL = f"""
WITH {ENRICHED_CTES},
candidates AS (
    SELECT *, CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED)} THEN 'null_required'
        WHEN NOT {is_vector_sql("embedding", 384)} THEN 'bad_vector' END AS fault
    FROM (FROM sentence_batch UNION ALL BY NAME FROM enriched))
SELECT {", ".join(SHOWN)}, coalesce(fault, if(
    row_number() OVER (
        PARTITION BY source, source_id, sentence_pos, fault
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in SERVING.names)}) = 1,
    'loaded', 'repeated_key')) AS status
FROM candidates"""


def sample_serving_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a document-level sample and return total and written sentence counts per document."""
    history = InputTables(spark, data_dir).history()
    sample_table = create_scratch_table(spark, "sample")
    run_sample(history, sample_table, SAMPLE_FRACTION)
    history_keys = history.select(*DOCUMENT_KEY, lit(False).alias("written"))
    sample_keys = sample_table.read().select(*DOCUMENT_KEY, lit(True).alias("written"))
    return (
        history_keys.unionByName(sample_keys)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_if(~col("written")).alias("n_sentences"),
            is_sampled_document(SAMPLE_FRACTION).alias("sampled"),
            count_if("written").alias("n_written"),
        )
    )


def serving_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batch rows and documents that would violate each serving table constraint."""
    return report_constraint_violations(
        InputTables(spark, data_dir).table("sentence_batch")
    )


SERVING_CONSTRAINT_REPORT_SQL = f"""
WITH checks AS (
    SELECT source, source_id,
           count(*) OVER (PARTITION BY source, source_id, sentence_pos) > 1 AS repeated_key,
           (len(embedding) <> 384) IS TRUE AS vector_size,
           (len(list_filter(embedding, lambda x: isfinite(x))) < len(embedding)) IS TRUE
               AS vector_value,
           {", ".join(f"{role} IS NULL AS null_{role}" for role in ROLES)}
    FROM sentence_batch)
SELECT check_name, count(*) FILTER (failed) AS n_rows,
       count(DISTINCT (source, source_id)) FILTER (failed) AS n_documents
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (source, source_id)) INTO NAME check_name VALUE failed)
RIGHT JOIN (SELECT column_name AS check_name FROM (DESCRIBE FROM checks) OFFSET 2)
    USING (check_name)
GROUP BY check_name"""
