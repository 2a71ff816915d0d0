"""Queries that prepare labelled examples for the intent classifier."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import examples, sampling
from notesift.plans.training import run_prepare
from notesift.queries.scratch import create_scratch_table
from notesift.schemas import INTENTS

# Defines the `examples`, `tokenized` (examples with tokens) and single-row `cap` CTEs.
_EXAMPLE_CTES = rf"""
examples AS (
    SELECT sentence_text, id, intent_type, split_part(intent_type, ';', 1) AS label,
           (list_position({list(INTENTS)}, label) - 1)::INT AS label_id
    FROM raw_intents WHERE sentence_text IS NOT NULL AND intent_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sentence_text ORDER BY id NULLS LAST, intent_type) = 1),
tokenized AS (
    SELECT *, regexp_extract_all(lower(sentence_text), '[\pL\pN]+') AS tokens FROM examples),
cap AS (
    SELECT round(quantile_cont(len(tokens), 0.99), 6) AS p99,
           if(p99 > 512, 512, floor(p99))::INT AS max_length
    FROM tokenized)"""


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples deduplicated by text, with their primary label and class id."""
    return examples.build_labelled_examples(
        InputTables(spark, data_dir).table("raw_intents")
    )


LABELLED_EXAMPLES_SQL = f"WITH {_EXAMPLE_CTES} SELECT * FROM examples"


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples per label and how many class balancing would discard."""
    return examples.label_distribution(labelled_examples(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH {_EXAMPLE_CTES}
SELECT label, count(*) AS n_examples, count(*) / sum(count(*)) OVER () AS share,
       min(count(*)) OVER () AS min_count, count(*) - min(count(*)) OVER () AS n_surplus
FROM examples GROUP BY label"""


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the examples kept when each class is downsampled to the size of the smallest."""
    return sampling.balance_classes(
        labelled_examples(spark, data_dir).select("sentence_text", "label")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all examples about 80/20 into training and validation, without class balancing."""
    return sampling.random_split(
        labelled_examples(spark, data_dir).select("sentence_text", "label")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark 10% of each class as the held-out test set."""
    return sampling.stratified_split(
        labelled_examples(spark, data_dir).select("sentence_text", "label")
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write balanced training and validation tables and return each example's split."""
    raw_df = InputTables(spark, data_dir).table("raw_intents")
    return run_prepare(
        raw_df,
        create_scratch_table(spark, "train"),
        create_scratch_table(spark, "validation"),
    )


def token_length_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum sequence length from the 99th percentile of the token counts."""
    return examples.compute_token_length_cap(labelled_examples(spark, data_dir))


TOKEN_LENGTH_CAP_SQL = f"""
WITH {_EXAMPLE_CTES}
SELECT (SELECT count(*) FROM tokenized) AS n_examples, p99, max_length,
       (SELECT count(*) FROM tokenized WHERE len(tokens) > max_length) AS n_truncated
FROM cap"""


def tokenize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's class id and tokens, truncated to the maximum sequence length."""
    labelled_df = labelled_examples(spark, data_dir).select("sentence_text", "label_id")
    max_length = (
        examples.compute_token_length_cap(labelled_df).select("max_length").scalar()
    )
    return examples.tokenize_text(labelled_df, max_length)


TOKENIZE_EXAMPLES_SQL = f"""
WITH {_EXAMPLE_CTES}
SELECT sentence_text, label_id, t.tokens[:max_length] AS tokens, len(t.tokens)::INT AS n_tokens,
       n_tokens > max_length AS truncated
FROM tokenized t, cap"""
