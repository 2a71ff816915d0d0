"""Build intent classifier examples from raw labelled sentences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    lit,
    percentile,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from notesift.functions.scores import label_id
from notesift.functions.text import tokens
from notesift.schemas import INTENTS

LENGTH_QUANTILE = 0.99
MAX_INPUT_TOKENS = 512


def filter_labelled_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null text and intent."""
    return raw_df.select("id", "intent_type", "sentence_text").dropna(
        subset=["intent_type", "sentence_text"]
    )


def dedup_examples(df: DataFrame) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id (nulls last), then the smallest intent."""
    first_row = F.min(struct(col("id").isNull(), "id", "intent_type"))
    return (
        df.groupBy("sentence_text")
        .agg(first_row.alias("first"))
        .select("sentence_text", "first.id", "first.intent_type")
    )


def add_primary_label(
    df: DataFrame, column: str = "intent_type", separator: str = ";"
) -> DataFrame:
    """Add `label`, the first delimited label in `column`. Whitespace is not trimmed."""
    return df.withColumn("label", substring_index(column, separator, 1))


def encode_labels(df: DataFrame, labels: Sequence[str] = INTENTS) -> DataFrame:
    """Add `label_id`, the class id of `label`, or null if the label is not in `labels`."""
    return df.withColumn("label_id", label_id(col("label"), labels))


def build_labelled_examples(raw_df: DataFrame) -> DataFrame:
    """Return one example per distinct text, with its primary label and class id."""
    return encode_labels(
        add_primary_label(dedup_examples(filter_labelled_rows(raw_df)))
    )


def label_distribution(examples: DataFrame) -> DataFrame:
    """Return each label's example count and share, and how many rows undersampling would drop."""
    counts = examples.groupBy("label").agg(count("*").alias("n_examples"))
    overall = counts.agg(
        struct(F.sum("n_examples").alias("n"), F.min("n_examples").alias("min"))
    )
    return counts.withColumn("overall", overall.scalar()).select(
        "label",
        "n_examples",
        (col("n_examples") / col("overall.n")).alias("share"),
        col("overall.min").alias("min_count"),
        (col("n_examples") - col("overall.min")).alias("n_surplus"),
    )


def compute_token_length_cap(
    examples: DataFrame,
    quantile: float = LENGTH_QUANTILE,
    max_tokens: int = MAX_INPUT_TOKENS,
) -> DataFrame:
    """Return one row with the exact token count quantile and the resulting maximum input length.

    Only the length histogram (one entry per distinct length) is shuffled to a single partition.
    """
    histogram = examples.groupBy(
        size(tokens(col("sentence_text"))).alias("length")
    ).count()
    # Rounding removes the interpolation's floating-point error before the value is floored.
    cutoff = F.round(percentile("length", quantile, col("count")), 6)
    summary = histogram.agg(
        zeroifnull(F.sum("count")).alias("n_examples"),
        cutoff.alias("p99"),
        when(cutoff > max_tokens, max_tokens)
        .otherwise(floor(cutoff))
        .cast("int")
        .alias("max_length"),
        collect_list(struct("length", "count")).alias("histogram"),
    )
    too_long = F.filter("histogram", lambda entry: entry["length"] > col("max_length"))
    n_truncated = aggregate(
        too_long["count"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return summary.withColumn("n_truncated", n_truncated).drop("histogram")


def tokenize_text(df: DataFrame, max_length: Column | int) -> DataFrame:
    """Add `tokens` truncated to `max_length`, the original token count and a `truncated` flag."""
    tokenized = df.withColumns(
        {"_all": tokens(col("sentence_text")), "_cap": lit(max_length)}
    )
    return tokenized.select(
        *df.columns,
        F.slice("_all", 1, col("_cap")).alias("tokens"),
        size("_all").alias("n_tokens"),
        (size("_all") > col("_cap")).alias("truncated"),
    )
