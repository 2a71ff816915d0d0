"""Constraint checks for the serving table that backs previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from notesift.functions.columns import any_of
from notesift.functions.vectors import all_finite, is_vector
from notesift.schemas import DOCUMENT_KEY, EMBEDDING_DIM, ROLES, SENTENCE_KEY, SERVING
from notesift.skew import get_max_row_per_key, keys_fit_broadcast, lookup_join
from notesift.sources.workspace import materialize

LOADED = "loaded"
REQUIRED = [name for name in SERVING.names if name not in ("pidm", "embedding")]


def build_row_violation_checks(dim: int = EMBEDDING_DIM) -> dict[str, Column]:
    """Map each row-level constraint to a predicate that is true where it is violated."""
    embedding = col("embedding")
    return {
        "vector_size": embedding.isNotNull() & (array_size(embedding) != dim),
        "vector_value": embedding.isNotNull() & ~all_finite(embedding),
        **{f"null_{role}": col(role).isNull() for role in ROLES},
    }


def with_load_status(
    sentences: DataFrame, dim: int = EMBEDDING_DIM, unique_keys: bool = False
) -> DataFrame:
    """Select the serving columns and add the first `status` that applies to each row.

    'null_required' means a `REQUIRED` column is null, and 'bad_vector' means the embedding is not
    `dim` finite values. The remaining rows are deduplicated by key: the greatest row (comparing
    columns in order, nulls lowest) is 'loaded', and the rest, including exact duplicates, are
    'repeated_key'. An invalid row therefore never replaces a valid one. Set `unique_keys` to skip
    deduplication when keys are known to be unique.
    """
    embedding = col("embedding")
    status = (
        when(any_of([col(name).isNull() for name in REQUIRED]), "null_required")
        .when(embedding.isNotNull() & ~is_vector(embedding, dim), "bad_vector")
        .otherwise(LOADED)
    )
    validated_df = (
        sentences.select(*SERVING.names).to(SERVING).withColumn("status", status)
    )
    return validated_df if unique_keys else _resolve_duplicate_keys(validated_df)


def report_constraint_violations(
    sentences: DataFrame, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Count the rows and documents that violate each constraint, in a single scan."""
    violations = build_row_violation_checks(dim)
    checks = ["repeated_key", *violations]
    per_key = sentences.groupBy(*SENTENCE_KEY).agg(
        when(count("*") > 1, count("*")).otherwise(0).alias("repeated_key"),
        *(
            count_if(is_violated).alias(check)
            for check, is_violated in violations.items()
        ),
    )
    per_document = (
        per_key.filter(greatest(*checks) > 0)
        .groupBy(*DOCUMENT_KEY)
        .agg(*(F.sum(check).alias(check) for check in checks))
    )
    totals = [
        struct(
            lit(check).alias("check_name"),
            zeroifnull(F.sum(check)).alias("n_rows"),
            count_if(col(check) > 0).alias("n_documents"),
        )
        for check in checks
    ]
    return per_document.agg(array(*totals).alias("totals")).select(inline("totals"))


def _resolve_duplicate_keys(validated_df: DataFrame) -> DataFrame:
    """Mark all but one valid row per key as 'repeated_key', without ranking a key in one task.

    Duplicate keys are found from the key columns alone, and only their rows are compared in full.
    Row IDs distinguish exact duplicates and are materialized to stay stable across task retries.
    """
    df = materialize(validated_df.withColumn("_number", monotonically_increasing_id()))
    is_valid = col("status") == LOADED
    duplicate_keys = (
        df.filter(is_valid).groupBy(*SENTENCE_KEY).count().filter("count > 1")
    )
    duplicates_df = _join_by_key(
        df.filter(is_valid), duplicate_keys.drop("count"), "inner"
    )
    retained_ids = get_max_row_per_key(duplicates_df, SENTENCE_KEY).select(
        *SENTENCE_KEY, col("_number").alias("_winner")
    )
    is_duplicate = is_valid & (col("_number") != col("_winner"))
    status = when(is_duplicate, "repeated_key").otherwise(col("status"))
    return _join_by_key(df, retained_ids, "left").select(
        *SERVING.names, status.alias("status")
    )


def _join_by_key(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys_df = materialize(keys_df)
    lookup_df = broadcast(keys_df) if keys_fit_broadcast(keys_df) else keys_df
    return lookup_join(df, lookup_df, SENTENCE_KEY, how, spread_by=["_number"])
