"""Corpus readers and helpers for passing arbitrary input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from notesift.sources.readers import scan_table, repartition_single_file

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return repartition_single_file(scan_table(spark, path), path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a non-null composite key of the document id and a hash of its text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def keyed(docs: DataFrame) -> DataFrame:
    """Select `key`, non-null `text`, and all input columns nested in `row` to avoid collisions."""
    return docs.select(
        row_key().alias("key"), text_or_empty().alias("text"), struct("*").alias("row")
    )


def with_result_columns(df: DataFrame, /, **results: Column) -> DataFrame:
    """Unpack the `row` struct and append `results`, replacing columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in results.items()),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )


def extract_matches(text: Column, pattern: Column | str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def word_windows(words: Column, width: int) -> Column:
    """Return a sliding window per word as a struct `w0` to `w<width - 1>`, padded with nulls."""
    return arrays_zip(
        *(
            F.slice(words, offset + 1, size(words)).alias(f"w{offset}")
            for offset in range(width)
        )
    )
