"""Clean raw note and e-mail bodies and split them into sentences. Each step replaces one column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, size, split

from notesift.functions.markup import decode_html_entities, without_tags
from notesift.functions.segments import (
    MIN_SENTENCE_WORDS,
    Boundaries,
    split_fragments,
    merge_fragments,
)
from notesift.functions.text import collapse_whitespace


def strip_tags(df: DataFrame, column: str) -> DataFrame:
    """Replace each `<...>` span with a space, then collapse and trim whitespace."""
    return df.withColumn(column, collapse_whitespace(without_tags(col(column))))


def decode_entities(df: DataFrame, column: str) -> DataFrame:
    """Decode HTML entities once, then collapse and trim whitespace."""
    return df.withColumn(column, collapse_whitespace(decode_html_entities(col(column))))


def clean_html(df: DataFrame, column: str) -> DataFrame:
    """Convert HTML to one line of text. Tags are stripped first, so escaped tags remain as text."""
    return decode_entities(df.withColumn(column, without_tags(col(column))), column)


def clean_plain_text(df: DataFrame, column: str) -> DataFrame:
    """Collapse plain text to one line, leaving HTML-like content unchanged."""
    return df.withColumn(column, collapse_whitespace(col(column)))


def split_sentences(
    df: DataFrame, column: str, bounds: Boundaries = "full"
) -> DataFrame:
    """Split cleaned text into an array of fragments at 'terminal', 'full' or custom boundaries."""
    return df.withColumn(column, split_fragments(col(column), bounds))


def merge_short_sentences(
    df: DataFrame, column: str, min_words: int = MIN_SENTENCE_WORDS
) -> DataFrame:
    """Merge an array of fragments into sentences, using `min_words` as the minimum length."""
    return df.withColumn(column, merge_fragments(col(column), min_words))


def explode_sentences(
    df: DataFrame,
    column: str,
    position_col: str = "sentence_pos",
    text_col: str = "sentence_text",
) -> DataFrame:
    """Return one row per element with its 0-based position. Empty or null arrays yield no rows."""
    # Exploding the column directly would make Spark infer a size filter that splits the text again.
    sentences = coalesce(column, array())
    return df.select("*", posexplode(sentences).alias(position_col, text_col)).drop(
        column
    )


def segment_text(
    df: DataFrame,
    column: str,
    bounds: Boundaries = "terminal",
    min_words: int = MIN_SENTENCE_WORDS,
) -> DataFrame:
    """Replace cleaned text with one row per sentence: `sentence_pos` and `sentence_text`."""
    merged_df = merge_short_sentences(
        split_sentences(df, column, bounds), column, min_words
    )
    return explode_sentences(merged_df, column)


def with_word_count(sentences: DataFrame) -> DataFrame:
    """Add `n_words` to the output of `segment_text`."""
    return sentences.withColumn("n_words", size(split("sentence_text", " ")))
