"""Tag sentences with topics in a single projection, regardless of the number of topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from notesift.functions.columns import array_literal
from notesift.models.encoders import Encoder
from notesift.rules.book import RuleBook
from notesift.schemas import SENTENCE_KEY


def tag_topics(df: DataFrame, topics: RuleBook) -> DataFrame:
    """Set `topics` to the sorted names of the matching topics. No rows are dropped."""
    return df.withColumn("topics", topics.tags)


def tag_active_topics(
    df: DataFrame,
    rulesets: DataFrame,
    encoder: Encoder | None = None,
    validate_names: bool = False,
) -> DataFrame:
    """Tag sentences using the active rulesets. Raises InvalidRule if any active rule is invalid."""
    topics = RuleBook.active(rulesets, encoder)
    return tag_topics(df, topics.require_valid_names() if validate_names else topics)


def find_topic_hits(
    df: DataFrame, topics: RuleBook, **extra_columns: Column
) -> DataFrame:
    """Return one row per sentence and matching `topic`.

    `extra_columns` are computed in the same projection as the tags, so they share computation on
    the embedding.
    """
    return explode_topics(df.withColumns({"topics": topics.tags, **extra_columns}))


def explode_topics(tagged_df: DataFrame, output_col: str = "topic") -> DataFrame:
    """Return one row per non-null element of `topics`."""
    # Exploding the column directly would make Spark infer a size filter that reevaluates the rules.
    return tagged_df.withColumn(output_col, explode(array_compact("topics")))


def get_stored_topics(history: DataFrame) -> Column:
    """Return the stored tags without nulls, or an empty array if `history` was never tagged."""
    stored_tags = (
        col("topics")
        if "topics" in history.columns
        else lit(None).cast("array<string>")
    )
    return array_compact(coalesce(stored_tags, array()))


def retag(history: DataFrame, edited_topics: RuleBook) -> DataFrame:
    """Recompute tags for `edited_topics` only, preserving all other stored tags even if stale."""
    other_tags = array_except(
        get_stored_topics(history), array_literal(edited_topics.names)
    )
    return history.withColumn(
        "topics", sort_array(concat(other_tags, edited_topics.tags))
    )


def diff_tags(history: DataFrame, topics: RuleBook) -> DataFrame:
    """Return the added, removed and kept tags of each sentence whose tags `topics` would change."""
    stored_tags = sort_array(array_distinct(get_stored_topics(history)))
    # The generator blocks predicate pushdown, so the filter does not reevaluate the rules.
    old_and_new_tags = inline(
        array(struct(stored_tags.alias("old"), topics.tags.alias("new")))
    )
    return (
        history.select(*SENTENCE_KEY, old_and_new_tags)
        .filter(col("old") != col("new"))
        .select(
            *SENTENCE_KEY,
            array_except("new", "old").alias("added"),
            array_except("old", "new").alias("removed"),
            array_intersect("new", "old").alias("kept"),
        )
    )
