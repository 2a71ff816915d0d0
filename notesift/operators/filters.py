"""Filter enriched sentences by a rule or a single predicate. Invalid input raises InvalidRule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from notesift.functions.dates import Day
from notesift.models.encoders import Encoder
from notesift.rules.book import RuleBook
from notesift.rules.compose import every, make_leaf, similar_to
from notesift.rules.predicates import build_month_filter, build_time_filter
from notesift.rules.tree import RuleSpec
from notesift.sources.pruning import filter_with_file_pruning, is_partitioned_by_month


def filter_topic(
    df: DataFrame, rule: RuleSpec, encoder: Encoder | None = None
) -> DataFrame:
    """Return the sentences that match a rule, given as JSON or as a mapping.

    Date predicates prune month partitions, or files if the input is not partitioned by month.
    """
    rule_book = RuleBook.of(df.sparkSession, {"rule": rule}, encoder)
    tree = rule_book.topics[0].rule
    if any(leaf.kind == "Date" for _, leaf in tree.leaves()):
        if is_partitioned_by_month(df):
            df = df.filter(build_month_filter(tree))
        else:
            (df,) = filter_with_file_pruning(df, [build_time_filter(tree)])
    return df.filter(rule_book.matches_any())


def filter_source(
    df: DataFrame, values: Sequence[str], operator: str = "in"
) -> DataFrame:
    """Filter by source feed: 'mentor note', 'enrollment note' or 'email'."""
    return filter_topic(df, every(make_leaf("Source", operator, values)))


def filter_sentiment(
    df: DataFrame, values: Sequence[str], operator: str = "in"
) -> DataFrame:
    return filter_topic(df, every(make_leaf("Sentiment", operator, values)))


def filter_intent(
    df: DataFrame, values: Sequence[str], operator: str = "in"
) -> DataFrame:
    return filter_topic(df, every(make_leaf("Intent", operator, values)))


def filter_lemma(df: DataFrame, terms: str, operator: str = "in") -> DataFrame:
    """Filter by whether `lemma` contains an exact match for any of the comma-separated terms."""
    return filter_topic(df, every(make_leaf("Lemma", operator, terms)))


def filter_regex(df: DataFrame, pattern: str, operator: str = "match") -> DataFrame:
    """Filter by whether a Java regex matches anywhere in the text."""
    return filter_topic(df, every(make_leaf("Regex", operator, pattern)))


def filter_date(df: DataFrame, day: Day, operator: str = "after") -> DataFrame:
    """Filter to sentences created strictly after (or before) 00:00 on `day`."""
    return filter_topic(df, every(make_leaf("Date", operator, day)))


def filter_similarity(
    df: DataFrame,
    text: str,
    threshold: float,
    encoder: Encoder,
    operator: str = "greater",
) -> DataFrame:
    """Filter to sentences whose similarity to `text` is strictly above (or below) `threshold`."""
    return filter_topic(df, every(similar_to(text, threshold, operator)), encoder)
