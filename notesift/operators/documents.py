"""Document-level views of sentences: context, first matches and previews."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from notesift.functions.columns import is_true, text_literal
from notesift.models.encoders import Encoder
from notesift.operators.filters import filter_topic
from notesift.operators.tagging import find_topic_hits
from notesift.rules.book import RuleBook
from notesift.rules.predicates import build_month_filter
from notesift.rules.tree import RuleSpec
from notesift.schemas import DOCUMENT_KEY, MONTH, SENTENCE_KEY
from notesift.skew import lookup_join, top_per_group
from notesift.sources.pruning import filter_with_file_pruning

PREVIEW_SIZE = 50
MAX_BROADCAST_HITS = 100_000

_CHRONOLOGICAL_ORDER = ["createdatetime", *DOCUMENT_KEY]
_PREVIEW_COLUMNS = ["rank", *SENTENCE_KEY, "createdatetime", "full_text"]


def assemble_documents(sentences: DataFrame, page_size: int | None = None) -> DataFrame:
    """Return one row per document, with its sentences in position order as `full_text`.

    Each row must fit in memory. For very large documents, set `page_size` to get one row per `page`
    of that many positions instead, which distributes a document across tasks without truncating it.
    """
    keys: list[Column | str] = [*DOCUMENT_KEY]
    if page_size is not None:
        keys.append(floor(col("sentence_pos") / page_size).cast("int").alias("page"))
    return sentences.groupBy(*keys).agg(
        F.min("createdatetime").alias("createdatetime"),
        count("*").alias("n_sentences"),
        _collect_sorted_texts(struct("sentence_pos", "sentence_text")).alias(
            "full_text"
        ),
    )


def get_first_matches(
    sentences: DataFrame, rule: RuleSpec, encoder: Encoder | None = None
) -> DataFrame:
    """Return the first matching sentence and the match count of each matching document."""
    first_match = F.min(struct("sentence_pos", "createdatetime", "sentence_text"))
    return (
        filter_topic(sentences, rule, encoder)
        .groupBy(*DOCUMENT_KEY)
        .agg(first_match.alias("first"), count("*").alias("n_matches"))
        .select(*DOCUMENT_KEY, "first.*", "n_matches")
    )


def get_matches_with_context(
    sentences: DataFrame, rule: RuleSpec, encoder: Encoder | None = None
) -> DataFrame:
    """Return all sentences of the matching documents, with `is_match` and `first_match_pos`."""
    is_match = RuleBook.of(
        sentences.sparkSession, {"rule": rule}, encoder
    ).matches_any()
    first_matches = (
        sentences.filter(is_match)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("sentence_pos").alias("first_match_pos"))
    )
    flagged = sentences.select(
        *SENTENCE_KEY, "sentence_text", is_true(is_match).alias("is_match")
    )
    return lookup_join(flagged, first_matches, DOCUMENT_KEY, spread_by=["sentence_pos"])


def attach_context(
    hits: DataFrame, sentences: DataFrame, max_hits: int | None = None
) -> DataFrame:
    """Add to each distinct hit its document's `full_text` and its index in it, `hit_index`.

    Pass `max_hits` if the number of hits has a known upper bound. If the bound is small, the hits
    are broadcast and the sentence scan is pruned to their documents.
    """
    line = struct("sentence_pos", "sentence_text").alias("line")
    if max_hits is not None and max_hits <= MAX_BROADCAST_HITS:
        hits_table = hits.toArrow()
        hits = broadcast(hits.sparkSession.createDataFrame(hits_table, hits.schema))
        candidates = _filter_by_source_ids(
            sentences, set(hits_table["source_id"].drop_null().to_pylist())
        )
        joined = candidates.select(*DOCUMENT_KEY, line).join(hits, DOCUMENT_KEY)
    else:
        lines = sentences.select(*DOCUMENT_KEY, line)
        joined = lookup_join(lines, hits, DOCUMENT_KEY, spread_by=["line.sentence_pos"])
    return joined.groupBy(*hits.columns).agg(
        _collect_sorted_texts(col("line")).alias("full_text"),
        count_if(col("line.sentence_pos") < col("sentence_pos")).alias("hit_index"),
    )


def highlight_match(
    preview: DataFrame, open_mark: str = "[[", close_mark: str = "]]"
) -> DataFrame:
    """Add `highlighted`, the document joined into one string with the hit wrapped in markers."""

    def format_sentence(text: Column, index: Column) -> Column:
        marked = concat(lit(open_mark), text, lit(close_mark))
        return concat(when(index == col("hit_index"), marked).otherwise(text), lit("."))

    return preview.withColumn(
        "highlighted", array_join(transform("full_text", format_sentence), " ")
    )


def preview_topic(
    sentences: DataFrame,
    rule: RuleSpec,
    encoder: Encoder | None = None,
    limit: int = PREVIEW_SIZE,
) -> DataFrame:
    """Return the `limit` oldest documents matching a rule in full, highlighting the first match.

    The limit is applied first, so only the selected documents are assembled.
    """
    return preview_matches(filter_topic(sentences, rule, encoder), sentences, limit)


def preview_by_month(
    history: DataFrame,
    months: Sequence[date],
    rule: RuleSpec,
    encoder: Encoder | None = None,
    limit: int = PREVIEW_SIZE,
) -> DataFrame:
    """Like `preview_topic`, but scan a month-partitioned history in order and stop early.

    `months` must be ascending. Each iteration scans twice as many months, until `limit` documents
    have matched; later months cannot contain an older one. The rule is then evaluated on all
    sentences of just those documents, because a document that spans months may have its lowest
    matching position in any of them.
    """
    rule_book = RuleBook.of(history.sparkSession, {"rule": rule}, encoder)
    is_match = rule_book.matches_any()
    month_filter = build_month_filter(rule_book.topics[0].rule)
    matched_ids, num_scanned = {}, 0
    while num_scanned < len(months) and len(matched_ids) < limit:
        month_range = months[num_scanned : 2 * num_scanned + 1]
        df = history.filter(
            col(MONTH).between(month_range[0], month_range[-1]) & month_filter
        )
        oldest = (
            _aggregate_document_hits(df.filter(is_match))
            .orderBy(*_CHRONOLOGICAL_ORDER)
            .limit(limit)
        )
        matched_ids |= {
            (hit.source, hit.source_id): hit.source_id for hit in oldest.collect()
        }
        num_scanned += len(month_range)
    selected_df = _filter_by_source_ids(
        history, set(list(matched_ids.values())[:limit]) - {None}
    )
    return preview_matches(selected_df.filter(is_match), selected_df, limit)


def preview_matches(matches: DataFrame, sentences: DataFrame, limit: int) -> DataFrame:
    """Build a preview of the `limit` oldest documents that have a row in `matches`."""
    oldest = (
        _aggregate_document_hits(matches)
        .orderBy(*_CHRONOLOGICAL_ORDER)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*_CHRONOLOGICAL_ORDER)))
    )
    preview = highlight_match(attach_context(oldest, sentences, max_hits=limit))
    return preview.select(*_PREVIEW_COLUMNS, "highlighted").orderBy("rank")


def preview_topics(
    sentences: DataFrame, topics: RuleBook, limit: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the `limit` oldest matching documents per topic, evaluating the rules in one pass."""
    hits = _aggregate_document_hits(find_topic_hits(sentences, topics), ["topic"])
    oldest = top_per_group(hits, ["topic"], _CHRONOLOGICAL_ORDER, limit)
    previews = attach_context(oldest, sentences, max_hits=limit * len(topics.names))
    return previews.select("topic", *_PREVIEW_COLUMNS)


def _filter_by_source_ids(sentences: DataFrame, ids: Collection[str]) -> DataFrame:
    """Filter by `source_id`. The IN list is pushed down to skip Parquet row groups and pages."""
    in_list = ", ".join(map(text_literal, sorted(ids))) or "NULL"
    return filter_with_file_pruning(sentences, [expr(f"source_id IN ({in_list})")])[0]


def _aggregate_document_hits(
    matches: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return matches.groupBy(*group_cols, *DOCUMENT_KEY).agg(
        F.min("sentence_pos").alias("sentence_pos"),
        F.min("createdatetime").alias("createdatetime"),
    )


def _collect_sorted_texts(line: Column) -> Column:
    return sort_array(collect_list(line))["sentence_text"]
