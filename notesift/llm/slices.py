"""Fetch and remove byte ranges, given as (key, start, end) with an exclusive end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from notesift.functions.columns import let
from notesift.llm.groups import broadcast_limit
from notesift.sources.workspace import materialize

_HASH_ROW_BYTES = 32


def fetch_slices(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replace each range in `ranges` (one row per `digest`) with the `bytes` it covers.

    If the requested key hashes fit in a broadcast, a semi join drops other texts before the shuffle.
    """
    request_struct = struct(*(name for name in ranges.columns if name != "key"))
    requests = materialize(
        ranges.groupBy("key").agg(collect_list(request_struct).alias("requests"))
    )
    if requests.count() * _HASH_ROW_BYTES <= broadcast_limit(docs):
        key_hashes = broadcast(requests.select(xxhash64("key").alias("key_hash")))
        docs = docs.join(key_hashes, xxhash64("key") == col("key_hash"), "left_semi")

    def extract_slices(content: Column) -> Column:
        return transform(
            "requests",
            lambda request: request.withField(
                "bytes", _slice(content, request["start"], request["end"])
            ),
        )

    # The requests grow with the corpus size, so use a sort-merge join and never broadcast them.
    return (
        docs.select("key", "text")
        .dropDuplicates(["key"])
        .join(requests.hint("merge"), "key")
        .select(inline(let(col("text").cast("binary"), extract_slices)))
        .drop("start", "end")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (start, end) spans, given in any order, into a sorted array.

    Starts and ends are sorted separately; a merged span ends wherever the next start exceeds an end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def is_gap_after(index: Column) -> Column:
            return coalesce(get(starts, index + 1) > get(ends, index), lit(True))

        return zip_with(
            F.filter(starts, lambda _, index: is_gap_after(index - 1)),
            F.filter(ends, lambda _, index: is_gap_after(index)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, which must already be merged."""

    def concat_remaining(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(content))
        segments = zip_with(
            starts, ends, lambda start, end: _slice(content, start, end).cast("string")
        )
        return array_join(segments, "").cast("binary")

    return let(text.cast("binary"), concat_remaining)


def total_span_length(spans: Column | str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _slice(content: Column, start: Column, end: Column) -> Column:
    return substring(content, start + 1, end - start)
