"""Exact substring deduplication using a depth-limited suffix sort.

Suffixes only need to be sorted up to a threshold number of tokens: those still tied at that depth
are exactly the duplicate windows (Lee et al., "Deduplicating Training Data Makes Language Models
Better", 2022, use a full suffix array instead). The same sort handles byte and word tokens, each
with its own depth. One row per suffix would be many times the size of the corpus, so the sort's
first digit is a key that adjacent suffixes share:

1. A window's *anchor* is its minimizer: the lowest-hashing substring of a quarter its length. It
   depends only on the window's tokens, so equal windows have equal anchors at equal offsets.
   Consecutive windows with the same anchor form a *piece*, and pieces are bucketed by anchor.
2. Single-piece buckets have no duplicates and are dropped. Identical pieces always tie, so they
   are deduplicated by 128-bit digest. Text is fetched only for buckets with several distinct pieces.
3. Oversized buckets are split on an additional digit: the tokens shared by windows with similar
   anchor offsets.
4. Each task finishes sorting its buckets with radix passes over the tokens themselves.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, struct, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from notesift.llm.corpus import (
    WORD_PATTERN,
    keyed,
    extract_matches,
    with_result_columns,
)
from notesift.llm.groups import join_lookup, map_groups, filter_duplicate_keys
from notesift.llm.radix import DIGIT_BYTES, radix_digits, find_tied_suffixes
from notesift.llm.slices import fetch_slices, merge_spans, remove_spans
from notesift.llm.words import (
    GOLDEN_RATIO_64,
    WordBlock,
    binary_buffers,
    concat_ranges,
    sliding_min,
    iter_word_blocks,
)
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize, short_lived

_WINDOWS_PER_BATCH = 1 << 16
_PIECES_PER_BATCH = 20_000
_FAN_OUT = 8
# `start` and `end` are byte offsets. The other offsets and `size` are measured in tokens.
_PIECE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "bucket": pa.int64(),
        **dict.fromkeys(
            ("first", "size", "anchor_at", "overhang", "start", "end"), pa.int32()
        ),
        "in_words": pa.bool_(),
    }
)


class _WindowSizes(NamedTuple):
    bytes: int
    words: int

    def sql(self) -> str:
        return f"if(in_words, {self.words}, {self.bytes})"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 400,
    passage_words: int = 50,
    bucket_pieces: int = 1024,
) -> DataFrame:
    """Add `removed`, `kept_bytes` and `passages`. Both arrays hold merged (start, end) spans.

    A byte of the UTF-8 text is `removed` if it is part of a `window`-byte substring that also occurs
    elsewhere in the input, including in the same document. A span may split a multibyte character.
    `passages` uses 0-based word offsets and likewise marks duplicate sequences of `passage_words`
    words, regardless of their byte length or the ASCII whitespace between them. All occurrences are
    marked, including the first and any that overlap. Matches never cross document boundaries.

    Null text is treated as empty, text shorter than `window` is left intact, and long text is not
    truncated. Duplicate rows match each other regardless of their IDs. The added columns overwrite
    any of the same name, and empty input gives empty output. `bucket_pieces` limits how many pieces
    are sorted at once and does not affect the result.
    """
    depths = _WindowSizes(window, passage_words)
    keyed_docs = keyed(docs)
    if min(depths) < DIGIT_BYTES:
        raise ValueError(f"a window must have at least {DIGIT_BYTES} bytes or words")
    with short_lived(_locate_pieces(keyed_docs, depths)) as pieces:
        candidates = materialize(filter_duplicate_keys(pieces, "bucket"))
    dedup_cols = ["digest", "bucket", "in_words", "size", "anchor_at"]
    distinct_pieces = materialize(
        candidates.groupBy(*dedup_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min(struct("key", "start", "end")).alias("one"),
        )
        .select(*dedup_cols, "copies", "one.*")
    )
    full_matches = distinct_pieces.where("copies > 1").selectExpr(
        "digest", "0 AS low", "size AS high"
    )
    with short_lived(
        fetch_slices(keyed_docs, filter_duplicate_keys(distinct_pieces, "bucket"))
    ) as fetched:
        matches = materialize(
            _find_repeated_ranges(fetched, depths, depths, bucket_pieces).union(
                full_matches
            )
        )

    def collect_spans(condition: Column) -> Column:
        span = expr("struct(first + low AS start, first + high + overhang AS end)")
        return collect_set(when(condition, span))

    spans_by_doc = (
        lookup_join(candidates, matches, ["digest"], spread_by=["key", "first"])
        .groupBy("key")
        .agg(
            collect_spans(~col("in_words")).alias("removed"),
            collect_spans(col("in_words")).alias("passages"),
        )
        .withColumns({name: merge_spans(col(name)) for name in ("removed", "passages")})
    )
    removed_spans = coalesce("removed", array())
    return with_result_columns(
        join_lookup(keyed_docs, spans_by_doc, "key", "left"),
        removed=removed_spans,
        kept_bytes=remove_spans(col("text"), removed_spans),
        passages=coalesce("passages", array()),
    )


def _locate_pieces(keyed_docs: DataFrame, depths: _WindowSizes) -> DataFrame:
    """Return the digest, bucket and offsets of every piece, without its text."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces_by_doc = (
                doc_pieces
                for words in iter_word_blocks(batch["text"])
                for doc_pieces in _pieces_by_text(words, depths)
            )
            indexed_pieces = (
                (row_index, piece)
                for row_index, doc_pieces in enumerate(pieces_by_doc)
                for piece in doc_pieces
            )
            while chunk := list(islice(indexed_pieces, _PIECES_PER_BATCH)):
                row_indices, pieces = zip(*chunk)
                piece_batch = pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _PIECE_TYPE)
                )
                yield piece_batch.add_column(
                    0, "key", batch["key"].take(pa.array(row_indices))
                )

    schema = StructType([keyed_docs.schema["key"], *from_arrow_type(_PIECE_TYPE)])
    return keyed_docs.select("key", "text").mapInArrow(extract_pieces, schema)


def _pieces_by_text(
    words: WordBlock, depths: _WindowSizes
) -> Iterator[Iterator[tuple]]:
    hashes = words.hashes()

    def iter_pieces(text_index: int) -> Iterator[tuple]:
        text_start = words.text_starts[text_index]
        word_slice = slice(*words.bounds[text_index : text_index + 2])
        for piece in _runs(
            words.data[text_start : words.text_starts[text_index + 1]], depths.bytes
        ):
            yield *piece, piece[2], piece[2] + piece[3], False
        starts = memoryview(words.starts[word_slice] - text_start)
        ends = memoryview(words.ends[word_slice] - text_start)
        for piece in _runs(hashes[word_slice], depths.words):
            yield *piece, starts[piece[2]], ends[piece[2] + piece[3] - 1], True

    return map(iter_pieces, range(len(words.counts)))


def _runs(tokens: np.ndarray, window: int) -> Iterator[tuple]:
    """Yield a text's pieces, collapsing a piece's consecutive repeats into one with `overhang`."""
    view = memoryview(tokens)
    anchor_size = _anchor_size(window)
    for digest, run in groupby(
        _group_windows_by_anchor(tokens, window), key=itemgetter(0)
    ):
        _, first, size, anchor = next(run)
        bucket = (
            xxhash.xxh3_64_intdigest(view[anchor : anchor + anchor_size], view.itemsize)
            >> 1
        )
        yield digest, bucket, first, size, anchor - first, 0
        if n_repeats := sum(1 for _ in run):
            period = size - window + 1
            yield digest, bucket, first + period, size, anchor - first, (
                n_repeats - 1
            ) * period


def _group_windows_by_anchor(
    tokens: np.ndarray, window: int
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield (digest, first, size, anchor position) for each run of windows sharing an anchor."""
    view = memoryview(tokens)
    n_candidates = window - _anchor_size(window) + 1
    for batch_start in range(0, len(tokens) - window + 1, _WINDOWS_PER_BATCH):
        n_windows = min(_WINDOWS_PER_BATCH, len(tokens) - window + 1 - batch_start)
        hashes = _anchor_hashes(tokens[batch_start:], n_windows + n_candidates - 1)
        # Store the position in each hash's low 32 bits so the min also gives the leftmost argmin.
        hashes.view(np.uint32)[::2] = np.arange(
            batch_start, batch_start + len(hashes), dtype=np.uint32
        )
        anchors = sliding_min(hashes, n_candidates).astype(np.uint32)
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, end, anchor in zip(
            run_starts, [*run_starts[1:], n_windows], anchors[run_starts].tolist()
        ):
            piece_tokens = view[batch_start + start : batch_start + end + window - 1]
            yield xxhash.xxh3_128_digest(
                piece_tokens, view.itemsize
            ), batch_start + start, len(piece_tokens), anchor


def _anchor_hashes(tokens: np.ndarray, count: int) -> np.ndarray:
    """Hash the eight bytes or two words starting at each of the first `count` positions."""
    if tokens.itemsize == 1:
        return radix_digits(tokens[: count + DIGIT_BYTES - 1]) * GOLDEN_RATIO_64
    return tokens[:count] * GOLDEN_RATIO_64 + tokens[1 : count + 1]


def _anchor_size(window: int) -> int:
    return max(DIGIT_BYTES, window // 4)


def _find_repeated_ranges(
    pieces: DataFrame, depths: _WindowSizes, strides: _WindowSizes, bucket_pieces: int
) -> DataFrame:
    """Return the (digest, low, high) ranges of each piece that are covered by duplicate windows.

    `pieces` must be materialized and deduplicated. Within a bucket, the windows' anchor offsets
    differ by less than `strides`.
    """
    bucket_sizes = pieces.groupBy("bucket").agg(F.count("*").alias("crowd"))
    oversized_buckets = materialize(bucket_sizes.where(col("crowd") > bucket_pieces))
    if max(strides) == 1 or oversized_buckets.isEmpty():
        return _suffix_sort_ranges(pieces, depths, bucket_pieces)

    flagged_pieces = join_lookup(
        pieces, oversized_buckets, "bucket", "left", spread_by=["digest"]
    )
    strides = _WindowSizes(*(max(1, stride // _FAN_OUT) for stride in strides))
    subpieces = materialize(
        _split_pieces(flagged_pieces.where("crowd IS NOT NULL"), depths, strides)
    )
    distinct_subpieces = subpieces.groupBy(
        "digest", "bucket", "in_words", "anchor_at", "bytes"
    ).agg(F.sum("copies").alias("copies"))
    subpiece_ranges = lookup_join(
        subpieces.select("digest", "whole", "skipped"),
        _find_repeated_ranges(
            materialize(distinct_subpieces), depths, strides, bucket_pieces
        ),
        ["digest"],
        spread_by=["whole"],
    ).selectExpr("whole AS digest", "skipped + low AS low", "skipped + high AS high")
    return _suffix_sort_ranges(
        flagged_pieces.where("crowd IS NULL"), depths, bucket_pieces
    ).union(subpiece_ranges)


def _split_pieces(
    pieces: DataFrame, depths: _WindowSizes, strides: _WindowSizes
) -> DataFrame:
    """Split pieces where the anchor offset crosses a multiple of the stride, and rebucket them.

    All windows between two such multiples contain the same `window - stride + 1` tokens around the
    anchor. At stride 1 that is the entire window, so each bucket then has one distinct piece.
    """

    def slice_sql(offset: str, length: str) -> str:
        word_slice_sql = (
            f"binary(array_join(slice(words, {offset} + 1, {length}), ' '))"
        )
        return (
            f"if(in_words, {word_slice_sql}, substring(bytes, {offset} + 1, {length}))"
        )

    window, stride = depths.sql(), strides.sql()
    steps_sql = f"sequence((anchor_at - last) div {stride}, anchor_at div {stride})"
    words = when(
        col("in_words"), extract_matches(col("bytes").cast("string"), WORD_PATTERN)
    )
    return (
        pieces.withColumn("words", words)
        .selectExpr("*", f"if(in_words, size(words), length(bytes)) - {window} AS last")
        .selectExpr("*", f"explode({steps_sql}) AS step")
        .selectExpr("*", f"int(anchor_at - step * {stride}) AS core_at")
        .selectExpr("*", f"greatest(core_at - {stride} + 1, 0) AS skipped")
        .selectExpr(
            "digest AS whole",
            "in_words",
            "skipped",
            "copies",
            "anchor_at - skipped AS anchor_at",
            f"xxhash64(in_words, step, {slice_sql('core_at', f'{window} - {stride} + 1')}) AS bucket",
            f"{slice_sql('skipped', f'least(core_at, last) - skipped + {window}')} AS bytes",
        )
        .withColumn(
            "digest", expr("unhex(md5(concat(binary(string(in_words)), bytes)))")
        )
    )


def _suffix_sort_ranges(
    pieces: DataFrame, depths: _WindowSizes, bucket_pieces: int
) -> DataFrame:
    sort_input = pieces.select(
        "bucket", "digest", "in_words", "anchor_at", "copies", "bytes"
    )
    schema = "digest binary, low int, high int"
    return map_groups(
        sort_input, "bucket", partial(_sort_buckets, depths), schema, bucket_pieces
    )


def _sort_buckets(
    depths: _WindowSizes, pieces: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    if byte_pieces := pieces.filter(pc.invert(pieces["in_words"])):
        yield _duplicate_window_ranges(
            byte_pieces, *binary_buffers(byte_pieces["bytes"]), depths.bytes
        )
    if word_pieces := pieces.filter(pieces["in_words"]):
        data, offsets = binary_buffers(word_pieces["bytes"])
        words = WordBlock(data[: offsets[-1]], offsets)
        yield _duplicate_window_ranges(
            word_pieces, words.ids, words.bounds, depths.words
        )


def _duplicate_window_ranges(
    pieces: pa.RecordBatch, tokens: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Sort all windows and return the duplicate ranges. `offsets` delimits each piece's tokens."""
    window_counts = np.diff(offsets) - window + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    bucket_ids = np.unique(pieces["bucket"].to_numpy(), return_inverse=True)[1]
    anchors = offsets[:-1] + pieces["anchor_at"].to_numpy()
    first_digits = (
        np.repeat(bucket_ids * window + anchors, window_counts) - window_starts
    )

    is_duplicate = np.zeros(len(tokens), bool)
    token_bytes = tokens.itemsize
    is_duplicate[window_starts] = np.repeat(
        pieces["copies"].to_numpy() > 1, window_counts
    )
    tied_starts = find_tied_suffixes(
        tokens.view(np.uint8),
        window_starts * token_bytes,
        first_digits,
        window * token_bytes,
    )
    is_duplicate[tied_starts // token_bytes] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(offsets, run_starts, "right") - 1
    return pa.record_batch(
        {
            "digest": pieces["digest"].take(piece_indices),
            "low": (run_starts - offsets[piece_indices]).astype(np.int32),
            "high": (run_ends - offsets[piece_indices] + window - 1).astype(np.int32),
        }
    )
