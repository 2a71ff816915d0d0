"""Remove duplicate and near-duplicate paragraphs with MinHash LSH.

Paragraphs whose MinHash signatures match on a band are verified by the exact Jaccard similarity of
their word shingles. Verified pairs are linked, and only the first paragraph of each connected
component is kept. Identical paragraphs share a 64-bit digest and are treated as a single node.

A passage pasted into a line has no paragraph breaks of its own, so the text is also split by
content, at each *anchor* (`run` in the code): a window of `min_words` words whose minimum-hash
shingle is its first or last (closed syncmers; Edgar, 2021). All copies of a passage have the same
anchors, which are used in two ways:

- Each starts an *inner paragraph*, long enough to remain similar after an edit. It is banded and
  verified like a line, but only against those with the same first and last shingle, so that words
  surrounding the passage are never removed with it.
- Matching anchors are extended word by word in both directions, so exact duplicates are removed
  in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from notesift.llm.corpus import keyed, with_result_columns
from notesift.llm.groups import join_lookup, map_groups, filter_duplicate_keys
from notesift.llm.minhash import (
    MinHashConfig,
    band_entries,
    band_keys,
    find_bucket_collisions,
    cluster_candidates,
)
from notesift.llm.passage_ends import repeated_extents
from notesift.llm.slices import fetch_slices, remove_spans
from notesift.llm.words import (
    GOLDEN_RATIO_64,
    WordBlock,
    ngram_hashes,
    make_range_hasher,
    sliding_min,
    iter_word_blocks,
)
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize, short_lived

# Span kinds: a line too short to be removed, any other line under `min_words`, a longer paragraph
# or a whole text, and the context window around an anchor.
_SHORT_LINE, _LINE, _PASSAGE, _SETTING = range(4)
# Salts added to a digest so that other spans do not collide with a line that has the same words.
_TEXT_SALT, _INNER_SALT, _RUN_SALT, _SETTING_SALT = range(1, 5)
_LOCATION_COLUMNS = ("key", "start", "end")
# Inner paragraph buckets are odd, with the band hash in these bits and the endpoint hash above.
_BAND_MASK = (1 << 20) - 1
_REMOVALS_PER_BATCH = 100_000

PerSpan = np.ndarray | int


class _WordSpans(NamedTuple):
    """Half-open word index ranges `[firsts, afters)` within a block."""

    firsts: np.ndarray
    afters: np.ndarray
    salt: PerSpan = 0


@dataclass(frozen=True)
class MatchConfig(MinHashConfig):
    """Settings for paragraph deduplication.

    Each line is compared as one paragraph, and each whole text is checked for exact duplicates.
    A line shorter than a shingle only matches exactly. Duplicate lines of fewer than
    `min_line_words` words, such as greetings and headings, are reported but not removed. Anchors
    are `min_words` long, so a duplicate of `passage_words` words is found at any position, as are
    many shorter ones.
    """

    min_words: int = 28
    min_line_words: int = 5

    @property
    def passage_words(self) -> int:
        return 2 * self.min_words - self.shingle_words - 1


def remove_repeated_paragraphs(
    docs: DataFrame, config: MatchConfig = MatchConfig(), part_size: int = 256
) -> DataFrame:
    """Add `removed` (UTF-8 byte ranges as start and end), `kept_text` and four report columns.

    Each cluster keeps the paragraph with the smallest document id (nulls last), then the earliest
    offset. `kept_in` lists the ids of the documents holding the first occurrence of the removed
    text, and `short_repeats` lists the duplicate short lines that were kept. `has_repeats` flags
    every document, including the first, that shares a passage of `min_words` or its whole text;
    `has_repeated_lines` does the same for shorter lines. Words are split on ASCII whitespace and
    compared exactly.

    Null and empty texts are unchanged, and texts are never truncated. Ties on id are broken by
    text hash. Duplicate rows count as one document and get identical results. The added columns
    overwrite any of the same name, and empty input gives empty output. `part_size` limits how much
    is compared at once and does not affect the result.
    """
    keyed_docs = keyed(docs)
    candidates = materialize(_find_candidates(keyed_docs, config))
    to_verify = materialize(candidates.selectExpr("member AS run").distinct())
    with short_lived(_extract_spans(keyed_docs, config)) as spans:
        # Add a marker row per candidate so it passes the filter even without an exact duplicate.
        with_markers = spans.unionByName(to_verify, allowMissingColumns=True)
        shared_spans = materialize(
            filter_duplicate_keys(with_markers, "run").dropna(subset="kind")
        )
    digests = materialize(_aggregate_by_digest(shared_spans))
    differing_contexts = filter_duplicate_keys(
        digests.where(col("kind") == _SETTING), "run"
    )
    to_fetch = differing_contexts.unionByName(
        digests.join(to_verify, "run", "left_semi")
    ).select("digest", "kind", "run", "run_at", "first", "first.place.*")
    with short_lived(fetch_slices(keyed_docs, to_fetch)) as texts:
        is_context = col("kind") == _SETTING
        parents = cluster_candidates(
            candidates, texts.where(~is_context), config, part_size
        )
        extents = materialize(
            repeated_extents(texts.where(is_context), config.min_words)
        )

    members = _removal_spans(shared_spans, _resolve_clusters(digests, parents, extents))
    deduped_text = remove_spans(col("text"), col("removed")).cast("string")
    return with_result_columns(
        join_lookup(keyed_docs, _aggregate_by_document(members), "key", "left"),
        removed=coalesce("removed", array()),
        kept_text=when(col("removed").isNull(), col("row.text")).otherwise(
            deduped_text
        ),
        kept_in=coalesce("kept_in", array()),
        short_repeats=coalesce("short_repeats", array()),
        has_repeats=coalesce("has_repeats", lit(False)),
        has_repeated_lines=coalesce("has_repeated_lines", lit(False)),
    )


def _find_candidates(keyed_docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the LSH candidates to verify, by bucket.

    Inner paragraphs with the same endpoints share a bucket, whichever band they collided in.
    """
    members = find_bucket_collisions(
        keyed_docs, lambda words: _SpanExtractor(words, config).bands()
    )
    bucket = expr(f"if(bucket & 1 = 1, bucket | {_BAND_MASK}, bucket)").alias("bucket")
    return members.groupBy(bucket, "member").agg(F.max("weight").alias("weight"))


def _aggregate_by_digest(shared_spans: DataFrame) -> DataFrame:
    """Return the `first` occurrence of each digest, with its `low` and `high` location hashes.

    The hashes are equal only if all occurrences have the same location, as in duplicate rows.
    """
    location_hash = xxhash64(_rank())
    return shared_spans.groupBy("run", "digest", "kind", "run_at").agg(
        F.min(_rank()).alias("first"),
        F.min(location_hash).alias("low"),
        F.max(location_hash).alias("high"),
    )


def _resolve_clusters(
    digests: DataFrame, parents: DataFrame, extents: DataFrame
) -> DataFrame:
    """Return each clustered digest's `holder` id and the new byte counts at its `first` occurrence.

    The counts are null for the first occurrence in the whole cluster, which is kept in full.
    """
    matches = parents.unionByName(extents.withColumnRenamed("digest", "node"), True)
    assignments = digests.join(
        matches, col("digest") == col("node"), "left"
    ).selectExpr(
        "digest",
        "first",
        "low",
        "high",
        "new_before",
        "new_after",
        "nvl(parent, run) AS cluster",
    )
    is_later = col("first") != col("origin")
    new_bytes = [
        when(is_later, zeroifnull(name)).alias(name)
        for name in ("new_before", "new_after")
    ]
    with short_lived(assignments) as clustered:
        origins = clustered.groupBy("cluster").agg(
            F.min("first").alias("origin"),
            (F.min("low") != F.max("high")).alias("repeats"),
        )
        duplicate_clusters = origins.where("repeats")
        members = lookup_join(
            clustered, duplicate_clusters, ["cluster"], spread_by=["digest"]
        )
        first_hash = xxhash64("first").alias("first")
        kept_doc_id = col("origin.place.key.doc_id")
        return materialize(
            members.select(
                "digest", first_hash, kept_doc_id.alias("holder"), *new_bytes
            )
        )


def _removal_spans(shared_spans: DataFrame, resolved_digests: DataFrame) -> DataFrame:
    """Return (key, kind, lost, holder) for every occurrence in a cluster.

    `lost` is the duplicated byte range, which is the whole span if its digest occurred earlier.
    """
    extent = expr("struct(start + new_before AS start, end - new_after AS end)")
    duplicate_range = when(
        xxhash64(_rank()) != col("first"), struct("start", "end")
    ).when(col("new_before").isNotNull(), extent)
    return lookup_join(
        shared_spans, resolved_digests, ["digest"], spread_by=_LOCATION_COLUMNS
    ).select("key", "kind", duplicate_range.alias("lost"), "holder")


def _aggregate_by_document(members: DataFrame) -> DataFrame:
    """Merge removal spans into one row per document.

    A document has fewer input rows than words, and most of its spans overlap.
    """
    spans_type = "array<struct<start: int, end: int>>"
    schema = (
        f"key {members.schema['key'].dataType.simpleString()}, removed {spans_type}, "
        f"short_repeats {spans_type}, kept_in array<long>, "
        "has_repeats boolean, has_repeated_lines boolean"
    )
    hashed = members.withColumn("document", xxhash64("key"))
    return map_groups(hashed, "document", _document_totals, schema, _REMOVALS_PER_BATCH)


def _document_totals(members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    hashes = (
        members["document"].to_numpy() + members["key"].field("text_hash").to_numpy()
    )
    _, first_rows, doc_idx = np.unique(hashes, return_index=True, return_inverse=True)
    kinds = members["kind"].to_numpy()
    ranges = members["lost"]
    kept_ids = members["holder"]
    is_duplicate, has_kept_id = (
        arr.is_valid().to_numpy(zero_copy_only=False) for arr in (ranges, kept_ids)
    )
    is_removed = is_duplicate & (kinds != _SHORT_LINE)

    def collect_by_document(sorted_doc_idx: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.searchsorted(sorted_doc_idx, np.arange(len(first_rows) + 1))
        return pa.ListArray.from_arrays(offsets, values)

    def merge_intervals(mask: np.ndarray) -> pa.Array:
        # Sort starts and ends separately; a new interval begins at a start past the previous end.
        bounds = (
            ranges.filter(mask).field(bound).to_numpy() for bound in ("start", "end")
        )
        starts, ends = (np.sort((doc_idx[mask] << 32) + bound) for bound in bounds)
        is_start = starts > np.append(-1, ends)[:-1]
        intervals = [
            starts[is_start].astype(np.int32),
            ends[np.roll(is_start, -1)].astype(np.int32),
        ]
        return collect_by_document(
            starts[is_start] >> 32,
            pa.StructArray.from_arrays(intervals, ["start", "end"]),
        )

    has_source = is_removed & has_kept_id
    sources = pd.DataFrame(
        {"owner": doc_idx[has_source], "holder": kept_ids.filter(has_source).to_numpy()}
    )
    sources = sources.drop_duplicates().sort_values(["owner", "holder"])
    yield pa.record_batch(
        {
            "key": members["key"].take(first_rows),
            "removed": merge_intervals(is_removed),
            "short_repeats": merge_intervals(is_duplicate & ~is_removed),
            "kept_in": collect_by_document(
                sources.owner.to_numpy(), pa.array(sources.holder)
            ),
            "has_repeats": np.bincount(doc_idx, kinds > _LINE) > 0,
            "has_repeated_lines": np.bincount(doc_idx, kinds <= _LINE) > 0,
        }
    )


def _rank() -> Column:
    has_no_id = col("key.doc_id").isNull()
    return struct(
        has_no_id.alias("has_no_id"),
        struct(*_LOCATION_COLUMNS).alias("place"),
        "run_at",
    )


def _extract_spans(keyed_docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the location and digest of every paragraph and context window.

    `run` is the match key: the anchor's digest for a context window, otherwise the span's digest.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            for words in iter_word_blocks(batch["text"]):
                spans = pa.concat_batches(
                    list(_SpanExtractor(words, config).stretches())
                )
                yield spans.set_column(0, "key", keys.take(spans["text"]))
                keys = keys[len(words.counts) :]

    columns = "start int, end int, kind byte, digest long, run long, run_at int"
    schema = f"key {keyed_docs.schema['key'].dataType.simpleString()}, {columns}"
    return keyed_docs.select("key", "text").mapInArrow(extract_partition, schema)


class _SpanExtractor:
    """Split a block of texts into lines, inner paragraphs and anchors."""

    def __init__(self, words: WordBlock, config: MatchConfig):
        self._words = words
        self._matching = config
        self._hashes = words.hashes()
        self._shingles = shingles = ngram_hashes(self._hashes, config.shingle_words)
        self._running = make_range_hasher(self._hashes)
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_bounds = np.union1d(line_starts, words.bounds)
        self._lines = _WordSpans(line_bounds[:-1], line_bounds[1:])

        starts = words.window_starts(config.min_words)
        passage_words = config.passage_words
        last_offset = config.min_words - config.shingle_words
        min_hashes = sliding_min(shingles, last_offset + 1)[starts]
        anchors = starts[
            (min_hashes == shingles[starts])
            | (min_hashes == shingles[starts + last_offset])
        ]
        inner = anchors[
            anchors + passage_words
            <= line_bounds[np.searchsorted(line_bounds, anchors, "right")]
        ]
        self._runs = _WordSpans(anchors, anchors + config.min_words, _RUN_SALT)
        self._inner = _WordSpans(inner, inner + passage_words, _INNER_SALT)

    def bands(self) -> np.ndarray:
        """Return the `band_entries` of all removable paragraphs with at least one shingle."""
        config, (starts, ends, _), inner = self._matching, self._lines, self._inner
        is_long = ends - starts >= max(config.min_line_words, config.shingle_words)
        lines = _WordSpans(starts[is_long], ends[is_long])
        line_entries = self._entries(
            lines, self._digests(lines), self._band_keys(lines) << 1
        )
        last_idx = inner.afters - config.shingle_words
        endpoints = (
            self._shingles[inner.firsts] * GOLDEN_RATIO_64 + self._shingles[last_idx]
        ).view(np.int64)
        # Matching endpoints rules out nearly all false positives, so one hash per band is enough.
        inner_keys = (
            endpoints[:, None] & ~_BAND_MASK
            | self._band_keys(inner, longest=1) & _BAND_MASK
            | 1
        )
        return np.hstack(
            [line_entries, self._entries(inner, self._short_digests(inner), inner_keys)]
        )

    def stretches(self) -> Iterator[pa.RecordBatch]:
        config = self._matching
        bounds = self._words.bounds
        anchors = self._runs
        non_empty = np.flatnonzero(self._words.counts)
        full_texts = _WordSpans(bounds[non_empty], bounds[non_empty + 1], _TEXT_SALT)
        yield self._rows(_PASSAGE, full_texts, self._digests(full_texts))
        yield self._rows(_PASSAGE, self._inner, self._short_digests(self._inner))
        word_counts = self._lines.afters - self._lines.firsts
        is_short = [word_counts < config.min_line_words, word_counts < config.min_words]
        kinds = np.select(is_short, [_SHORT_LINE, _LINE], _PASSAGE)
        yield self._rows(kinds, self._lines, self._digests(self._lines))

        # A context window covers every `passage_words` window that contains its anchor.
        text_idx = self._words.owners[anchors.firsts]
        starts = np.maximum(anchors.afters - config.passage_words, bounds[text_idx])
        ends = np.minimum(anchors.firsts + config.passage_words, bounds[text_idx + 1])
        anchor_offsets = anchors.firsts - starts
        contexts = _WordSpans(starts, ends, _SETTING_SALT + anchor_offsets)
        digests = self._short_digests(contexts)
        yield self._rows(
            _SETTING, contexts, digests, self._short_digests(anchors), anchor_offsets
        )

    def _band_keys(self, spans: _WordSpans, longest: int = 0) -> np.ndarray:
        shingle_counts = spans.afters - spans.firsts - self._matching.shingle_words + 1
        return band_keys(
            self._shingles, spans.firsts, shingle_counts, *self._matching.bands(longest)
        )

    def _entries(
        self, spans: _WordSpans, digests: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        byte_lengths = (
            self._words.ends[spans.afters - 1] - self._words.starts[spans.firsts]
        )
        return band_entries(bands, digests, byte_lengths)

    def _short_digests(self, spans: _WordSpans) -> np.ndarray:
        return self._running(spans.firsts, spans.afters).view(np.int64) + spans.salt

    def _digests(self, spans: _WordSpans) -> np.ndarray:
        slices = map(slice, spans.firsts.tolist(), spans.afters.tolist())
        digests = map(
            xxhash.xxh3_64_intdigest, map(memoryview(self._hashes).__getitem__, slices)
        )
        return np.fromiter(digests, np.uint64).view(np.int64) + spans.salt

    def _rows(
        self,
        kind: PerSpan,
        spans: _WordSpans,
        digests: np.ndarray,
        anchor_digests: np.ndarray | None = None,
        anchor_offsets: PerSpan = 0,
    ) -> pa.RecordBatch:
        words = self._words
        text_idx = self._words.owners[spans.firsts]
        return pa.record_batch(
            {
                "text": text_idx,
                "start": (
                    words.starts[spans.firsts] - words.text_starts[text_idx]
                ).astype(np.int32),
                "end": (
                    words.ends[spans.afters - 1] - words.text_starts[text_idx]
                ).astype(np.int32),
                "kind": np.full(len(text_idx), kind, np.int8),
                "digest": digests,
                "run": digests if anchor_digests is None else anchor_digests,
                "run_at": np.full(len(text_idx), anchor_offsets, np.int32),
            }
        )
