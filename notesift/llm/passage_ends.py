"""Extend matching anchors in both directions to find the boundaries of a duplicate passage.

Each occurrence of an anchor (`run` in the code) has a *context window*: the anchor and the words on
either side. Moving outwards from the anchor, a context's words are duplicates for as long as they
match an earlier context of the same anchor. Each outward prefix is therefore hashed and attributed
to the first context that contains it, where its last word counts as new. This avoids pairwise
comparisons, however many contexts share an anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from notesift.llm.words import GOLDEN_RATIO_64, WordBlock, iter_word_blocks

_NEW_BYTES_COLUMNS = ("new_before", "new_after", "new_run")


def repeated_extents(contexts: DataFrame, run_words: int) -> DataFrame:
    """Return (digest, new_before, new_after): byte counts at each end not in any earlier context.

    `contexts` has one row per `digest`, with its `bytes`, the anchor's digest (`run`) and word
    offset (`run_at`), and the location of its `first` occurrence. The earliest context of each
    anchor is not a duplicate and is omitted.
    """
    first_type = contexts.schema["first"].dataType.simpleString()
    schema = f"reading long, first {first_type}, digest long, {' long, '.join(_NEW_BYTES_COLUMNS)} long"
    return (
        contexts.select("run", "first", "digest", "run_at", "bytes")
        .repartitionByRange("run", "digest")
        .sortWithinPartitions("run", "first")
        .mapInArrow(partial(_first_occurrences, run_words), schema)
        .groupBy("reading")
        .agg(F.min(struct("first", "digest", *_NEW_BYTES_COLUMNS)).alias("claim"))
        .groupBy("claim.digest")
        .agg(
            *(
                F.sum(f"claim.{name}").cast("int").alias(name)
                for name in _NEW_BYTES_COLUMNS
            )
        )
        .where("new_run = 0")
        .drop("new_run")
    )


def _first_occurrences(
    run_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in iter_word_blocks(batch["bytes"]):
            yield _block_first_occurrences(
                batch.slice(0, len(words.counts)), words, run_words
            )
            batch = batch.slice(len(words.counts))


def _block_first_occurrences(
    contexts: pa.RecordBatch, words: WordBlock, run_words: int
) -> pa.RecordBatch:
    """Attribute each prefix to the first context that contains it within a sorted block.

    Only the block's first and last anchors can have contexts in other blocks, so only their
    prefixes are emitted individually. The rest are pre-aggregated under the context's own digest.
    """
    anchors = contexts["run"].to_numpy()
    digests = contexts["digest"].to_numpy()
    is_boundary = (anchors == anchors[0]) | (anchors == anchors[-1])
    local_totals = np.zeros((len(anchors), len(_NEW_BYTES_COLUMNS)), np.int64)
    chunks = [(digests, np.arange(len(anchors)), local_totals)]
    anchor_starts = words.bounds[:-1] + contexts["run_at"].to_numpy()
    for column, row_idx, prefix_hashes, sizes in _expand_contexts(
        words, anchors, anchor_starts, run_words
    ):
        new_bytes = np.outer(sizes, np.array(_NEW_BYTES_COLUMNS) == column)
        is_new = ~pd.Index(prefix_hashes).duplicated()
        is_local = is_new & ~is_boundary[row_idx]
        is_deferred = is_new & is_boundary[row_idx]
        local_totals[row_idx[is_local]] += new_bytes[is_local]
        chunks.append(
            (prefix_hashes[is_deferred], row_idx[is_deferred], new_bytes[is_deferred])
        )
    prefix_hashes, row_idx, new_bytes = map(np.concatenate, zip(*chunks))
    columns = [
        prefix_hashes,
        contexts["first"].take(row_idx),
        digests[row_idx],
        *new_bytes.T,
    ]
    return pa.record_batch(columns, ["reading", "first", "digest", *_NEW_BYTES_COLUMNS])


def _expand_contexts(
    words: WordBlock, anchors: np.ndarray, anchor_starts: np.ndarray, run_words: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Extend each anchor outwards one word at a time.

    Each step yields (output column, rows still in bounds, prefix hashes, bytes added).
    """
    all_rows = np.arange(len(anchors))
    hashes = words.hashes()
    yield "new_run", all_rows, anchors, np.ones_like(anchors)
    for column, step, offsets, positions in (
        ("new_before", -1, words.starts, anchor_starts),
        ("new_after", 1, words.ends, anchor_starts + run_words - 1),
    ):
        row_idx = all_rows
        prefix_hashes = (anchors + step).view(np.uint64)
        while row_idx.size:
            positions = positions + step
            in_bounds = (words.bounds[row_idx] <= positions) & (
                positions < words.bounds[row_idx + 1]
            )
            row_idx = row_idx[in_bounds]
            positions = positions[in_bounds]
            prefix_hashes = (
                prefix_hashes[in_bounds] ^ hashes[positions]
            ) * GOLDEN_RATIO_64
            prefix_hashes ^= prefix_hashes >> np.uint64(29)
            yield column, row_idx, prefix_hashes.view(np.int64), abs(
                offsets[positions] - offsets[positions - step]
            )
