"""Filter documents for quality by the likelihood ratio of their hashed n-grams.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to trusted
documents and another to the raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is the mean log ratio of its n-grams, and it is
kept if the score meets a threshold. Scoring is deterministic and does not shuffle any text.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from notesift.llm.corpus import keyed, text_or_empty, with_result_columns
from notesift.llm.words import (
    GOLDEN_RATIO_64,
    WordBlock,
    binary_array,
    iter_word_blocks,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 8
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int = 1_000_000
) -> DataFrame:
    """Return documents whose id is labelled `quality` 1 and never 0. Null labels are ignored.

    If more than `max_ids` ids qualify, those with the lowest hashes are sampled. This limits the
    size of the broadcast, which avoids shuffling the texts.
    """
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where("quality = 1")
    )
    sampled_ids = (
        trusted_ids.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_ids)
    )
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 18,
    prior: float = 20.0,
) -> np.ndarray:
    """Return each bucket's log probability ratio of trusted to raw n-grams, fitted on all texts.

    Each bucket is smoothed with `prior` raw pseudocounts and enough trusted ones to give a ratio
    of 1, so rare words have little effect on a score. Returns zeros if either corpus has no words.
    """
    count_dfs = [
        _bucket_counts(docs, buckets).withColumn("side", lit(side))
        for side, docs in enumerate((trusted_docs, raw_docs))
    ]
    totals = (
        count_dfs[0]
        .union(count_dfs[1])
        .groupBy("side", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2, buckets))
    counts[totals["side"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    if not counts.any(axis=1).all():
        return np.zeros(buckets)
    scale = counts[1].sum() / counts[0].sum()
    return np.log((counts[0] * scale + prior) / (counts[1] + prior))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.25
) -> DataFrame:
    """Add each document's counts, its mean `log_ratio`, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
    words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words` (words in an 8-gram that occurs more than once in the text).
    `base_failed` flags texts with fewer than 20 words or over 30% repeated words; the others are
    kept if `log_ratio` is greater than or equal to `threshold`.

    A null or empty text has zero counts and ratio 0, and fails. Texts are never truncated. Each row
    is scored on its text alone, including duplicate rows and rows with a null id. The added columns
    overwrite any of the same name, and empty input gives empty output.
    """
    fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    @arrow_udf(f"struct<{fields}, log_ratio double>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_quality_metrics(words, log_ratios)
                for words in iter_word_blocks(texts)
            ]
        )

    metrics = col("found")
    base_failed = (metrics["n_words"] < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return with_result_columns(
        keyed(docs).withColumn("found", compute_metrics("text")),
        **{name: metrics[name] for name in (*_COUNT_COLUMNS, "log_ratio")},
        base_failed=base_failed,
        kept=~base_failed & (metrics["log_ratio"] >= threshold),
    )


def drop_low_quality(docs: DataFrame, log_ratios: np.ndarray, **options) -> DataFrame:
    """Return the rows that pass `score_quality`, with their original columns."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("original"))
    return (
        score_quality(wrapped, log_ratios, **options).where("kept").select("original.*")
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """Return n-gram counts as (bucket, n), pre-aggregated within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in iter_word_blocks(batch["text"]):
                counts += np.bincount(
                    _ngram_buckets(words, buckets).ravel(), minlength=buckets
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    return docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )


def _ngram_buckets(words: WordBlock, buckets: int) -> np.ndarray:
    """Return each word's unigram and bigram buckets. A text's first word follows a start token."""
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 1
    return (
        np.stack([hashes, prev_hashes * GOLDEN_RATIO_64 + hashes]) % np.uint64(buckets)
    ).astype(np.int64)


def _compute_quality_metrics(
    words: WordBlock, log_ratios: np.ndarray
) -> pa.StructArray:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_starts))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(words.counts))

    continuation_bytes = count_per_text((words.data & 0xC0) == 0x80)
    word_log_ratios = log_ratios[_ngram_buckets(words, len(log_ratios))].mean(axis=0)
    texts = binary_array(words.data, words.text_starts).to_pylist()
    columns = [
        words.counts,
        sum_per_text(words.ends - words.starts).astype(np.int64) - continuation_bytes,
        count_per_text(_SYMBOL_MASK[words.data]),
        np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        sum_per_text(_repeated_window_mask(words)).astype(np.int64),
        sum_per_text(word_log_ratios) / np.maximum(words.counts, 1),
    ]
    return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "log_ratio"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: WordBlock) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that repeats within its text.

    Uses prefix doubling over widths 1, 2, 4 and 8, so the result is exact.
    """
    n_words = len(words.ids)
    positions = np.arange(n_words)
    keys = words.owners * n_words + words.ids
    width = 1
    while True:
        codes = pd.factorize(keys)[0]
        is_repeated = np.bincount(codes)[codes] > 1
        positions = positions[is_repeated]
        codes = codes[is_repeated]
        if width == _REPEAT_WINDOW:
            break
        code_at = np.full(n_words + width, -1)
        code_at[positions] = codes
        in_bounds = positions + 2 * width <= words.bounds[words.owners[positions] + 1]
        positions = positions[in_bounds & (code_at[positions + width] >= 0)]
        keys = code_at[positions] * n_words + code_at[positions + width]
        width = 2 * width
    mask = np.zeros(n_words, bool)
    for offset in range(width):
        mask[positions + offset] = True
    return mask
