"""Sentence encoders. Rule phrases and stored sentences must use the same encoder."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.types import ArrayType, FloatType

from notesift.functions.columns import array_literal
from notesift.functions.matrices import (
    list_parent_indices,
    sum_rows_by_group,
    to_lists,
    to_matrix,
    normalize_rows,
)
from notesift.functions.text import phrase_tokens, tokens
from notesift.functions.vectors import NORM_TOLERANCE, is_vector, is_zero_vector
from notesift.schemas import EMBEDDING_DIM, SENTENCE_KEY
from notesift.skew import lookup_join

MAX_BROADCAST_BYTES = 128 << 20


class Encoder(Protocol):
    """Maps each text to a unit vector, or to a zero vector if it has no usable tokens."""

    dim: int

    def encode(self, phrases: Sequence[str]) -> np.ndarray:
        """Encode a small list of phrases as a matrix with one row per phrase."""

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        """Add an `embedding` column for `text`. Null text yields a zero vector."""

    def probe_text(self) -> str:
        """Return a sample text that should have a nonzero embedding."""


def require_unit_norm(encoder: Encoder) -> None:
    """Fail fast unless embeddings have unit norm, so that dot products are cosine similarities."""
    norm = np.linalg.norm(encoder.encode([encoder.probe_text()]))
    if not abs(norm - 1) <= NORM_TOLERANCE:
        raise ValueError(f"the encoder gives vectors of norm {norm}, not 1")


class WordVectorEncoder:
    """Mean-pools the vectors of a text's tokens, given a (word, embedding) table.

    Out-of-vocabulary tokens and table rows without `dim` finite values are skipped. A table that
    fits in `max_broadcast_bytes` is broadcast to avoid a shuffle; a larger one is joined.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        dim: int = EMBEDDING_DIM,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.dim = dim
        self._max_words = max_broadcast_bytes // (dim * np.dtype(np.float32).itemsize)
        self._table = word_vectors.select("word", "embedding").filter(
            is_vector(col("embedding"), dim)
        )

    def encode(self, phrases: Sequence[str]) -> np.ndarray:
        token_lists = [phrase_tokens(phrase) for phrase in phrases]
        distinct_tokens = array_literal(
            sorted({token for token_list in token_lists for token in token_list})
        )
        vocabulary = self._table.filter(
            array_contains(distinct_tokens, col("word"))
        ).toArrow()
        return _pool_word_vectors(
            pa.array(token_lists, pa.list_(pa.string())),
            *_unpack_vocabulary(vocabulary, self.dim),
        )

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        if self._pooling_udf is None:
            return self._embed_by_join(df, text)
        return df.withColumn("embedding", self._pooling_udf(tokens(text)))

    def probe_text(self) -> str:
        is_token = tokens(col("word")) == array("word")
        row = (
            self._table.filter(is_token & ~is_zero_vector(col("embedding")))
            .select("word")
            .first()
        )
        return row.word if row else ""

    @cached_property
    def _pooling_udf(self) -> Callable[[Column], Column] | None:
        """The pooling UDF, or None if the table is too large to broadcast."""
        vocabulary = self._table.limit(self._max_words + 1).toArrow()
        if vocabulary.num_rows > self._max_words:
            return None
        broadcast_vocab = self._table.sparkSession.sparkContext.broadcast(
            _unpack_vocabulary(vocabulary, self.dim)
        )

        def pool_batch(token_lists: pa.Array) -> pa.Array:
            return to_lists(
                _pool_word_vectors(token_lists, *broadcast_vocab.value).astype(
                    np.float32
                )
            )

        return arrow_udf(pool_batch, ArrayType(FloatType()))

    def _embed_by_join(self, df: DataFrame, text: Column) -> DataFrame:
        keyed_df = df.withColumn("_text_id", unhex(sha2(text, 256)))
        distinct_texts_df = keyed_df.select("_text_id", text.alias("text")).distinct()
        words_df = distinct_texts_df.select(
            "_text_id", explode(tokens(col("text"))).alias("word")
        )
        sums_df = (
            lookup_join(words_df, self._table, ["word"], spread_by=["_text_id"])
            .groupBy("_text_id")
            .agg(Summarizer.sum(array_to_vector("embedding")).alias("sum"))
        )
        vectors_df = (
            Normalizer(inputCol="sum", outputCol="scaled")
            .transform(sums_df)
            .select("_text_id", vector_to_array("scaled", "float32").alias("_vector"))
        )
        key_cols = [name for name in SENTENCE_KEY if name in df.columns]
        zero_vector = array_repeat(lit(0).cast("float"), self.dim)
        return (
            lookup_join(
                keyed_df,
                vectors_df,
                ["_text_id"],
                "left",
                spread_by=key_cols or df.columns,
            )
            .withColumn("embedding", coalesce("_vector", zero_vector))
            .drop("_text_id", "_vector")
        )


class BatchEncoder:
    """Wraps a pretrained sentence encoder.

    `load` returns a function that maps a list of texts to a matrix of unit vectors. Each Python
    worker calls `load` once and caches the result.
    """

    def __init__(
        self,
        load: Callable[[], Callable[[list[str]], np.ndarray]],
        dim: int = EMBEDDING_DIM,
        batch_size: int = 1024,
    ):
        self.dim = dim
        self._load = load
        self._batch_size = batch_size

    def encode(self, phrases: Sequence[str]) -> np.ndarray:
        return np.asarray(self._local_model(list(phrases)), dtype=np.float64)

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("embedding", self._udf(text))

    def probe_text(self) -> str:
        return "Any ordinary sentence will do here"

    @cached_property
    def _local_model(self) -> Callable[[list[str]], np.ndarray]:
        return self._load()

    @cached_property
    def _udf(self) -> Callable[[Column], Column]:
        load, dim = self._load, self.dim

        def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
            model = load()

            def predict(texts: np.ndarray) -> np.ndarray:
                vectors = np.zeros((len(texts), dim), np.float32)
                not_null = np.array([isinstance(text, str) for text in texts])
                if not_null.any():
                    vectors[not_null] = model(texts[not_null].tolist())
                return vectors

            return predict

        return predict_batch_udf(
            make_predictor,
            return_type=ArrayType(FloatType()),
            batch_size=self._batch_size,
        )


def _unpack_vocabulary(vocabulary: pa.Table, dim: int) -> tuple[pa.Array, np.ndarray]:
    _, vectors = to_matrix(vocabulary["embedding"].combine_chunks(), dim)
    return vocabulary["word"].combine_chunks(), vectors


def _pool_word_vectors(
    token_lists: pa.Array, words: pa.Array, vectors: np.ndarray
) -> np.ndarray:
    """Return the L2-normalized sum of the in-vocabulary word vectors for each token list."""
    word_ids = pc.fill_null(
        pc.index_in(pc.list_flatten(token_lists), words), -1
    ).to_numpy()
    in_vocab = word_ids >= 0
    row_indices = list_parent_indices(token_lists)[in_vocab]
    return normalize_rows(
        sum_rows_by_group(vectors, word_ids[in_vocab], row_indices, len(token_lists))
    )
