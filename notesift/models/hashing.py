"""A sentence encoder without weights, based on signed feature hashing (Weinberger et al., 2009).

Each token adds or subtracts 1 at an index determined by its hash. Collisions cancel out in
expectation, so dot products estimate the cosine similarity of token counts, in any script and with
no fixed vocabulary. This measures lexical overlap rather than semantic similarity, so thresholds
tuned on another encoder do not carry over.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    exists,
    flatten,
    get,
    lit,
    map_from_arrays,
    map_keys,
    md5,
    shiftright,
    sort_array,
    sqrt,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from notesift.functions.columns import let, with_materialized_column
from notesift.functions.matrices import to_matrix
from notesift.functions.text import tokens
from notesift.schemas import EMBEDDING_DIM
from notesift.sources.readers import create_local_df


class HashingEncoder:
    """Encodes text using only built-in functions, with no shuffle and no truncation."""

    def __init__(self, spark: SparkSession, dim: int = EMBEDDING_DIM):
        self._spark, self.dim = spark, dim

    def encode(self, phrases: Sequence[str]) -> np.ndarray:
        phrases_df = create_local_df(self._spark, zip(phrases), "text string")
        vectors = phrases_df.select(
            hashed_vector(col("text"), self.dim).alias("vector")
        ).toArrow()
        return to_matrix(vectors["vector"].combine_chunks(), self.dim)[1]

    def embed(self, df: DataFrame, text: Column) -> DataFrame:
        return with_materialized_column(
            df, "embedding", hashed_vector(text, self.dim).cast("array<float>")
        )

    def probe_text(self) -> str:
        return "Any ordinary sentence will do here"


def hashed_vector(text: Column, dim: int) -> Column:
    """Return a unit vector of `dim` doubles, or zeros if the text is null or has no tokens."""

    def hash_token(token: Column) -> Column:
        # The code is 2 * index, plus 1 for a negative sign. MD5 is reproducible in other tools.
        return (conv(md5(token).substr(1, 8), 16, 10).cast("long") % (2 * dim)).cast(
            "int"
        )

    def build_vector(counts: Column) -> Column:
        indices = array_distinct(
            transform(map_keys(counts), lambda c: shiftright(c, 1))
        )
        return let(
            indices,
            lambda idx: _to_dense(idx, _l2_normalize(_signed_counts(counts, idx)), dim),
        )

    codes = sort_array(transform(coalesce(tokens(text), array()), hash_token))
    return let(let(codes, _run_lengths), build_vector)


def _run_lengths(codes: Column) -> Column:
    """Return a map from each distinct value of a sorted array to its count."""
    run_ends = transform(
        codes, lambda c, i: when(~c.eqNullSafe(get(codes, i + 1)), i + 1)
    )
    return map_from_arrays(
        array_distinct(codes), let(array_compact(run_ends), _delta_encode)
    )


def _delta_encode(ascending: Column) -> Column:
    return transform(
        ascending, lambda value, i: value - zeroifnull(get(ascending, i - 1))
    )


def _signed_counts(counts: Column, indices: Column) -> Column:
    """Return the signed count at each index, or the unsigned counts if all of them cancel out."""

    def combine_counts(combine_fn: Callable[[Column, Column], Column]) -> Column:
        def count_at(index: Column) -> Column:
            return combine_fn(
                *(
                    zeroifnull(try_element_at(counts, 2 * index + sign_bit))
                    for sign_bit in (0, 1)
                )
            )

        return transform(indices, count_at)

    def with_unsigned_fallback(signed: Column) -> Column:
        has_nonzero = exists(signed, lambda value: value != 0)
        return when(has_nonzero, signed).otherwise(
            combine_counts(lambda pos, neg: pos + neg)
        )

    return let(combine_counts(lambda pos, neg: pos - neg), with_unsigned_fallback)


def _l2_normalize(values: Column) -> Column:
    def normalize(vector: Column) -> Column:
        norm_expr = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
        return let(norm_expr, lambda norm: transform(vector, lambda x: x / norm))

    return let(values.cast("array<double>"), normalize)


def _to_dense(indices: Column, values: Column, dim: int) -> Column:
    """Return a dense array with `values` at the ascending `indices` and zeros elsewhere."""

    def left_pad(gap: Column, value: Column) -> Column:
        return array_append(array_repeat(lit(0.0), gap - 1), value)

    gaps = let(transform(indices, lambda index: index + 1), _delta_encode)
    trailing_zeros = array_repeat(lit(0.0), dim - zeroifnull(array_max(indices) + 1))
    return concat(flatten(zip_with(gaps, values, left_pad)), trailing_zeros)
