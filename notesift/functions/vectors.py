"""Validation, norms and dot products for embedding columns, computed in double precision.

The arithmetic runs on Arrow batches. Spark's higher-order array functions are interpreted element
by element, so they are slower even for a single dot product, while one matrix multiplication
handles any number of phrases.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    expr,
)
from pyspark.sql.types import ArrayType, DoubleType

from notesift.functions.columns import any_of, is_true
from notesift.functions.matrices import dot_products, to_lists, to_matrix

NORM_TOLERANCE = 1e-5


def all_finite(vector: Column) -> Column:
    """Check whether the array is non-null and contains no null, NaN or infinity."""
    # array_contains returns null if there is no match and the array has a null, which covers nulls.
    non_finite_checks = [
        array_contains(vector, expr(f"float('{value}')"))
        for value in ("NaN", "inf", "-inf")
    ]
    return is_true(~any_of(non_finite_checks))


def is_vector(vector: Column, size: int) -> Column:
    """Check whether the array has exactly `size` finite values."""
    return all_finite(vector) & (array_size(vector) == size)


def is_zero_vector(vector: Column) -> Column:
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def norm(vector: Column, size: int) -> Column:
    """Return the L2 norm, or null unless the array has exactly `size` finite values."""

    def norm_batch(vectors: pa.Array) -> pa.Array:
        indices, matrix = to_matrix(vectors, size)
        squared_norms = np.full(len(vectors), np.nan)
        squared_norms[indices] = np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
        return pc.sqrt(pa.array(squared_norms, mask=~np.isfinite(squared_norms)))

    return arrow_udf(norm_batch, DoubleType())(vector)


def is_unit_vector(
    vector: Column, size: int, tolerance: float = NORM_TOLERANCE
) -> Column:
    """Return true if the array has `size` finite values and unit norm, otherwise false or null."""
    return F.abs(norm(vector, size) - 1) <= tolerance


def dot_similarities(embedding: Column, queries: np.ndarray) -> Column:
    """Return an array of the embedding's dot products with each row of `queries`.

    The elements are null unless the embedding matches the query dimension and is entirely finite.
    """
    if len(queries) == 0:
        return array().cast("array<double>")

    def similarities_batch(embeddings: pa.Array) -> pa.Array:
        return to_lists(dot_products(embeddings, queries))

    return arrow_udf(similarities_batch, ArrayType(DoubleType()))(embedding)
