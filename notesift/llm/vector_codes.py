"""Compress vectors to one byte per subvector using product quantization with cover trees.

Vectors are scaled to integers and split into equal-length subvectors (parts), and a codebook is
trained for each subspace with Lloyd's algorithm. Each task builds cover trees once over blocks of
its own rows. In each iteration, the trees assign whole subtrees to centroids and Spark aggregates
the partial sums. Vectors are never shuffled; only the codebooks are sent to the tasks. Integer
arithmetic makes the result exact and independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    flatten,
    lit,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notesift.functions.columns import array_literal
from notesift.functions.matrices import to_matrix
from notesift.functions.vectors import all_finite, is_vector
from notesift.llm.corpus import with_result_columns
from notesift.llm.cover_tree import CoverTree, build_tree, squared_distances
from notesift.sources.workspace import checkpoint

_BLOCK_VALUES = 1 << 21
_INT_LIST_TYPE = pa.list_(pa.int32())
_TREE_SCHEMA = pa.schema(
    {"part": pa.int32()}
    | dict.fromkeys(CoverTree._fields, _INT_LIST_TYPE)
    | {"radii": pa.list_(pa.float64())}
)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Per-subspace codebooks. `entries[part, index]` is a centroid in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale and floor vectors into integer subvectors, indexed by (part, vector, position)."""
        parts, _, subvector_dim = self.entries.shape
        scaled = np.floor(
            to_matrix(vectors, self.dimension)[1].astype(np.float64) * self.scale
        )
        if np.abs(scaled).max(initial=0) > 2**30 / np.sqrt(self.dimension):
            raise ValueError(
                "squared distances would overflow 64 bits; choose a smaller scale"
            )
        return (
            scaled.astype(np.int64)
            .reshape(-1, parts, subvector_dim)
            .transpose(1, 0, 2)
            .copy()
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each centroid's unit cell."""
        midpoints = array_literal(
            ((self.entries + 0.5) / self.scale).tolist(), "array<array<float>>"
        )

        def lookup_centroid(codebook: Column, part: Column) -> Column:
            byte = substring(code, part + 1, lit(1))
            return codebook[conv(F.hex(byte), 16, 10).cast("int")]

        return flatten(transform(midpoints, lookup_centroid))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks of `size` centroids on all rows of a table with `vec_id` and `embedding`.

    Centroids are initialized from the vectors with the smallest ids; null ids sort last, and ties
    are broken by embedding. Each round updates every centroid to the floored mean of its assigned
    subvectors. A centroid with an empty cluster is unchanged, and fewer than `size` rows give fewer
    centroids.

    The dimension is the most common length divisible by `parts`, preferring the larger on a tie.
    Vectors that have another length, are null or empty, or contain a null or non-finite value are
    ignored. Duplicate rows are counted separately. Empty input gives empty codebooks.
    """
    if parts < 1 or not 1 <= size <= 256:
        raise ValueError(
            "there must be at least one part, and 1 to 256 entries for each"
        )
    valid_vectors = vectors.select("vec_id", "embedding").where(
        all_finite(col("embedding"))
    )
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common_length = length_counts.where(
        f"length > 0 AND length % {parts} = 0"
    ).agg(F.max(struct("count", "length"))["length"])
    if (dimension := most_common_length.first()[0]) is None:
        return Codebooks(np.zeros((parts, 0, 1), np.int64), scale)

    valid_vectors = valid_vectors.where(F.size("embedding") == dimension)
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .toArrow()
    )
    books = Codebooks(np.zeros((parts, 0, dimension // parts), np.int64), scale)
    books = replace(books, entries=books.cut(seeds["embedding"].combine_chunks()))
    lazy_trees = valid_vectors.select("embedding").mapInArrow(
        partial(_build_cover_trees, books), from_arrow_schema(_TREE_SCHEMA)
    )
    trees = checkpoint(lazy_trees) if rounds > 1 else lazy_trees
    for _ in range(rounds):
        books = replace(books, entries=_lloyd_iteration(trees, books.entries))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Return the rows whose `embedding` is valid for the codebooks, adding `code` and `error`.

    The code has one byte per subvector: the index of the nearest centroid, the lowest on a tie. The
    error is the sum of squared distances to those centroids. Vectors that are null, have another
    length or contain a null or non-finite value are dropped. Duplicate rows are kept and get equal
    codes, and the new columns overwrite any of the same name. Empty input or empty codebooks give
    empty output.
    """

    def encode(embeddings: pa.Array) -> pa.Array:
        codes = np.zeros((len(embeddings), len(books.entries)), np.uint8)
        errors = np.zeros(len(embeddings), np.int64)
        for part, (points, entries) in enumerate(
            zip(books.cut(embeddings), books.entries)
        ):
            tree, order = build_tree(points)
            assignments = tree.assign(entries)
            codes[order, part] = np.repeat(assignments.entries, assignments.sizes)
            errors += squared_distances(points, entries[codes[:, part]])
        columns = [pa.array(map(bytes, codes), pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    is_encodable = is_vector(col("embedding"), books.dimension) & lit(
        books.entries.size > 0
    )
    encoded = vectors.where(is_encodable).select(
        struct("*").alias("row"),
        arrow_udf(encode, "code binary, error long")("embedding").alias("coded"),
    )
    return with_result_columns(
        encoded, code=col("coded.code"), error=col("coded.error")
    )


def _build_cover_trees(
    books: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one cover tree row per subspace for each block of a partition's vectors."""
    for block in _blocks(books.cut(batch["embedding"]) for batch in batches):
        for part, points in enumerate(block):
            arrays = ([array.ravel()] for array in build_tree(points)[0])
            yield pa.record_batch([[part], *arrays], _TREE_SCHEMA.names).cast(
                _TREE_SCHEMA
            )


def _blocks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(array.size for array in buffer) >= _BLOCK_VALUES:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _lloyd_iteration(trees: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Update the centroids. Data collected to the driver scales with codebook size, not row count."""
    partial_sums = trees.mapInArrow(
        partial(_partial_centroid_sums, entries), "cell long, count long, sum long"
    )
    totals = partial_sums.groupBy("cell").sum("count", "sum").toArrow()
    flat_indices, counts, sums = (column.to_numpy() for column in totals)
    new_centroids = entries.copy()
    new_centroids.flat[flat_indices] = sums // counts
    return new_centroids


def _partial_centroid_sums(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(entries)
    sums = np.zeros_like(entries)
    for batch in batches:
        for row, part in enumerate(batch["part"].to_pylist()):
            points, *nodes = (
                batch[name][row].values.to_numpy() for name in CoverTree._fields
            )
            tree = CoverTree(points.reshape(-1, entries.shape[2]), *nodes)
            tree_counts, tree_sums = tree.totals(entries[part])
            counts[part] += tree_counts[:, None]
            sums[part] += tree_sums
    indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": indices, "count": counts.flat[indices], "sum": sums.flat[indices]}
    )
