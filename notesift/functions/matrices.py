"""Conversions between Arrow list arrays and NumPy matrices, and executor-side matrix operations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def row_blocks(
    num_rows: int, width: int, values_per_block: int = 1 << 17
) -> list[slice]:
    """Return row slices of about `values_per_block` values each, to keep temporary arrays small."""
    step = max(1, values_per_block // max(width, 1))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def to_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vectors of length `width`, and those vectors as matrix rows.

    Null values become NaN.
    """
    is_valid = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    valid_vectors = (
        vectors if is_valid.true_count == len(vectors) else vectors.filter(is_valid)
    )
    values = pc.list_flatten(valid_vectors).to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_valid.to_numpy(zero_copy_only=False)), values.reshape(
        -1, width
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. NaN becomes null."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def dot_products(vectors: pa.Array, queries: np.ndarray) -> np.ndarray:
    """Compute each vector-query dot product; NaN on a dimension mismatch or non-finite values."""
    indices, matrix = to_matrix(vectors, queries.shape[1])
    products = np.full((len(vectors), len(queries)), np.nan)
    with np.errstate(invalid="ignore"):
        for block in row_blocks(*matrix.shape):
            products[indices[block]] = matrix[block] @ queries.T
    return np.where(np.isfinite(products), products, np.nan)


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths)


def sum_rows_by_group(
    table: np.ndarray, ids: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows `table[ids]` for each of `num_groups` groups. `group_ids` must be sorted.

    Rows are gathered in blocks, so memory use does not grow with text length. Groups of equal size
    are batched together, so the addition is vectorized over whole rows.
    """
    sums = np.zeros((num_groups, table.shape[1]))
    sizes = np.bincount(group_ids, minlength=num_groups)
    starts = sizes.cumsum() - sizes
    for size in np.unique(sizes):
        groups, offsets = np.flatnonzero(sizes == size), np.arange(size)[:, None]
        for batch in (
            groups[block] for block in row_blocks(len(groups), size * table.shape[1])
        ):
            for row_slice in row_blocks(size, table.shape[1]):
                sums[batch] += table[ids[starts[batch] + offsets[row_slice]]].sum(
                    0, dtype=np.float64
                )
    return sums


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
