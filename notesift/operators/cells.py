"""Partition embeddings into cells so that similarity filters can prune whole partitions.

A cell holds the embeddings that share a nearest centroid and fall in the same similarity band. It
records its `radius` (the largest norm in the cell) and its members' minimum and maximum dot product
with *every* centroid. Each centroid then gives an upper bound on all scores in the cell, and the
tightest bound is used. Bounds are computed over all rows, so the choice of centroids never changes
query results.

In hundreds of dimensions, a bound is tight only for a phrase close to a centroid. Phrases used in
rules should therefore be included as centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from notesift.functions.matrices import dot_products, to_matrix, normalize_rows
from notesift.functions.vectors import is_unit_vector
from notesift.rules.tree import Leaf
from notesift.schemas import CELL
from notesift.sources.workspace import checkpoint

# Reserved cell ids for invalid embeddings (no score), zero vectors, and vectors with norm above 1.
DAMAGED, ZERO, OVERSIZED = -1, -2, -3

_NUM_BANDS = 8
# Pad the bounds so that rounding error may keep an extra cell but never prunes a matching one.
_TOLERANCE = 1e-6


def fit_centroids(
    sentences: DataFrame, k: int, dim: int, sample_size: int = 20_000, seed: int = 42
) -> np.ndarray:
    """Fit up to `k` unit-norm centroids by running k-means on about `sample_size` embeddings."""
    fraction = min(1.0, sample_size / max(sentences.count(), 1))
    sample = sentences.select("embedding").sample(fraction, seed)
    valid_df = sample.filter(is_unit_vector(col("embedding"), dim))
    points = checkpoint(valid_df.select(array_to_vector("embedding").alias("features")))
    if k < 2 or points.isEmpty():
        return np.eye(1, dim)
    model = KMeans(k=k, seed=seed, maxIter=8, initMode="random", solver="row").fit(
        points
    )
    return normalize_rows(np.array(model.clusterCenters()))


def assign_cell(embedding: Column, centroids: np.ndarray) -> Column:
    """Return the cell id of an embedding. The result is never null."""

    def compute_cell_ids(embeddings: pa.Array) -> pa.Array:
        dots, norms = _compute_dots_and_norms(embeddings, centroids)
        dots = np.nan_to_num(dots)
        bands = np.clip(dots.max(axis=1) * _NUM_BANDS, 0, _NUM_BANDS - 1).astype(int)
        special_cases = [np.isnan(norms), norms == 0, norms > 1.01]
        cell_ids = dots.argmax(axis=1) * _NUM_BANDS + bands
        return pa.array(
            np.select(special_cases, [DAMAGED, ZERO, OVERSIZED], cell_ids), pa.int32()
        )

    return arrow_udf(compute_cell_ids, "int")(embedding)


@dataclass(frozen=True, eq=False)
class CellBounds:
    """Per-cell statistics: the radius and the min/max dot product with each centroid."""

    centres: np.ndarray
    cells: np.ndarray
    radii: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def measure(cls, sentences: DataFrame, centroids: np.ndarray) -> "CellBounds":
        """Compute bounds over all rows, grouped by `CELL`. Collects a row per cell and centroid."""

        def batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch[CELL].to_numpy()
                dots, norms = _compute_dots_and_norms(batch["embedding"], centroids)
                for cell in np.unique(cells):
                    mask = cells == cell
                    ranges = dots[mask].min(axis=0), dots[mask].max(axis=0)
                    cols = np.broadcast_arrays(
                        cell, range(len(centroids)), norms[mask].max(), *ranges
                    )
                    yield pa.record_batch(
                        list(cols), ["cell", "centre", "radius", "low", "high"]
                    )

        stats = (
            sentences.filter(col(CELL) != DAMAGED)
            .select(CELL, "embedding")
            .mapInArrow(
                batch_stats,
                "cell int, centre long, radius double, low double, high double",
            )
            .groupBy("cell", "centre")
            .agg(F.max("radius"), F.min("low"), F.max("high"))
            .toArrow()
            .sort_by([("cell", "ascending"), ("centre", "ascending")])
        )
        cells, _, radii, lows, highs = (
            c.to_numpy().reshape(-1, len(centroids)) for c in stats
        )
        return cls(centroids, cells[:, 0], radii[:, 0], lows, highs)

    def possible_cells(
        self, leaf: Leaf, negated: bool, vector: np.ndarray
    ) -> list[int]:
        """Return the cells that may contain a match for a Similarity leaf or its negation."""
        if not len(self.cells):
            return []
        sign = 1 if (leaf.operator == "greater") != negated else -1
        may_match = self.highest_scores(sign * vector) >= sign * leaf.value.threshold
        return self.cells[may_match].tolist()

    def highest_scores(self, vector: np.ndarray) -> np.ndarray:
        """Return, for each cell, an upper bound on its members' dot products with `vector`.

        A member's component parallel to a centroid lies within the recorded range, and its
        orthogonal component is limited by the radius. The bound is attained at the feasible point
        closest in direction to `vector`.
        """
        vector_norm = np.linalg.norm(vector)
        radii = self.radii[:, None]
        cos = self.centres @ vector / vector_norm
        sin = np.sqrt(np.maximum(1 - cos**2, 0))
        projection = np.clip(cos * radii, self.lows, self.highs)
        bounds = cos * projection + sin * np.sqrt(
            np.maximum(radii**2 - projection**2, 0)
        )
        return vector_norm * (bounds + _TOLERANCE * radii).min(axis=1)


def _compute_dots_and_norms(
    embeddings: pa.Array, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each embedding's dot products with the centroids and its norm, or NaN if invalid."""
    row_indices, matrix = to_matrix(embeddings, centroids.shape[1])
    norms = np.full(len(embeddings), np.nan)
    norms[row_indices] = np.sqrt(
        np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
    )
    return dot_products(embeddings, centroids), np.where(
        np.isfinite(norms), norms, np.nan
    )
