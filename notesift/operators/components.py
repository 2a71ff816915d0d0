"""Connected components of a graph with integer node ids.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) alternate until every component is a star rooted at its smallest node. The number of
iterations is logarithmic in the path length, and the number of edges never grows. Each step is a
min aggregation and a join, so no task collects all neighbours of a high-degree node. After each
iteration, edges are also merged locally within each partition, which speeds up convergence. The
number of partitions is based on the remaining edge count.

Within this module, an edge always points from `node` to a smaller `parent`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

_EDGES_PER_BLOCK = 2_000_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, task_edges: int = 250_000
) -> DataFrame:
    """Return (node, parent) for each non-root node. The parent is its component's smallest node."""
    current_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).cast("bigint").alias("node"),
        least(src_col, dst_col).cast("bigint").alias("parent"),
    )
    current_edges = materialized = materialize(current_edges)
    while True:
        num_tasks = (
            math.ceil(materialized.count() / min(task_edges, _EDGES_PER_BLOCK)) or 1
        )
        merged = current_edges.coalesce(num_tasks).mapInArrow(
            _merge_blocks, "node long, parent long"
        )
        materialized = materialize(merged)
        if num_tasks == 1 or _is_star_forest(materialized):
            return materialized
        current_edges = _small_star(_large_star(materialized)).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(
        edges, grandparents, ["parent"], "left", spread_by=["node"]
    ).select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return lookup_join(
        edges, _get_min_parents(edges), ["node"], spread_by=["parent"]
    ).select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 AND degree > 1").isEmpty()


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_BLOCK:
            yield build_star_forest(np.hstack(block))
            block, num_edges = [], 0
    if block:
        yield build_star_forest(np.hstack(block))


def build_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) array of edges to a star forest with the same connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
