"""Cluster embeddings to suggest topics that no rule covers yet."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DoubleType

from notesift.functions.columns import array_literal, is_true
from notesift.functions.matrices import to_matrix
from notesift.functions.vectors import is_unit_vector
from notesift.rules.book import RuleBook
from notesift.schemas import EMBEDDING_DIM, SENTENCE_KEY
from notesift.sources.workspace import checkpoint

# K-means holds each task's embeddings in memory as doubles, so this is 80 MB per task.
VALUES_PER_TASK = 10_000_000


def filter_untagged(sentences: DataFrame, topics: RuleBook) -> DataFrame:
    """Return the sentences that match no topic."""
    return sentences.filter(~is_true(topics.matches_any()))


def cluster_sentences(
    sentences: DataFrame, clusters: int = 12, dim: int = EMBEDDING_DIM, seed: int = 42
) -> DataFrame:
    """Return each sentence's k-means `cluster_id` and its `distance` from the cluster centroid.

    Only unit-norm embeddings are clustered. No cluster is empty, so fewer than `clusters` are
    returned only if there are fewer distinct embeddings than that.
    """
    valid_df = sentences.filter(is_unit_vector(col("embedding"), dim))
    points = valid_df.select(*SENTENCE_KEY, "embedding")
    if num_partitions := _get_repartition_count(
        sentences, math.ceil(VALUES_PER_TASK / dim)
    ):
        points = points.repartition(num_partitions, *SENTENCE_KEY)
    assignments, num_clusters = _k_means(checkpoint(points), clusters, seed)
    distance_df = _with_centroid_distance(assignments, dim)
    # With many duplicates, k-means can find too few clusters. Seed the rest from the farthest points.
    for new_id in range(num_clusters, clusters):
        farthest = (
            distance_df.filter(col("distance") > 0).orderBy(desc("distance")).first()
        )
        if farthest is None:
            break
        is_farthest = col("embedding") == array_literal(farthest.embedding, "float")
        cluster_id = when(is_farthest, new_id).otherwise(col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", cluster_id)
        distance_df = _with_centroid_distance(assignments, dim)
    return distance_df.select(*SENTENCE_KEY, "cluster_id", "distance")


def _get_repartition_count(sentences: DataFrame, max_rows: int) -> int | None:
    """Return the target number of partitions, or None if no partition exceeds `max_rows`.

    Spark splits a scan by compressed size, which is a poor estimate of the embeddings per split.
    """
    partition_sizes = sentences.groupBy(spark_partition_id()).count()
    max_size, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    if not total_rows or max_size <= max_rows:
        return None
    parallelism = sentences.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(total_rows / max_rows / parallelism)


def _k_means(points: DataFrame, clusters: int, seed: int) -> tuple[DataFrame, int]:
    """Return the points with a contiguous, zero-based `cluster_id`, and the number of clusters."""
    if clusters == 1 or points.isEmpty():
        return points.withColumn("cluster_id", lit(0)), 1
    features_df = points.withColumn("features", array_to_vector("embedding"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=clusters, seed=seed, tol=0.01, maxIter=50, solver="row").fit(
        features_df
    )
    non_empty_ids = [i for i, size in enumerate(model.summary.clusterSizes) if size]
    cluster_id = (
        array_position(array_literal(non_empty_ids, "int"), col("prediction")) - 1
    )
    assignments = model.transform(features_df).withColumn(
        "cluster_id", cluster_id.cast("int")
    )
    return assignments.drop("features", "prediction"), len(non_empty_ids)


def _with_centroid_distance(assignments: DataFrame, dim: int) -> DataFrame:
    """Add the distance to the exact cluster mean, as k-means centroids lag by one iteration."""
    mean = Summarizer.mean(array_to_vector("embedding"))
    centroid_rows = assignments.groupBy("cluster_id").agg(mean).collect()
    centroids = {cluster_id: vector.toArray() for cluster_id, vector in centroid_rows}

    def compute_distances(embeddings: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        _, points = to_matrix(embeddings, dim)
        distances = np.empty(len(points))
        for cluster_id, centroid in centroids.items():
            mask = cluster_ids.to_numpy() == cluster_id
            distances[mask] = np.linalg.norm(points[mask] - centroid, axis=1)
        return pa.array(distances)

    distance_udf = arrow_udf(compute_distances, DoubleType())
    return assignments.withColumn("distance", distance_udf("embedding", "cluster_id"))
