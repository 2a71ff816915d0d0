"""Tests for how embeddings are partitioned across tasks during clustering."""

from pyspark.sql.functions import spark_partition_id

from notesift.operators import clustering
from tests.support import values
from tests.test_approximate import (
    check_clusters,
    make_unit_circle_df,
    collect_unit_vectors,
)


def test_oversized_partition_is_repartitioned(spark, monkeypatch):
    df = make_unit_circle_df(
        spark, {"long": [2 * (n % 3) + n / 9_000 for n in range(900)]}
    ).coalesce(1)
    partition_sizes = []
    original_k_means = clustering._k_means

    def spy_k_means(points_df, *args):
        partition_sizes.extend(
            values(points_df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_k_means(points_df, *args)

    monkeypatch.setattr(clustering, "_k_means", spy_k_means)
    monkeypatch.setattr(clustering, "VALUES_PER_TASK", 2 * 200)
    clustered_df = clustering.cluster_sentences(df, clusters=3, dim=2)
    assert check_clusters(clustered_df, collect_unit_vectors(df, 2))[0] == 3
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 250
