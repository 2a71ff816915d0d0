import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from notesift.llm import cover_tree, queries
from notesift.llm.cover_tree import build_tree, squared_distances
from notesift.llm.vector_codes import encode_vectors, fit_codebooks
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    NO_BROADCAST_SETTINGS,
    assert_equals_sql,
    rows_of,
)

INVALID_VECTORS = [
    None,
    [],
    [0.5] * 7,
    [0.5] * 12,
    [None, *[0.5] * 7],
    [math.nan] * 8,
    [-math.inf] * 8,
]


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(
    vectors: np.ndarray, n_subspaces: int, n_centroids: int, n_iterations: int
):
    """Return codebooks, codes and errors from brute-force k-means on vectors sorted by ID."""
    codebooks, codes, errors = [], [], 0
    for points in np.split(np.floor(vectors * 256).astype(int), n_subspaces, axis=1):
        centroids = points[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codebooks.append(centroids)
        codes.append(pairwise_squared_distances(points, centroids).argmin(axis=1))
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
    return (
        np.array(codebooks),
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
    )


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    return vectors_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "code", "coded")}
    )


def point_sets(max_points: int):
    shapes = st.tuples(st.integers(1, max_points), st.just(3))
    return arrays(np.int64, shapes, elements=st.integers(-5, 5))


@settings(deadline=None)
@given(point_sets(300), point_sets(12), st.sampled_from([1, 10**8]))
def test_tree_assignment_matches_brute_force(points, centroids, magnitude):
    points, centroids = (
        points * magnitude + np.arange(len(points))[:, None] % 3,
        centroids * magnitude,
    )
    tree, order = build_tree(points)
    runs = tree.assign(centroids)
    nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
    assert np.array_equal(np.repeat(runs.entries, runs.sizes), nearest[order])
    counts, sums = tree.totals(centroids)
    assert counts.tolist() == [
        (nearest == index).sum() for index in range(len(centroids))
    ]
    assert np.array_equal(
        sums, [points[nearest == n].sum(axis=0) for n in range(len(centroids))]
    )


@pytest.mark.parametrize("width", [1, 4, 200])
def test_node_points_are_covered_by_radius_and_partitioned_by_children(width):
    tree, _ = build_tree(np.random.default_rng(0).integers(-99, 99, (2_000, width)))
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        node_points = tree.points[start : start + size]
        assert (
            math.sqrt(pairwise_squared_distances(node_points, node_points[:1]).max())
            == tree.radii[node]
        )
        children = slice(*tree.children[node : node + 2])
        if tree.sizes[children].size:
            assert [*tree.starts[children], start + size] == [
                *np.cumsum([start, *tree.sizes[children]])
            ]


def test_clustered_points_are_assigned_by_whole_subtrees(monkeypatch):
    rng = np.random.default_rng(1)
    comparison_counts = []
    centroids = rng.integers(-2_000, 2_000, (64, 4))
    tree, _ = build_tree(
        np.repeat(centroids, 300, axis=0) + rng.integers(-20, 20, (19_200, 4))
    )

    def spy_squared_distances(left, right):
        comparison_counts.append(len(left))
        return squared_distances(left, right)

    monkeypatch.setattr(cover_tree, "squared_distances", spy_squared_distances)
    assert len(tree.assign(centroids).starts) < 500
    assert sum(comparison_counts) < 19_200


@pytest.mark.parametrize(("partitions", "rounds"), [(1, 0), (1, 1), (5, 3)])
def test_codes_match_reference_lloyd_regardless_of_partitioning(
    spark, configure, partitions, rounds
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    vectors = np.random.default_rng(2).normal(0, 0.03, (900, 8)).astype(np.float32)
    vectors[::3] = vectors[1]
    ids = [*range(880), *[880] * 10, *[None] * 10]
    rows = [
        *zip(ids, vectors.tolist()),
        *((-1 - n, invalid) for n, invalid in enumerate(INVALID_VECTORS)),
    ]
    vectors_df = table(spark, rows[::-1]).repartition(partitions)

    codebooks = fit_codebooks(vectors_df, parts=4, size=16, rounds=rounds)
    centroids, codes, errors = reference_lloyd(vectors, 4, 16, rounds)
    assert np.array_equal(codebooks.entries, centroids)
    result = rows_of(encode_vectors(vectors_df, codebooks))
    actual = [(row["vec_id"], row["code"], row["error"]) for row in result]
    assert sorted(actual, key=str) == sorted(zip(ids, codes, errors), key=str)
    assert all(
        row[name] == name for row in result for name in (*CONFLICTING_COLUMNS, "coded")
    )


def test_fewer_vectors_than_centroids_decode_within_half_quantization_step(spark):
    vectors = np.random.default_rng(3).normal(0, 1, (5, 8)).astype(np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    codebooks = fit_codebooks(vectors_df, parts=2)
    assert codebooks.entries.shape == (2, 5, 4)
    encoded_df = encode_vectors(vectors_df, codebooks)
    for row in rows_of(encoded_df.withColumn("decoded", codebooks.decode(col("code")))):
        assert row["error"] == 0
        assert np.allclose(row["decoded"], row["embedding"], rtol=0, atol=0.5 / 256)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, []), (3, [math.nan] * 16)]])
def test_input_without_valid_vectors_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows)
    assert rows_of(encode_vectors(vectors_df, fit_codebooks(vectors_df))) == []


def test_rejects_values_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(table(spark, [(1, [3e38] * 16)]))


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_SETTINGS])
def test_report_matches_reference_sql(spark, configure, small, tmp_path, session):
    configure(session)
    base_table = pq.read_table(f"{small}/embeddings.parquet")
    extra_rows = [
        {"vec_id": -1},
        {"vec_id": -2, "embedding": [math.nan] * 64, "label": 1},
    ]
    extra_rows += [
        {"vec_id": 10**6 + n, "embedding": [0.01 * n] * 64} for n in range(3)
    ]
    combined_table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(extra_rows, base_table.schema)]
    )
    pq.write_table(combined_table, tmp_path / "embeddings.parquet")
    report_df = queries.vector_codes(spark, str(tmp_path))
    assert report_df.count() == base_table.num_rows + 3
    assert_equals_sql(report_df, queries.VECTOR_CODES_SQL, str(tmp_path), "embeddings")
