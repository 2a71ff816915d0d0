"""Tests that compare approximate results with exact, brute-force baselines."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    sort_array,
)

from notesift.inputs import InputTables
from notesift.operators import neighbours, similarity, topic_reports
from notesift.operators.clustering import cluster_sentences
from notesift.operators.neighbours import find_similar_sentences
from notesift.queries import similarity as queries
from notesift.queries.topics import approx_topic_reach, tag_topics
from notesift.schemas import SENTENCE_KEY, TAGGED
from notesift.skew import get_max_row_per_key
from tests.support import make_df, sentence, values


def collect_unit_vectors(df, dim=384) -> dict[tuple, np.ndarray]:
    records = df.select(*SENTENCE_KEY, "embedding").collect()
    vectors = {row[:3]: np.array(row.embedding or [], float) for row in records}
    return {
        k: v
        for k, v in vectors.items()
        if len(v) == dim and abs(np.linalg.norm(v) - 1) <= 1e-5
    }


def make_unit_circle_df(spark, angles: dict[str, list[float]]):
    """Build sentences with 2D unit embeddings at each document's angles, plus invalid rows."""
    records = [
        sentence(source_id, pos, embedding=[math.cos(angle), math.sin(angle)])
        for source_id, doc_angles in angles.items()
        for pos, angle in enumerate(doc_angles)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [2.0, 0.0],
        [math.nan, 1.0],
        [None, 1.0],
        [1.0],
    ]
    records += [
        sentence("odd", pos, embedding=vector)
        for pos, vector in enumerate(invalid_vectors)
    ]
    return make_df(spark, TAGGED, records)


def check_neighbour_score_ratio(query_df, corpus_df, dim=384, **options) -> float:
    """Validate a neighbour search and return the ratio of its total score to the exact top 5's."""
    matches = (
        find_similar_sentences(query_df, corpus_df, dim=dim, **options)
        .orderBy("rank")
        .collect()
    )
    query_vectors = collect_unit_vectors(query_df, dim)
    corpus_vectors = collect_unit_vectors(corpus_df, dim)
    matches_by_key = {key: [] for key in query_vectors}
    for match in matches:
        matches_by_key[match[:3]].append(match)
    matrix = np.stack(list(corpus_vectors.values()))
    exact_total = 0
    for key, vector in query_vectors.items():
        other_doc_mask = [corpus_key[:2] != key[:2] for corpus_key in corpus_vectors]
        top_scores = np.sort((matrix @ vector)[other_doc_mask])[-5:]
        query_matches = matches_by_key[key]
        assert [match.rank for match in query_matches] == list(
            range(1, len(top_scores) + 1)
        )
        assert len(
            {match[4:7] for match in query_matches if match[4:6] != key[:2]}
        ) == len(top_scores)
        scores = [match.score for match in query_matches]
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [corpus_vectors[match[4:7]] @ vector for match in query_matches], abs=1e-12
        )
        exact_total += top_scores.sum()
    return sum(match.score for match in matches) / exact_total


@pytest.mark.parametrize(
    "options",
    [
        pytest.param({}, id="one layer"),
        pytest.param({"fanout": 8, "cell_rows": 32, "tile_rows": 100}, id="two layers"),
        pytest.param({"fanout": 5, "cell_rows": 16}, id="three layers"),
    ],
)
def test_neighbour_search_is_near_optimal_at_each_index_depth(spark, medium, options):
    inputs = InputTables(spark, medium)
    query_df = get_max_row_per_key(inputs.table("sentence_batch"), SENTENCE_KEY)
    assert check_neighbour_score_ratio(query_df, inputs.history(), **options) > 0.95


def test_neighbour_search_handles_duplicates_and_large_documents(spark):
    angles = {"huge": np.linspace(0, 0.1, 600).tolist(), "echo": [1.0] * 300}
    angles |= {f"mailing{n}": [1.0] for n in range(300)}
    query_df = make_unit_circle_df(
        spark, {"huge": [0.0, 0.05], "echo": [1.0], "fresh": [1.0, 0.02]}
    )
    options = {"dim": 2, "cell_rows": 16, "tile_rows": 10}
    assert check_neighbour_score_ratio(
        query_df, make_unit_circle_df(spark, angles), **options
    ) == pytest.approx(1)


def test_neighbour_search_returns_all_candidates_when_fewer_than_five(spark):
    corpus_df = make_unit_circle_df(spark, {"a": [0.1] * 30, "b": [0.2, 0.3]})
    assert check_neighbour_score_ratio(corpus_df, corpus_df, dim=2) == pytest.approx(1)


def check_clusters(clustered_df, vectors) -> tuple[int, float]:
    """Validate a clustering and return the cluster count and within-cluster sum of squares."""
    assignments = clustered_df.collect()
    assert sorted(row[:3] for row in assignments) == sorted(vectors)
    points = np.stack([vectors[row[:3]] for row in assignments])
    ids = np.array([r[3] for r in assignments])
    assert set(ids) == set(range(ids.max() + 1))
    centroids = np.stack(
        [points[ids == cluster_id].mean(axis=0) for cluster_id in range(ids.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), ids]
    assert np.allclose(
        [row.distance for row in assignments], assigned_distances, rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    return len(centroids), (assigned_distances**2).sum()


def test_untagged_sentences_form_twelve_compact_clusters(spark, medium):
    untagged_df = tag_topics(spark, medium).filter("size(topics) = 0")
    history_df = InputTables(spark, medium).history()
    vectors = collect_unit_vectors(
        history_df.join(untagged_df, SENTENCE_KEY, "left_semi")
    )
    num_clusters, inertia = check_clusters(
        queries.cluster_untagged_sentences(spark, medium), vectors
    )
    points = np.stack(list(vectors.values()))
    assert num_clusters == 12
    assert inertia < 0.8 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 2, 12, 14])
def test_duplicate_embeddings_do_not_produce_empty_clusters(spark, distinct):
    angles = [2.0 / 3**n for n in range(distinct)]
    df = make_unit_circle_df(spark, {"varied": angles, "copies": angles[:2] * 200})
    num_clusters, _ = check_clusters(
        cluster_sentences(df, dim=2), collect_unit_vectors(df, 2)
    )
    assert num_clusters == min(distinct, 12)


def test_quantile_rank_error_is_within_half_a_percent(spark, medium):
    inputs = InputTables(spark, medium)
    scored_df = similarity.score_phrases(inputs.history(), inputs.active_topics())
    exact_scores = dict(
        scored_df.groupBy("phrase").agg(sort_array(collect_list("score"))).collect()
    )
    estimates = queries.approx_similarity_quantiles(spark, medium).collect()
    assert len(estimates) == 4 * len(exact_scores)
    for phrase, pct, n, threshold in estimates:
        min_rank = math.floor(n * (pct - 0.5) / 100)
        max_rank = math.ceil(n * (pct + 0.5) / 100)
        assert n == len(exact_scores[phrase])
        assert (
            exact_scores[phrase][min_rank - 1]
            <= threshold
            <= exact_scores[phrase][max_rank - 1]
        )


def test_reach_estimate_is_within_five_percent(spark):
    tagged_df = spark.range(300_000).selectExpr(
        "if(id % 7 = 0, 'EMAIL', 'MENTOR') AS source",
        "string(id div 2) AS source_id",
        "CASE WHEN id < 9 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id % 50000 END AS pidm",
        "make_timestamp_ntz(2023, 1 + id div 100000, 1, 0, 0, 0) AS createdatetime",
        "if(id < 9, array('RARE', 'WIDE'), array('WIDE')) AS topics",
    )
    exact_df = (
        tagged_df.withColumn("topic", explode("topics"))
        .withColumn(
            "period", expr("explode(array(left(string(createdatetime), 7), 'all'))")
        )
        .groupBy("topic", "period")
        .agg(count("*"), count_distinct("pidm"), count_distinct("source", "source_id"))
    )
    estimates = sorted(topic_reports.estimate_reach(tagged_df).collect())
    for estimate, expected in zip(estimates, sorted(exact_df.collect()), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_approx_topic_reach_is_close_to_exact_counts(spark, small):
    students_df = InputTables(spark, small).history().select(*SENTENCE_KEY, "pidm")
    tagged_df = tag_topics(spark, small).select(
        *SENTENCE_KEY, explode("topics").alias("topic")
    )
    exact_df = (
        tagged_df.join(students_df, SENTENCE_KEY)
        .groupBy("topic")
        .agg(count("*"), count_distinct("pidm"), count_distinct("source", "source_id"))
    )
    estimates_df = (
        approx_topic_reach(spark, small).filter("period = 'all'").drop("period")
    )
    for estimate, expected in zip(
        sorted(estimates_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_cosine_score_normalizes_query_and_rejects_zero_vectors(spark, compass):
    df = make_df(
        spark, TAGGED, [sentence(embedding=e) for e in ([2.0, 0.0], [0.0, 0.0], [1.0])]
    )
    assert values(similarity.add_cosine_score(df, [5, 0]), "score") == [2, 0, None]
    for query in ([0, 0], "south"):
        with pytest.raises(ValueError, match="zero"):
            similarity.add_cosine_score(df, query, compass)


def test_two_layer_cell_assignment_does_not_shuffle_embeddings(spark, monkeypatch):
    angles = {f"d{n}": [n / 100] for n in range(600)} | {
        f"mailing{n}": [6.1] for n in range(30)
    }
    corpus_df = make_unit_circle_df(spark, angles)
    ranked_counts = []
    tiled_counts = []
    original_top_per_group = neighbours.top_per_group
    original_in_tiles = neighbours._in_tiles

    def spy_top_per_group(df, *args):
        ranked_counts.append(df.count())
        return original_top_per_group(df, *args)

    def spy_in_tiles(left_df, right_df, *args):
        tiled_counts.append(right_df.count())
        return original_in_tiles(left_df, right_df, *args)

    monkeypatch.setattr(neighbours, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(neighbours, "_in_tiles", spy_in_tiles)
    query_df = make_unit_circle_df(spark, {"fresh": [0.333, 2.001, 6.1]})
    assert check_neighbour_score_ratio(
        query_df, corpus_df, dim=2, fanout=6, cell_rows=16
    ) == pytest.approx(1)
    assert ranked_counts == [30, 30] and tiled_counts == [610]


def test_pivots_and_duplicates_fall_back_to_join_above_broadcast_limit(
    spark, monkeypatch
):
    angles = {f"d{n}": [n / 100] for n in range(600)} | {
        f"mailing{n}": [6.1] for n in range(30)
    }
    corpus_df = make_unit_circle_df(spark, angles)
    query_df = make_unit_circle_df(spark, {"fresh": [0.333, 2.001, 5.508]})
    options = {"dim": 2, "fanout": 6, "cell_rows": 16, "tile_rows": 50}
    broadcast_rows = sorted(
        find_similar_sentences(query_df, corpus_df, **options).collect()
    )
    monkeypatch.setattr(neighbours, "keys_fit_broadcast", lambda keys: False)
    joined_df = find_similar_sentences(
        query_df, corpus_df, max_broadcast_bytes=0, **options
    )
    assert sorted(joined_df.collect()) == broadcast_rows
