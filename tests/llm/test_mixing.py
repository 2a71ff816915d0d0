from collections import Counter

import pytest

from notesift.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    assert_preserves_input_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)

ROWS = [
    *((*row, "hot") for row in make_edge_case_rows()),
    *((n, generate_text(n, 50 + n % 7), "hot") for n in range(300)),
    *((1000 + n, generate_text(n, 400), ("Z", "é", None)[n % 3]) for n in range(90)),
    *[(2000, generate_text(5, 30), "tiny")] * 3,
    (2001, None, "wordless"),
]


def reference_targets(rows: list[tuple]) -> dict:
    """Allocate words to sources by weight, redistributing the excess until none exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list[dict], targets: dict) -> None:
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        size = sum(row["size"] for row in source_rows)
        epochs = round(target) // max(size, 1)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        assert sum(row["taken"] % max(row["size"], 1) > 0 for row in source_rows) <= 1
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (size, pytest.approx(target))
            assert (
                epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
            )


def count_taken_by_document(plan: list[dict]) -> Counter:
    return Counter((row["doc_id"], row["size"], row["taken"]) for row in plan)


@pytest.fixture(scope="module")
def plan(spark):
    docs = documents(spark, ROWS)
    return rows_of(plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))))


def test_every_source_meets_target_word_count(plan):
    assert_preserves_input_rows(plan, ROWS)
    assert all(row["size"] == len(words_of(row["text"])) for row in plan)
    assert_meets_targets(plan, reference_targets(ROWS))


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, configure, plan):
    configure({"spark.sql.shuffle.partitions": "3"})
    docs = documents(spark, ROWS[::-1], partitions=1)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    assert count_taken_by_document(
        rows_of(plan_mix(docs, weights))
    ) == count_taken_by_document(plan)
    assert count_taken_by_document(
        rows_of(plan_mix(docs, weights, seed=1))
    ) != count_taken_by_document(plan)


def test_mixed_word_counts_match_plan(spark, plan):
    docs = documents(spark, ROWS)
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert mixed_df.dtypes == docs.dtypes
    planned, actual = Counter(), Counter()
    for row in plan:
        planned[row["doc_id"]] += row["taken"]
    for row in rows_of(mixed_df):
        actual[row["doc_id"]] += len(words_of(row["text"]))
        assert row["n_chars"] == len(row["text"])
        assert any(
            i == row["doc_id"] and (t or "").startswith(row["text"]) for i, t, _ in ROWS
        )
    assert actual == planned


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = documents(
        spark, [(n, "two words", source) for n, source in enumerate("aabbcd")]
    )
    weights = create_local_df(
        spark, [("a", 1), ("c", 0), ("d", None)], "source string, weight int"
    )
    plan = rows_of(plan_mix(docs, weights, share=0.5))
    assert sorted(row["taken"] for row in plan if row["source"] == "a") == [2, 4]
    assert not any(row["taken"] for row in plan if row["source"] != "a")


def test_meets_targets_with_high_source_cardinality(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id * id % 23)) AS text",
        "hex(id * 7) AS source",
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3))).toPandas()
    targets = plan.source.map(
        reference_targets(list(zip(plan.doc_id, plan.text, plan.source)))
    )
    assert len(plan) == 200_000 and (plan.target - targets).abs().max() < 1e-6
    assert (plan.taken - targets).abs().max() <= 0.5


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows_of(plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))) == []
