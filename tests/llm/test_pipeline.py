from collections import Counter

import pytest

import corpus_pipeline
from notesift.llm import recipe
from notesift.llm.tokens import resolve_tokenizer_path
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import count_contiguous_sequences, reference_chunks

# The email address is synthetic, and the texts with '###' are intentionally corrupted.
ROWS = [
    *((*row, None) for row in make_edge_case_rows()),
    *((n, generate_text(n, 300), "ab"[n % 2]) for n in range(40)),
    *((50 + n, generate_text(n, 300).replace(" ", " ### "), "a") for n in range(5)),
    (60, generate_text(1, 300).replace("ka", "KA"), "b"),
    (61, f"{generate_text(61, 300)} ann@mail.test", "b"),
]


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    positive_labels = [(doc_id, 1) for doc_id in (*range(30), 9006)]
    labels = create_local_df(spark, positive_labels, "doc_id long, quality int")
    labels.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline once and return each stage's input rows, followed by the final output."""
    stage_inputs = []
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)

    def capture_input(stage):
        def run(spark, docs, folder):
            assert docs.dtypes == documents(spark, []).dtypes
            stage_inputs.append(rows_of(docs))
            return stage(spark, docs, folder)

        return run

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, corpus_dir)
    return [*stage_inputs, rows_of(result_df)]


def count_dropped_ids(before: list[dict], after: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in before) - Counter(
        row["doc_id"] for row in after
    )


def test_quality_stage_drops_low_quality_and_blank_texts(tables):
    assert count_dropped_ids(*tables[0:2]) == Counter(
        [*range(50, 55), *range(9001, 9006), None]
    )


def test_deduplication_stage_drops_duplicates(tables):
    assert count_dropped_ids(*tables[1:3]) == Counter([60, 9011])


def test_privacy_stage_redacts_only_pii(tables):
    assert len(tables[2]) == len(tables[3])
    changed = [row["text"] for row in tables[3] if row not in tables[2]]
    assert changed == [f"{generate_text(61, 300)} [EMAIL]"]


def test_mixing_stage_computes_targets_from_remaining_documents(tables):
    targets = reference_targets(
        [(row["doc_id"], row["text"], row["source"]) for row in tables[3]]
    )
    for source, target in targets.items():
        sampled_words = sum(
            len(words_of(row["text"])) for row in tables[4] if row["source"] == source
        )
        assert abs(sampled_words - target) <= 0.5


def test_packing_stage_packs_every_mixed_row(tables):
    mixed_rows = [(row["doc_id"], row["text"]) for row in tables[4]]
    expected = reference_chunks(
        mixed_rows, resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), 2048
    )
    assert Counter(tuple(row.values())[:5] for row in tables[5]) == Counter(expected)
    assert count_contiguous_sequences(tables[5], 2048) < len(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
