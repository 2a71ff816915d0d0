"""Test the built-in queries against pure-Python reference implementations."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from notesift.llm import queries, recipe
from notesift.llm.paragraphs import remove_repeated_paragraphs
from notesift.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import documents, rows_of, words_of
from tests.llm.test_licenses import reference_base_names
from tests.llm.test_mixing import assert_meets_targets, reference_targets
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_packing import count_contiguous_sequences, reference_chunks
from tests.llm.test_paragraphs import assert_removes_only_duplicates
from tests.llm.test_privacy import PATTERNS, reference_entities
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeats import reference_passages, reference_removals
from tests.llm.test_sharding import assert_contiguous_slots


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory) -> str:
    """Copy the small dataset, adding one document with null fields and one with empty text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{small}/documents.parquet")
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": -1}, {"doc_id": -2, "text": ""}], docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, extra_docs]), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small}/labels.parquet"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def docs(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(docs) -> dict:
    return {row["doc_id"]: row["text"] for row in docs}


@pytest.fixture
def report(spark, folder, texts):
    """Return a query runner that checks the leading columns and for one row per document."""

    def run_query(query, schema_prefix: str) -> list[dict]:
        result_df = query(spark, folder)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        rows = rows_of(result_df)
        assert sorted(row["doc_id"] for row in rows if not row.get("piece")) == sorted(
            texts
        )
        return rows

    return run_query


def test_quality_verdicts(report, texts):
    rows = report(
        queries.quality_verdicts,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    for row in rows:
        assert reference_counts(texts[row["doc_id"]]).items() <= row.items()
    verdicts = {(row["base_failed"], row["kept"]) for row in rows}
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_license_labels(report, texts):
    rows = report(
        queries.license_labels,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )
    for row in rows:
        n_words, matches = reference_base_names(texts[row["doc_id"]])
        positions = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(positions, default=None)
        last = max(positions, default=None)
        assert [*row.values()][1:6] == [
            n_words,
            len(matches),
            first,
            last,
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(","))
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert any(row["n_base"] for row in rows)


def test_packed_pieces(report, texts):
    rows = report(
        queries.packed_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
    )
    chunks = reference_chunks(
        list(texts.items()), resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), 2048
    )
    expected = [[*fields, zlib.crc32(token_ids)] for *fields, token_ids in chunks]
    assert sorted([*row.values()][:5] for row in rows) == sorted(expected)
    assert (
        count_contiguous_sequences(rows, 2048)
        <= sum(row["length"] for row in rows) / 2048 + 2
    )


def test_simhash_groups(report, texts):
    rows = report(
        queries.simhash_groups, "doc_id bigint, fingerprint string, component_id bigint"
    )
    expected = {
        (i, f"{simhash:016x}", group)
        for i, simhash, group in reference_groups([*texts.items()])
    }
    assert {tuple(row.values()) for row in rows} == expected


def test_source_mix(report, docs):
    rows = report(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    input_rows = [(row["doc_id"], row["text"], row["source"]) for row in docs]
    assert_meets_targets(rows, reference_targets(input_rows))


def test_balanced_shards(report, texts):
    rows = report(
        queries.balanced_shards,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int",
    )
    assert_contiguous_slots(rows)
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
    sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(8)
    ]
    assert all(
        abs(size - sum(sizes) / 8) <= max(row["size"] for row in rows) for size in sizes
    )


def test_paragraph_dedup(spark, report, texts):
    rows = report(
        queries.paragraph_dedup, "doc_id bigint, text string, n_removed bigint"
    )
    lines = [line for row in rows for line in (row["text"] or "").split("\n")]
    paragraphs = [line for line in lines if len(words_of(line)) >= 28]
    assert len(paragraphs) == len(set(paragraphs))
    for row in rows:
        before, after = (
            (text or "").encode() for text in (texts[row["doc_id"]], row["text"])
        )
        assert len(before) - len(after) == row["n_removed"]
        assert all(kept_doc_id <= row["doc_id"] for kept_doc_id in row["kept_in"])
    deduped = rows_of(remove_repeated_paragraphs(documents(spark, texts.items())))
    assert_removes_only_duplicates(deduped)
    assert {r["doc_id"]: r["text"] for r in rows} == {
        r["doc_id"]: r["kept_text"] for r in deduped
    }


def test_personal_data(report, texts):
    rows = report(
        queries.personal_data,
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string",
    )
    for row in rows:
        entities = reference_entities(texts[row["doc_id"]])
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in entities
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].startswith(expected_spans)
        assert all(row[f"n_{kind}"] == expected_spans.count(kind) for kind in PATTERNS)
    assert any(row["spans"] for row in rows)


def test_repeated_bytes(report, texts):
    rows = report(
        queries.repeated_bytes,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    expected = reference_removals(list(texts.values()), 400)
    passages = reference_passages(list(texts.values()), 50)
    for doc_id, *actual, n_passage_words, has_repeats in (row.values() for row in rows):
        size, (spans, kept_bytes) = (
            len((texts[doc_id] or "").encode()),
            expected[texts[doc_id]],
        )
        assert actual == [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert n_passage_words == sum(
            end - start for start, end in passages[texts[doc_id]]
        )
        assert has_repeats == bool(spans or n_passage_words)
