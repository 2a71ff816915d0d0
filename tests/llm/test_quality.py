import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr, lit

from notesift.llm.corpus import read_documents, read_labels
from notesift.llm.quality import (
    drop_low_quality,
    fit_log_ratios,
    score_quality,
    select_trusted_documents,
)
from notesift.llm.words import iter_word_blocks
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    assert_preserves_input_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)

NEUTRAL = np.zeros(16)


def reference_counts(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


@given(st.lists(st.text("ab é\n\x0b\x1c ", max_size=8), min_size=1, max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    (block,) = iter_word_blocks(pa.array(["sliced off", *texts])[1:])
    decoded_words = [block.spellings()[word_id].decode() for word_id in block.ids]
    actual = [
        decoded_words[start:end] for start, end in zip(block.bounds, block.bounds[1:])
    ]
    assert actual == [words_of(text) for text in texts]


def test_counts_match_reference(spark):
    rng = random.Random(1)
    passage = generate_text(1, 9)
    rows = [
        *make_edge_case_rows(),
        (1, "a b\n\n \n \na b\na b \n#*$%&|<>@\na b"),
        (2, "ha " * 9),
        (3, f"{passage} {generate_text(2, 42)} {passage}"),
        (4, f"{passage} {generate_text(2, 41)} {passage}"),
        (5, generate_text(3, 19)),
        (6, generate_text(3, 20)),
        *((10 + n, " ".join(rng.choices("ab", k=n))) for n in range(60)),
    ]
    result = rows_of(
        score_quality(documents(spark, rows).withColumn("KEPT", lit(1)), NEUTRAL)
    )
    assert_preserves_input_rows(result, rows)
    for row in result:
        expected = reference_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not row["base_failed"]) and "KEPT" not in row
    kept_by_doc_id = {row["doc_id"]: row["kept"] for row in result}
    assert [kept_by_doc_id[doc_id] for doc_id in (3, 4, 5, 6)] == [
        True,
        False,
        False,
        True,
    ]


def test_log_ratios_match_trusted_and_raw_multinomials(spark):
    trusted_df = documents(spark, [(1, "good")])
    raw_df = documents(spark, [(1, "good"), (2, "bad")])
    ratios = fit_log_ratios(trusted_df, raw_df, prior=1)
    scores = {
        row["text"]: row["log_ratio"] for row in rows_of(score_quality(raw_df, ratios))
    }
    assert scores == pytest.approx({"good": np.log(3 / 2), "bad": np.log(1 / 2)})


def test_log_ratios_match_reference_ngram_counts(spark):
    def hash_ngrams(text: str | None) -> list[int]:
        unigram_hashes = [
            xxhash.xxh3_64_intdigest(word.encode()) for word in words_of(text)
        ]
        bigram_hashes = [
            (a * 0x9E3779B97F4A7C15 + b) % 2**64
            for a, b in zip([1, *unigram_hashes], unigram_hashes)
        ]
        return [value % 1_009 for value in unigram_hashes + bigram_hashes]

    trusted_rows = [(n, generate_text(n, 5 * n)) for n in range(30)]
    raw_rows = [
        *trusted_rows,
        *make_edge_case_rows(),
        *((100 + n, f"{generate_text(n, 20)} {'buy now ' * n}") for n in range(30)),
    ]
    trusted_counts, raw_counts = (
        Counter(b for _, t in rows for b in hash_ngrams(t))
        for rows in (trusted_rows, raw_rows)
    )
    scale = raw_counts.total() / trusted_counts.total()
    ratios = fit_log_ratios(
        documents(spark, trusted_rows),
        documents(spark, raw_rows),
        buckets=1_009,
        prior=2,
    )
    for row in rows_of(score_quality(documents(spark, raw_rows), ratios)):
        ngram_ratios = [
            (trusted_counts[b] * scale + 2) / (raw_counts[b] + 2)
            for b in hash_ngrams(row["text"])
        ]
        assert row["log_ratio"] == pytest.approx(
            sum(map(math.log, ngram_ratios)) / max(len(ngram_ratios), 1)
        )


def test_threshold_is_inclusive_and_columns_are_preserved(spark):
    docs = documents(spark, [(1, generate_text(1, 32))] * 2).withColumn(
        "kept", lit("mine")
    )
    ratios = np.full(16, -0.5)
    assert rows_of(drop_low_quality(docs, ratios, threshold=-0.5)) == rows_of(docs)
    assert drop_low_quality(docs, ratios, threshold=-0.49).isEmpty()


def test_trusts_only_documents_with_consistently_positive_labels(spark):
    labels = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 1), (4, None), (None, 1)]
    docs = documents(spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)])
    trusted_df = select_trusted_documents(
        docs, create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert sorted(row.doc_id for row in trusted_df.collect()) == [1, 4]


def test_predicts_held_out_labels(spark, medium):
    docs = read_documents(spark, medium)
    labels = read_labels(spark, medium)
    ratios = fit_log_ratios(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored_df = score_quality(docs, ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(expr("int(kept)")))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.25


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    empty_df = documents(spark, [])
    ratios = fit_log_ratios(empty_df, empty_df)
    assert not ratios.any() and rows_of(score_quality(empty_df, ratios)) == []
