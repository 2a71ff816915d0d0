"""Tests for the hashing encoder and the zero-shot classifier, which need no labelled examples."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from notesift.functions.text import phrase_tokens
from notesift.inputs import InputTables
from notesift.models.encoders import require_unit_norm
from notesift.models.hashing import HashingEncoder
from notesift.models.prototypes import SelfTrainingConfig, fit_from_label_descriptions
from notesift.operators import enrich
from notesift.operators.filters import filter_similarity
from notesift.queries.enrichment import embed_open_vocabulary
from notesift.queries.models import LABEL_SETS, score_candidate_labels
from notesift.schemas import SENTENCE_KEY, WORD_VECTORS
from notesift.sources.readers import create_local_df
from tests.support import get_physical_plan, values


def make_sentence_df(spark, *texts):
    return create_local_df(spark, zip(texts), "sentence_text string")


def test_dot_products_approximate_cosine_similarity_of_token_counts(spark, small):
    result_df = embed_open_vocabulary(spark, small)
    embeddings = {
        row.sentence_text: row.embedding
        for row in result_df.collect()
        if any(row.embedding)
    }
    assert "Python" not in get_physical_plan(result_df) and len(embeddings) >= 50
    token_counts = [Counter(phrase_tokens(text)) for text in embeddings]
    vocabulary = set().union(*token_counts)
    exact = np.array(
        [[counts[token] for token in vocabulary] for counts in token_counts]
    )
    exact = exact / np.linalg.norm(exact, axis=1)[:, None]
    hashed = np.array([*embeddings.values()])
    assert np.allclose(np.linalg.norm(hashed, axis=1), 1, rtol=0, atol=1e-6)
    assert np.abs(hashed @ hashed.T - exact @ exact.T).mean() < 0.04


def test_embeddings_of_texts_with_tokens_have_unit_norm(spark):
    token_by_hash = {
        int(hashlib.md5(b"%d" % n).hexdigest()[:8], 16) % 768: n for n in range(9_999)
    }
    cancelling_text = f"{token_by_hash[0]} {token_by_hash[1]} - -"
    cases = [cancelling_text, "谢谢 a b a", "A, 谢谢! a b", "x y " * 200_000 + "z"]
    df = make_sentence_df(spark, *cases, "? ! . -", "only three words", None)
    embeddings = np.array(
        values(enrich.embed_sentences(df, HashingEncoder(spark)), "embedding")
    )
    assert np.allclose(np.linalg.norm(embeddings, axis=1), [1, 1, 1, 1, 0, 0, 0])
    assert (
        np.array_equal(embeddings[1], embeddings[2])
        and np.count_nonzero(embeddings[3]) == 3
    )


def test_similarity_filter_matches_out_of_vocabulary_words_with_hashing_encoder(spark):
    encoder = HashingEncoder(spark)
    require_unit_norm(encoder)
    embedded_df = enrich.embed_sentences(
        make_sentence_df(spark, "Zorblat took XK417 twice", "a b c d"), encoder
    )
    matched_df = filter_similarity(embedded_df, "xk417", 0.4, encoder)
    assert values(matched_df, "sentence_text") == ["Zorblat took XK417 twice"]


def test_zero_shot_predictions_agree_with_stored_sentiments_and_subject_keywords(
    spark, medium
):
    history_df = (
        InputTables(spark, medium)
        .history()
        .select(*SENTENCE_KEY, "sentiment", "sentence_text")
    )
    result = (
        score_candidate_labels(spark, medium).join(history_df, SENTENCE_KEY).toPandas()
    )
    assert np.allclose(np.stack(result.scores).sum(axis=1), 1)
    sentiments, subjects = (result[result.label_set == name] for name in LABEL_SETS)
    assert (sentiments.predicted == sentiments.sentiment).mean() > 0.7
    label_by_keyword = dict(
        zip(["loan", "quiz", "surgery", "shift", "password"], LABEL_SETS["subject"])
    )
    tokenized = map(phrase_tokens, subjects.sentence_text)
    expected = [
        {label_by_keyword[word] for word in tokens if word in label_by_keyword}
        for tokens in tokenized
    ]
    hits = [
        {predicted} == labels
        for predicted, labels in zip(subjects.predicted, expected)
        if len(labels) == 1
    ]
    assert np.mean(hits) > 0.8


def test_self_training_learns_out_of_vocabulary_words(spark):
    vectors = [
        ("cat", [1.0, 0.0, 0.0]),
        ("kitten", [0.8, 0.0, 0.6]),
        ("dog", [0.0, 1.0, 0.0]),
    ]
    vectors_df = create_local_df(spark, vectors, WORD_VECTORS)
    corpus_df = make_sentence_df(
        spark, *["the kitten says miau", "the dog says wuff", "the dog"] * 30
    )
    labels = {"feline": "a cat", "dog": None, "bird": "Vogel"}
    test_df = make_sentence_df(spark, "kitten", "Miau", "wuff", "vogel", "", None)

    def fit_and_predict(rounds: int) -> list[str]:
        model = fit_from_label_descriptions(
            corpus_df.repartition(3), labels, vectors_df, SelfTrainingConfig(rounds), 3
        )
        logits = values(
            test_df.select(model.logits(col("sentence_text")).alias("z")), "z"
        )
        return [model.labels[np.argmax(row)] for row in logits]

    assert fit_and_predict(0) == [
        "feline",
        "feline",
        "feline",
        "bird",
        "feline",
        "feline",
    ]
    assert fit_and_predict(2) == ["feline", "feline", "dog", "bird", "dog", "dog"]


@pytest.mark.parametrize("labels", [["one"], ["same", "same"]])
def test_requires_at_least_two_distinct_labels(spark, labels):
    with pytest.raises(ValueError, match="two or more"):
        fit_from_label_descriptions(
            make_sentence_df(spark), labels, create_local_df(spark, [], WORD_VECTORS)
        )
