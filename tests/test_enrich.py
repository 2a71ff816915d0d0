import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from notesift.inputs import InputTables
from notesift.models.encoders import BatchEncoder, WordVectorEncoder, require_unit_norm
from notesift.models.suite import (
    TextModels,
    make_pretrained_model,
    make_zero_shot_model,
)
from notesift.operators import enrich
from notesift.operators.tagging import tag_topics
from notesift.queries import enrichment as queries
from notesift.queries.text import segment_notes
from notesift.schemas import (
    ENRICHED,
    PARSED,
    ROLES,
    SENTENCE,
    SENTENCE_KEY,
    WORD_VECTORS,
)
from notesift.sources.readers import create_local_df
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
    sentence,
    values,
)


def sentences(spark, texts):
    return make_df(
        spark, SENTENCE, [sentence("d", pos, text) for pos, text in enumerate(texts)]
    )


def test_extracts_roles_from_simple_sentence(spark):
    parsed_df = enrich.annotate_tokens(
        sentences(spark, ["She gave him books at school."])
    )
    assert rows(enrich.extract_roles(parsed_df), *ROLES) == [
        (["She"], ["give"], ["books"], ["at", "school"], ["him"], ["at"])
    ]
    assert values(enrich.extract_roles(parsed_df, stopwords=["AT"]), ROLES[-1]) == [[]]


def test_extracts_all_roles_from_long_run_on_sentence(spark):
    parsed_df = enrich.annotate_tokens(
        sentences(spark, ["she paid the bill for Ann and " * 20_000])
    )
    roles = enrich.extract_roles(parsed_df).select("lemma", "goal").first()
    assert tuple(roles) == (["pay"] * 20_000, ["for", "Ann"] * 20_000)


def test_parser_resolves_long_distance_dependencies(spark):
    text = f"She paid the bill {'very ' * 500}for Ann"
    parsed_df = enrich.annotate_tokens(
        sentences(spark, [text, "He left. For Ann", None]).coalesce(1)
    )
    assert values(enrich.extract_roles(parsed_df), "goal") == [["for", "Ann"], [], []]


def test_parser_skips_long_modifier_sequences_without_python_udfs(spark):
    adjectives, adverbs = "big " * 50, "often " * 50
    cases = {
        f"She paid the {adjectives}bill": ("bill", "dobj", "paid"),
        f"She waited for the very {adjectives}bill": ("bill", "pobj", "for"),
        f"They {adverbs}pay": ("They", "nsubj", "pay"),
        f"Ann, the {adjectives}student, paid": ("Ann", "nsubj", "paid"),
        f"The exam was {adverbs}moved": ("exam", "nsubjpass", "moved"),
        f"He left and they {'very ' * 100_000}soon paid": ("very", "advmod", "paid"),
    }
    parsed_df = enrich.annotate_tokens(sentences(spark, cases))
    assert not any(
        node in get_physical_plan(parsed_df) for node in ("Python", "Exchange")
    )
    for (word, *expected), tokens in zip(
        cases.values(), parsed_df.toArrow()["tokens"].to_pylist()
    ):
        token = next(token for token in tokens if token["text"] == word)
        assert [token["dep"], tokens[token["head"]]["text"]] == expected


def test_every_note_token_reaches_a_dependency_root(spark, small):
    tokens = queries.annotate_tokens(spark, small).collect()
    start_offsets = [idx for idx, token in enumerate(tokens) if token.i == 0]
    parses = [
        tokens[start:end]
        for start, end in zip(start_offsets, [*start_offsets[1:], None])
    ]
    texts = values(segment_notes(spark, small), "sentence_text")
    reconstructed_texts = ("".join(token.text for token in parse) for parse in parses)
    assert sorted(reconstructed_texts) == sorted(
        text.replace(" ", "") for text in texts
    )
    assert all((token.dep == "ROOT") == (token["head"] == token.i) for token in tokens)
    for parse in parses:
        frontier = set(range(len(parse)))
        for _ in parse:
            frontier = {parse[idx]["head"] for idx in frontier}
        assert {parse[idx].dep for idx in frontier} == {"ROOT"}
        assert len(frontier) == 1 + sum(token.text in ".!?;" for token in parse[:-1])


def test_queries_use_injected_models(spark, small):
    def load_parser():
        return lambda texts: [
            [(0, text, text, "X", "ROOT", 0, False)] for text in texts
        ]

    def load_positive_scorer():
        return lambda pairs: [
            float("very positive" in hypothesis) for _, hypothesis in pairs
        ]

    models = TextModels(
        make_zero_shot_model(load_positive_scorer),
        parser=make_pretrained_model("tokens", load_parser),
    )
    assert set(values(queries.annotate_tokens(spark, small, models=models), "pos")) == {
        "X"
    }
    custom_df = queries.zero_shot_sentiment(spark, small, models=models)
    assert set(values(custom_df, "sentiment")) == {"very positive"}
    default_rows = queries.zero_shot_sentiment(spark, small).collect()
    assert (
        len(default_rows) == custom_df.count()
        and len({row.sentiment for row in default_rows}) > 1
    )
    for row in default_rows:
        assert row.score == max(row.scores) and math.isclose(sum(row.scores), 1)


def test_heads_are_resolved_by_token_id_not_array_position(spark):
    tokens = [
        (4, "We", "we", "PRON", "nsubj", 9, False),
        (9, "met", "meet", "VERB", "ROOT", 9, False),
    ]
    parsed_df = make_df(
        spark, PARSED, [{"tokens": tokens}, {"tokens": tokens[:1]}, {"tokens": None}]
    )
    assert values(enrich.extract_roles(parsed_df.coalesce(1)), "lemma") == [
        ["meet"],
        [],
        [],
    ]


def test_built_in_parser_finds_verbs_with_subjects(spark):
    cases = {
        "I can't pay the bill": ["pay"],
        "We don’t owe anything": ["owe"],
        "The student finally dropped the course. He applied again": ["drop", "apply"],
        "Dana withdrew because she needs a break": ["withdraw", "need"],
        "They have completed the essay": ["complete"],
        "The exam was moved": [],
        "Please send the form": [],
        "It is late": [],
        "🙂": [],
        "": [],
    }
    parsed_df = enrich.annotate_tokens(sentences(spark, cases))
    assert values(enrich.extract_roles(parsed_df), "lemma") == list(cases.values())
    assert parsed_df.dtypes[-1] == ("tokens", PARSED["tokens"].dataType.simpleString())
    for text, tokens in zip(cases, values(parsed_df, "tokens"), strict=True):
        assert "".join(token.text for token in tokens) == text.replace(" ", "")
        assert [token.i for token in tokens] == list(range(len(tokens)))
        assert all(
            None not in token and 0 <= token.head < len(tokens) for token in tokens
        )


def test_built_in_models_meet_minimum_agreement_with_stored_labels(spark, medium):
    inputs = InputTables(spark, medium)
    stored_df = inputs.history().alias("stored")
    predicted_df = enrich.enrich(
        stored_df.select(*SENTENCE.names), inputs.encoder
    ).alias("fresh")
    thresholds = {
        "sentiment": 0.55,
        "intent_type": 0.85,
        "agent": 0.85,
        "lemma": 0.85,
        "goal": 0.85,
    }
    agreement_exprs = [
        expr(f"avg(int(stored.{name} = fresh.{name}))").alias(name)
        for name in thresholds
    ]
    agreement = stored_df.join(predicted_df, SENTENCE_KEY).agg(*agreement_exprs).first()
    assert all(
        agreement[name] > threshold for name, threshold in thresholds.items()
    ), agreement


def test_lexicon_sentiment(spark):
    cases = {
        "This is AWFUL and terrible": "very negative",
        "The portal is not very helpful": "negative",
        "It isn't bad": "positive",
        "I love this great program": "very positive",
        "We met on Monday": "neutral",
        "": "neutral",
    }
    scored_df = enrich.top_label(enrich.score_sentiment(sentences(spark, cases)))
    assert values(scored_df, "sentiment") == list(cases.values())
    assert list(map(sum, values(scored_df, "sentiment_scores.score"))) == pytest.approx(
        [1] * 6
    )


def test_cue_word_intent(spark):
    cases = {
        "I paid the bill": "statement",
        "I would like a refund": "request",
        "Thanks. Could you send it": "action-request",
        "How do I enroll": "information-request",
        "Is the form due today": "yes-no-question",
    }
    classified_df = enrich.classify_intent(sentences(spark, cases))
    assert values(classified_df, "intent_type") == list(cases.values())


def test_embeddings_are_mean_pooled_over_full_text(spark, compass):
    cases = {
        "go EAST, then north": [math.sqrt(0.5), math.sqrt(0.5)],
        "east north north": [0, 0],
        "east and then west": [0, 0],
        "none of these words": [0, 0],
        "east " * 90_000 + "north " * 120_000: [0.6, 0.8],
    }
    embeddings = values(
        enrich.embed_sentences(sentences(spark, cases), compass), "embedding"
    )
    assert np.allclose(embeddings, list(cases.values()))


def test_vocabulary_above_broadcast_limit_falls_back_to_join_with_same_result(
    spark, small
):
    inputs = InputTables(spark, small)
    parsed_df = inputs.table("parsed_sentences")
    topics = inputs.active_topics()
    join_encoder = WordVectorEncoder(
        inputs.table("word_vectors"), max_broadcast_bytes=10_000
    )
    broadcast_df, joined_df = (
        tag_topics(enrich.enrich(parsed_df, e), topics)
        for e in (inputs.encoder, join_encoder)
    )
    assert "Exchange" not in get_physical_plan(
        broadcast_df
    ) and "Join" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), broadcast_df.collect())
    assert rows(joined_df, "topics") == rows(broadcast_df, "topics")


def test_all_models_are_pluggable(spark):
    def load_sentiment():
        return lambda texts: [[{"label": "positive", "score": 1.0}] for _ in texts]

    def load_intent():
        return lambda texts: [np.eye(5)[len(text) % 5].tolist() for text in texts]

    def load_parser():
        subject = (0, "Ann", "Ann", "PROPN", "nsubj", 1, False)
        return lambda texts: [
            [subject, (1, t, t.upper(), "VERB", "ROOT", 1, False)] for t in texts
        ]

    models = TextModels(
        make_pretrained_model("sentiment_scores", load_sentiment),
        make_pretrained_model("intent_logits", load_intent, batch_size=1),
        make_pretrained_model("tokens", load_parser),
    )
    encoder = BatchEncoder(
        lambda: lambda texts: np.tile([0.0, 1.0], (len(texts), 1)), dim=2
    )
    require_unit_norm(encoder)
    enriched_df = enrich.enrich(
        sentences(spark, ["x", "a b c d"]).coalesce(1), encoder, models
    )
    assert enriched_df.schema.simpleString() == ENRICHED.simpleString()
    assert rows(enriched_df, "sentiment", "intent_type", "lemma", "embedding") == [
        ("positive", "action-request", ["A B C D"], [0, 1]),
        ("positive", "request", ["X"], [0, 0]),
    ]


def test_zero_shot_scores_one_hypothesis_per_label(spark):
    def load_scorer():
        return lambda pairs: [
            3.0 if hypothesis == f"It is {text}" else 0.0 for text, hypothesis in pairs
        ]

    df = sentences(spark, ["negative", "very positive", "no label"]).coalesce(1)
    scored_df = enrich.top_label(
        enrich.score_sentiment(
            df, make_zero_shot_model(load_scorer, template="It is {}")
        )
    )
    assert values(scored_df, "sentiment") == [
        "negative",
        "very positive",
        "very negative",
    ]
    assert values(scored_df, "score") == pytest.approx([0.834, 0.834, 0.2], abs=1e-3)


def test_require_unit_norm_rejects_invalid_encoders(spark):
    unnormalized_encoder = BatchEncoder(
        lambda: lambda texts: np.ones((len(texts), 2)), dim=2
    )
    wrong_dim_encoder = WordVectorEncoder(
        create_local_df(spark, [("east", [1.0])], WORD_VECTORS), dim=2
    )
    for encoder in (unnormalized_encoder, wrong_dim_encoder):
        with pytest.raises(ValueError, match="norm"):
            require_unit_norm(encoder)
