"""Enrich sentences with sentiment, intent, semantic roles and embeddings.

There are two stages. Models, run here or upstream, turn text into raw scores, logits and tokens.
These are then post-processed into the stored columns. No step adds or drops rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, exp, when

from notesift.functions.columns import with_materialized_column
from notesift.functions.roles import semantic_roles
from notesift.functions.scores import arg_max, top_label_score, label_name, log_softmax
from notesift.functions.text import has_min_words
from notesift.functions.vectors import NORM_TOLERANCE, is_vector, norm
from notesift.models.encoders import Encoder
from notesift.models.grammar import shallow_parse
from notesift.models.lexicon import cue_word_intent, lexicon_sentiment
from notesift.models.suite import TextModel, TextModels
from notesift.schemas import EMBEDDING_DIM, ENRICHED, INTENTS, ROLES, SENTIMENTS

MIN_EMBEDDED_WORDS = 4


def score_sentiment(df: DataFrame, model: TextModel = lexicon_sentiment) -> DataFrame:
    """Add `sentiment_scores`, the model's score for each candidate label."""
    return df.withColumn("sentiment_scores", model(col("sentence_text")))


def top_label(
    df: DataFrame, scores: str = "sentiment_scores", labels: Sequence[str] = SENTIMENTS
) -> DataFrame:
    """Add `sentiment` and `score` from the top-scoring valid entry, or nulls if there is none."""
    return (
        df.withColumn("_best", top_label_score(col(scores), labels))
        .withColumns({"sentiment": col("_best.label"), "score": col("_best.score")})
        .drop("_best")
    )


def intent_from_logits(
    df: DataFrame, logits: str = "intent_logits", labels: Sequence[str] = INTENTS
) -> DataFrame:
    """Add `class_id`, `intent_type` and its probability `intent_score`.

    All three are null unless there is exactly one finite logit per label.
    """
    logits_col = col(logits)
    class_id = col("class_id")
    predicted_class = when(is_vector(logits_col, len(labels)), arg_max(logits_col))
    return df.withColumn("class_id", predicted_class).withColumns(
        {
            "intent_type": label_name(class_id, labels),
            "intent_score": exp(log_softmax(logits_col, class_id)).cast("float"),
        }
    )


def classify_intent(df: DataFrame, model: TextModel = cue_word_intent) -> DataFrame:
    """Predict `intent_type` and `intent_score` from the sentence text."""
    scored = df.withColumn("intent_logits", model(col("sentence_text")))
    return intent_from_logits(scored).drop("intent_logits", "class_id")


def annotate_tokens(df: DataFrame, parser: TextModel = shallow_parse) -> DataFrame:
    """Add `tokens`, the dependency parse of the text."""
    return with_materialized_column(df, "tokens", parser(col("sentence_text")))


def extract_roles(
    df: DataFrame, tokens: str = "tokens", stopwords: Sequence[str] = ()
) -> DataFrame:
    """Add the six semantic role arrays. A role missing from the parse is empty rather than null."""
    roles_df = df.withColumn("_roles", semantic_roles(col(tokens), stopwords))
    return roles_df.drop(*ROLES).select("*", "_roles.*").drop("_roles")


def embed_sentences(
    df: DataFrame, encoder: Encoder, min_words: int = MIN_EMBEDDED_WORDS
) -> DataFrame:
    """Add `embedding`. Texts under `min_words` words are uninformative and get a zero vector."""
    text = col("sentence_text")
    return encoder.embed(df, when(has_min_words(text, min_words), text))


def label_sentences(
    sentences: DataFrame, models: TextModels | None = None
) -> DataFrame:
    """Add sentiment, intent and roles. All steps are row-wise, so later filters are pushed down."""
    parsed = (models or TextModels()).with_missing_outputs(sentences)
    return (
        parsed.transform(top_label)
        .transform(intent_from_logits)
        .transform(extract_roles)
    )


def enrich(
    sentences: DataFrame,
    encoder: Encoder,
    models: TextModels | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the 17 enriched columns plus `extra_cols`. `models` compute missing raw outputs."""
    labelled = label_sentences(sentences, models)
    return embed_sentences(labelled, encoder).select(*ENRICHED.names, *extra_cols)


def audit_embeddings(
    df: DataFrame,
    by: Sequence[str] = ("source",),
    dim: int = EMBEDDING_DIM,
    tolerance: float = NORM_TOLERANCE,
) -> DataFrame:
    """Count sentences by embedding `status`. Rules assume that embeddings have unit norm.

    `n_short` counts the sentences short enough that a zero vector is expected.
    """
    embedding = col("embedding")
    l2_norm = norm(embedding, dim)
    status = (
        when(embedding.isNull(), "missing")
        .when(array_size(embedding) != dim, "wrong_size")
        .when(l2_norm.isNull(), "not_finite")
        .when(F.abs(l2_norm - 1) <= tolerance, "unit")
        .when(l2_norm == 0, "zero")
        .otherwise("not_unit")
    )
    return df.groupBy(*by, status.alias("status")).agg(
        count("*").alias("n_sentences"),
        count_if(~has_min_words(col("sentence_text"), MIN_EMBEDDED_WORDS)).alias(
            "n_short"
        ),
    )
