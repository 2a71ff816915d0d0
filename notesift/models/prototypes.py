"""A classifier fitted from label names and descriptions, without labelled examples.

Each label's *prototype* is initialized to the embedding of its description. A word's weight for a
label depends on how far its cosine similarity to the prototype exceeds chance level. In each
self-training round, the model pseudo-labels high-confidence texts and Spark counts word-label
co-occurrences. Words associated with a label shift its prototype towards their embeddings and also
contribute directly to the weights. Out-of-vocabulary words, in any language, are therefore learned
from co-occurrence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, col, element_at

from notesift.functions.matrices import (
    list_parent_indices,
    softmax_rows,
    to_matrix,
    normalize_rows,
)
from notesift.functions.text import tokens
from notesift.functions.vectors import is_vector
from notesift.models.classifier import (
    BIAS_FEATURE,
    FeatureConfig,
    TextClassifier,
    compute_logits,
)
from notesift.models.encoders import WordVectorEncoder
from notesift.models.sums import summed_over_rows
from notesift.schemas import EMBEDDING_DIM
from notesift.sources.readers import create_local_df

# Two seed words for each sentiment. Labels are listed in tie-break order.
SENTIMENT_DESCRIPTIONS = {
    "very negative": "awful furious",
    "very positive": "wonderful thrilled",
    "neutral": "usual aware",
    "positive": "good glad",
    "negative": "difficult worried",
}

Labels = Sequence[str] | Mapping[str, str | None]


@dataclass(frozen=True)
class SelfTrainingConfig:
    """Hyperparameters for self-training.

    A word's logit is `sharpness` times its cosine similarity in excess of `chance_cosine`, plus a
    learned association term. Each of the `rounds` trains on texts whose top label has a probability
    of at least `confidence`. The association measures how far a label's frequency among texts
    containing the word exceeds the class prior, after adding `smoothing` pseudo-counts distributed
    by the priors. Up to `noise` of the association is attributed to chance and subtracted.
    """

    rounds: int = 2
    confidence: float = 0.6
    sharpness: float = 20.0
    chance_cosine: float = 0.2
    smoothing: float = 5.0
    noise: float = 0.2
    features: FeatureConfig = FeatureConfig(size=1 << 18, token_pairs=False)


def fit_from_label_descriptions(
    sentences: DataFrame,
    labels: Labels,
    word_vectors: DataFrame,
    config: SelfTrainingConfig = SelfTrainingConfig(),
    dim: int = EMBEDDING_DIM,
) -> TextClassifier:
    """Fit a classifier for two or more labels, given as names or a name-to-description mapping.

    A missing description defaults to the label name. Only the `sentence_text` column of `sentences`
    is read, without sampling. Texts with no informative words get the corpus's class priors.
    """
    label_names = tuple(labels)
    if len(set(label_names)) < max(len(label_names), 2):
        raise ValueError("there must be two or more labels, all different")
    spark = sentences.sparkSession
    feature_config = config.features
    descriptions = [
        (isinstance(labels, Mapping) and labels[name]) or name for name in label_names
    ]
    initial_prototypes = WordVectorEncoder(word_vectors, dim).encode(descriptions)
    features_df = feature_config.table(sentences)
    shape = (feature_config.size, len(label_names))
    is_token = tokens(col("word")) == array("word")
    words_df = word_vectors.filter(is_token & is_vector(col("embedding"), dim)).select(
        element_at(feature_config.of(col("word")), -1).alias("feature"), "embedding"
    )

    # Words in a description get a weight for its label even if they have no embedding.
    seed_weights = np.zeros(shape)
    seed_features_df = create_local_df(spark, zip(descriptions), "text string").select(
        array_remove(feature_config.of(col("text")), BIAS_FEATURE)
    )
    for label_index, (ids,) in enumerate(seed_features_df.collect()):
        seed_weights[ids, label_index] = (1 - config.chance_cosine) / max(len(ids), 1)

    def compute_similarity_weights(prototypes: np.ndarray) -> np.ndarray:
        accumulate = partial(_accumulate_similarity, prototypes, config.chance_cosine)
        return config.sharpness * np.maximum(
            summed_over_rows(words_df, accumulate, shape), seed_weights
        )

    weights = compute_similarity_weights(initial_prototypes)
    for _ in range(config.rounds):
        accumulate = partial(
            _accumulate_confident_counts, weights.astype(np.float32), config.confidence
        )
        priors, associations = _compute_label_associations(
            summed_over_rows(features_df, accumulate, shape), config
        )
        embedding_sums = summed_over_rows(
            words_df,
            partial(_accumulate_weighted_embeddings, associations),
            initial_prototypes.shape,
        )
        weights = compute_similarity_weights(
            normalize_rows(initial_prototypes + normalize_rows(embedding_sums))
        )
        weights += config.sharpness * config.chance_cosine * associations
        weights[BIAS_FEATURE] = np.log(priors)
    return TextClassifier(
        spark, label_names, feature_config, weights.astype(np.float32)
    )


def _compute_label_associations(
    counts: np.ndarray, config: SelfTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class priors of high-confidence texts and word-label associations in [0, 1]."""
    priors = (counts[BIAS_FEATURE] + 1) / (counts[BIAS_FEATURE] + 1).sum()
    smoothed_totals = counts.sum(axis=1, keepdims=True) + config.smoothing
    excess = ((counts + config.smoothing * priors) / smoothed_totals - priors) / (
        1 - priors
    )
    return priors, np.maximum(excess - config.noise, 0).astype(np.float32)


def _normalize_embeddings(words: pa.RecordBatch, dim: int) -> np.ndarray:
    return normalize_rows(to_matrix(words["embedding"], dim)[1].astype(np.float64))


def _accumulate_similarity(
    prototypes: np.ndarray, chance: float, total: np.ndarray, words: pa.RecordBatch
) -> None:
    similarities = _normalize_embeddings(words, prototypes.shape[1]) @ prototypes.T
    np.add.at(total, words["feature"].to_numpy(), np.maximum(similarities - chance, 0))


def _accumulate_weighted_embeddings(
    learned: np.ndarray, total: np.ndarray, words: pa.RecordBatch
) -> None:
    total += learned[words["feature"].to_numpy()].T @ _normalize_embeddings(
        words, total.shape[1]
    )


def _accumulate_confident_counts(
    weights: np.ndarray, confidence: float, total: np.ndarray, texts: pa.RecordBatch
) -> None:
    """Count high-confidence texts by feature and predicted label.

    The bias is excluded so that confidence comes from a text's words, not the class priors.
    """
    features = texts["features"]
    probs = softmax_rows(compute_logits(weights, features) - weights[BIAS_FEATURE])
    row_indices = list_parent_indices(features)
    indices = features.flatten().to_numpy(), probs.argmax(axis=1)[row_indices]
    np.add.at(total, indices, (probs.max(axis=1) >= confidence)[row_indices])
