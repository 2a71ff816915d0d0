"""Score stored embeddings against example phrases to help choose phrases and thresholds."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    rint,
    signum,
    zeroifnull,
)

from notesift.functions.columns import array_literal
from notesift.functions.matrices import dot_products
from notesift.functions.vectors import dot_similarities
from notesift.models.encoders import Encoder
from notesift.rules.book import RuleBook
from notesift.schemas import SENTENCE_KEY
from notesift.skew import top_per_group
from notesift.sources.readers import create_local_df

# Rule editors offer thresholds from -1 to 1 in steps of 0.01.
_THRESHOLD_STEPS = 100
_TIE_TOLERANCE = 1e-9


def add_cosine_score(
    df: DataFrame, query: str | Sequence[float], encoder: Encoder | None = None
) -> DataFrame:
    """Add `score`, the dot product of `embedding` with the L2-normalized query phrase or vector.

    Stored embeddings are assumed to have unit norm and are not renormalized.
    """
    if isinstance(query, str) and encoder is None:
        raise ValueError("scoring against a phrase needs an encoder")
    vector = (
        encoder.encode([query])[0]
        if isinstance(query, str)
        else np.asarray(query, float)
    )
    norm = np.linalg.norm(vector)
    if not 0 < norm < np.inf:
        raise ValueError(f"the vector of {query!r} is zero or not finite")
    return df.withColumn(
        "score", dot_similarities(col("embedding"), vector[None] / norm)[0]
    )


def score_phrases(sentences: DataFrame, topics: RuleBook) -> DataFrame:
    """Return one row per sentence and rule `phrase` with its `score`, dropping missing scores."""
    return (
        sentences.select("*", posexplode(topics.scores).alias("_place", "score"))
        .dropna(subset="score")
        .withColumn("phrase", array_literal(topics.phrases)[col("_place")])
        .drop("_place")
    )


def find_nearest_sentences(
    sentences: DataFrame, topics: RuleBook, k: int = 50
) -> DataFrame:
    """Return the `k` sentences most similar to each phrase. Scores equal to 9 decimals are ties.

    Each Arrow batch is pruned to its top `k` rows per phrase, plus ties, before the final sort.
    """
    display_df = sentences.select(*SENTENCE_KEY, "sentence_text")
    columns = display_df.columns
    phrases = topics.phrases
    query_vectors = topics.phrase_vectors

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_scores = (
                dot_products(batch["embedding"], query_vectors).T if phrases else []
            )
            for phrase, scores in zip(phrases, all_scores, strict=True):
                top_scores = np.sort(scores[~np.isnan(scores)])[-k:]
                indices = np.flatnonzero(
                    scores >= top_scores.min(initial=np.inf) - 2 * _TIE_TOLERANCE
                )
                candidates = batch.select(columns).take(indices)
                arrays = [pa.repeat(phrase, len(indices)), scores[indices], *candidates]
                yield pa.record_batch(arrays, ["phrase", "score", *columns])

    schema = f"phrase string, score double, {display_df.schema.toDDL()}"
    scored_df = sentences.select(*columns, "embedding").mapInArrow(
        select_candidates, schema
    )
    order = [rint(col("score") / _TIE_TOLERANCE).desc(), *SENTENCE_KEY]
    ranked_df = top_per_group(scored_df, ["phrase"], order, k)
    return ranked_df.select("phrase", "rank", *columns, "score")


def sweep_thresholds(sentences: DataFrame, topics: RuleBook) -> DataFrame:
    """Count the sentences scoring strictly above and below each threshold, per phrase.

    Scores are aggregated once into a histogram: bin 2k holds scores exactly at threshold k, and
    odd bins hold those in between. Cumulative sums over these few hundred bins give the counts
    for every threshold.
    """
    score = col("score")
    nearest_step = greatest(
        least(rint(score * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS)),
        lit(-_THRESHOLD_STEPS),
    )
    bin_index = (
        2 * nearest_step + signum(score - nearest_step / _THRESHOLD_STEPS)
    ).cast("int")
    histogram_df = (
        score_phrases(sentences, topics)
        .groupBy("phrase", bin_index.alias("slot"))
        .count()
    )
    thresholds_df = create_local_df(
        sentences.sparkSession,
        [
            (phrase, 2 * k, 0, k)
            for phrase in topics.phrases
            for k in range(-_THRESHOLD_STEPS, _THRESHOLD_STEPS + 1)
        ],
        "phrase string, slot int, count bigint, threshold_pct int",
    )
    phrase_window = Window.partitionBy("phrase").orderBy("slot")
    count_above = F.sum("count").over(
        phrase_window.rangeBetween(1, Window.unboundedFollowing)
    )
    count_below = F.sum("count").over(
        phrase_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        thresholds_df.unionByName(histogram_df, allowMissingColumns=True)
        .withColumns(
            {"n_greater": zeroifnull(count_above), "n_less": zeroifnull(count_below)}
        )
        .dropna(subset="threshold_pct")
        .drop("slot", "count")
    )


def compute_approx_quantiles(
    sentences: DataFrame,
    topics: RuleBook,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute score percentiles per phrase, with a relative rank error of at most 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = (
        score_phrases(sentences, topics)
        .groupBy("phrase")
        .agg(
            count("*").alias("n_scored"),
            percentile_approx("score", fractions, accuracy).alias("thresholds"),
        )
    )
    threshold_by_percentile = map_from_arrays(
        array_literal(percentiles, "int"), "thresholds"
    )
    exploded_df = summary_df.select(
        "*", explode(threshold_by_percentile).alias("pct", "threshold")
    )
    return exploded_df.select("phrase", "pct", "n_scored", "threshold")
