"""Reports over tagged sentences, i.e. sentences with a `topics` array.

Each report scans its input once, so upstream tagging rules are not evaluated twice. Each also uses
partial aggregation before the shuffle, so a hot student, source or topic key does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    date_format,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from notesift.operators.tagging import explode_topics, get_stored_topics
from notesift.schemas import DOCUMENT_KEY, NEGATIVE_SENTIMENTS, ROLES, SENTENCE_KEY
from notesift.skew import lookup_join, top_per_group
from notesift.sources.workspace import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and take at most 16 KB.
_HLL_PRECISION_BITS = 14


def compute_monthly_trend(tagged_df: DataFrame) -> DataFrame:
    """Compute sentence, document and student counts and share per topic, month and source."""
    has_topic = col("topic").isNotNull()
    counts_df = (
        _explode_topics_with_overall(tagged_df)
        .groupBy("topic", _month_start().alias("month_start"), "source")
        .agg(
            count("*").alias("n_sentences"),
            count_distinct(when(has_topic, col("source_id"))).alias("n_documents"),
            count_distinct(when(has_topic, col("pidm"))).alias("n_students"),
        )
    )
    share = col("n_sentences") / _overall_count(["month_start", "source"])
    return counts_df.withColumn("share", share).filter(has_topic)


def compute_daily_counts(tagged_df: DataFrame) -> DataFrame:
    """Count total and negative sentences per topic and day. Also supports streaming input."""
    return (
        explode_topics(tagged_df)
        .groupBy("topic", col("createdatetime").cast("date").alias("created_day"))
        .agg(count("*").alias("n_sentences"), _count_negative().alias("n_negative"))
    )


def compute_topic_overlap(tagged_df: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of topics that co-occur in a sentence.

    Sentences are pre-aggregated by topic set, so only the distinct sets are exploded into pairs.
    """
    pairs_df = (
        explode_topics(tagged_df.groupBy("topics").count(), "topic_a")
        .withColumn(
            "topic_b", explode(F.filter("topics", lambda t: t >= col("topic_a")))
        )
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("count").alias("n_both"))
    )
    # A topic's self-pair holds its total count, which is also the maximum over all its pairs.
    pairs_with_totals = pairs_df.select(
        "topic_a",
        "topic_b",
        F.max("n_both").over(Window.partitionBy("topic_a")).alias("n_a"),
        F.max("n_both").over(Window.partitionBy("topic_b")).alias("n_b"),
        "n_both",
    )
    jaccard = expr("n_both / (n_a + n_b - n_both)")
    return pairs_with_totals.filter("topic_a < topic_b").withColumn("jaccard", jaccard)


def build_student_profiles(tagged_df: DataFrame) -> DataFrame:
    """Compute counts, first and last timestamps and latest sentiment per student and topic."""
    latest = F.max(struct("createdatetime", *SENTENCE_KEY, "sentiment"))
    return (
        explode_topics(tagged_df.dropna(subset="pidm"))
        .groupBy("pidm", "topic")
        .agg(
            count("*").alias("n_sentences"),
            count_distinct(*DOCUMENT_KEY).alias("n_documents"),
            _count_negative().alias("n_negative"),
            F.min("createdatetime").alias("first_seen"),
            latest["createdatetime"].alias("last_seen"),
            latest["sentiment"].alias("last_sentiment"),
        )
    )


def find_precursor_topics(
    tagged_df: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find early-warning topics that occur shortly before a student's first mention of another.

    A student's *onset* of a topic is their earliest sentence tagged with it. Another topic is a
    precursor if it tags one of their sentences strictly before the onset, by at most `lookback`.
    For each such pair, returns the student count, its share of all students with the topic, and
    the mean days from the latest precursor sentence to the onset. Sentences with a null student or
    timestamp are excluded.

    To avoid a sentence-level self-join, each mention is joined to a single row holding that
    student's onsets, at most one per topic.
    """
    hits_df = explode_topics(tagged_df.dropna(subset=["pidm", "createdatetime"]))
    mentions_df = materialize(
        hits_df.select("pidm", "topic", "createdatetime").distinct()
    )
    onsets_df = materialize(
        mentions_df.groupBy("pidm", "topic")
        .agg(F.min("createdatetime").alias("onset"))
        .groupBy("pidm")
        .agg(collect_list(struct("topic", "onset")).alias("onsets"))
    )
    student_counts = (
        onsets_df.select(inline("onsets"))
        .groupBy("topic")
        .agg(count("*").alias("n_topic_students"))
    )
    # No mention of a topic precedes its own onset, so a positive lead time excludes self-pairs.
    lead_time = col("onset") - col("createdatetime")
    earlier_df = mentions_df.withColumnRenamed("topic", "earlier_topic")
    pairs_df = (
        lookup_join(earlier_df, onsets_df, ["pidm"], spread_by=["createdatetime"])
        .select("pidm", "earlier_topic", "createdatetime", inline("onsets"))
        .withColumn("seconds", lead_time.cast("decimal(20, 6)"))
        .filter((col("seconds") > 0) & (col("seconds") <= lookback.total_seconds()))
        .groupBy("topic", "earlier_topic", "pidm")
        .agg(F.min("seconds").alias("seconds"))
        .groupBy("topic", "earlier_topic")
        .agg(
            count("*").alias("n_students"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
    )
    total_lead_days = col("seconds") / timedelta(days=1).total_seconds()
    return pairs_df.join(student_counts, "topic").select(
        "topic",
        "earlier_topic",
        "n_students",
        "n_topic_students",
        (col("n_students") / col("n_topic_students")).alias("share"),
        (total_lead_days / col("n_students")).alias("mean_lead_days"),
    )


def compute_source_totals(sentences: DataFrame) -> DataFrame:
    """Count sentences, documents, tagged sentences and tags per source, for reconciliation.

    Tags are counted as distinct non-null names per sentence. `n_tagged` and `n_tags` are null if
    the input has no `topics` column.
    """
    has_topics_column = "topics" in sentences.columns
    tag_count = array_size(array_distinct(get_stored_topics(sentences)))
    return sentences.groupBy("source").agg(
        count("*").alias("n_sentences"),
        count_distinct("source_id").alias("n_documents"),
        when(lit(has_topics_column), count_if(tag_count > 0)).alias("n_tagged"),
        when(lit(has_topics_column), F.sum(tag_count)).alias("n_tags"),
    )


def compute_sentiment_intent_mix(tagged_df: DataFrame) -> DataFrame:
    """Compute each topic's sentiment and intent distribution and its lift over all sentences."""
    label_cols = ["sentiment", "intent_type"]
    counts_df = (
        _explode_topics_with_overall(tagged_df)
        .groupBy("topic", *label_cols)
        .agg(count("*").alias("n_sentences"))
    )
    topic_total = F.sum("n_sentences").over(Window.partitionBy("topic"))
    baseline_share = F.max(when(col("topic").isNull(), col("share"))).over(
        Window.partitionBy(*label_cols)
    )
    return (
        counts_df.withColumn("share", col("n_sentences") / topic_total)
        .withColumn("lift", col("share") / baseline_share)
        .dropna(subset="topic")
    )


def get_top_role_words(tagged_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words per topic and role, ranked by sentence count."""
    words_by_role = create_map(
        *(item for role in ROLES for item in (lit(role), col(role)))
    )
    counts_df = (
        explode_topics(tagged_df)
        .select("topic", explode(words_by_role).alias("role", "words"))
        .select("topic", "role", explode(array_distinct("words")).alias("word"))
        .dropna(subset="word")
        .groupBy("topic", "role", "word")
        .agg(count("*").alias("n_sentences"))
    )
    ranked_df = top_per_group(
        counts_df, ["topic", "role"], [desc("n_sentences"), "word"], k
    )
    return ranked_df.select("topic", "role", "rank", "word", "n_sentences")


def aggregate_document_topics(tagged_df: DataFrame) -> DataFrame:
    """Return each document's topics and its `main_topic`, the one that tags the most sentences."""
    # Count each sentence once: on its first topic's row, or on its only row if it is untagged.
    per_topic = (
        tagged_df.select(
            *DOCUMENT_KEY, posexplode_outer("topics").alias("place", "topic")
        )
        .groupBy(*DOCUMENT_KEY, "topic")
        .agg(
            count("topic").alias("hits"),
            count_if(zeroifnull("place") == 0).alias("n_sentences"),
            count_if(col("place") == 0).alias("n_tagged"),
        )
    )
    return per_topic.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_sentences").alias("n_sentences"),
        F.sum("n_tagged").alias("n_tagged"),
        sort_array(collect_list("topic")).alias("topics"),
        F.min(struct(-col("hits"), "topic"))["topic"].alias("main_topic"),
    )


def estimate_reach(tagged_df: DataFrame) -> DataFrame:
    """Estimate distinct students and documents per topic, by month and overall (period 'all').

    Only HyperLogLog sketches are shuffled, and the overall estimate merges the monthly sketches.
    """
    monthly_sketches = (
        explode_topics(tagged_df)
        .groupBy("topic", _month_start().alias("month_start"))
        .agg(
            count("*").alias("n_sentences"),
            hll_sketch_agg("pidm", _HLL_PRECISION_BITS).alias("students"),
            hll_sketch_agg(xxhash64(*DOCUMENT_KEY), _HLL_PRECISION_BITS).alias(
                "documents"
            ),
        )
    )
    periods = array(date_format("month_start", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("topic", "period")
        .agg(
            F.sum("n_sentences").alias("n_sentences"),
            hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
            hll_sketch_estimate(hll_union_agg("documents")).alias("approx_documents"),
        )
    )


def _explode_topics_with_overall(tagged_df: DataFrame) -> DataFrame:
    """Explode `topics`, adding one null-topic row per sentence for computing overall totals."""
    return tagged_df.withColumn("topic", explode(concat("topics", array(lit(None)))))


def _overall_count(partition_cols: Sequence[str]) -> Column:
    overall = when(col("topic").isNull(), col("n_sentences"))
    return F.max(overall).over(Window.partitionBy(*partition_cols))


def _month_start() -> Column:
    return trunc(col("createdatetime").cast("date"), "month")


def _count_negative() -> Column:
    return count_if(col("sentiment").isin(*NEGATIVE_SENTIMENTS))
