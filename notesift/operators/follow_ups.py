"""Match student requests to staff follow-ups and measure response times."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    floor,
    posexplode_outer,
    sort_array,
    struct,
    zeroifnull,
)

from notesift.operators.tagging import tag_topics
from notesift.rules.book import RuleBook
from notesift.schemas import EMAIL, ENROLLMENT, INTENTS, MENTOR

REQUEST_INTENTS = tuple(intent for intent in INTENTS if intent != "statement")


def extract_student_requests(sentences: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return (source_id, pidm, asked_at, n_asking, topics) for each student e-mail with a request.

    Rules are evaluated only on request sentences. An e-mail's `topics` is the union of their topics.
    """
    request_sentences = sentences.filter(
        (col("source") == EMAIL)
        & (col("type") == "Email from Student")
        & col("pidm").isNotNull()
        & col("intent_type").isin(*REQUEST_INTENTS)
    )
    per_topic = tag_topics(request_sentences, rule_book).select(
        "source_id",
        "pidm",
        "createdatetime",
        posexplode_outer("topics").alias("place", "topic"),
    )
    return per_topic.groupBy("source_id", "pidm").agg(
        F.min("createdatetime").alias("asked_at"),
        count_if(zeroifnull("place") == 0).alias("n_asking"),
        sort_array(collect_set("topic")).alias("topics"),
    )


def extract_staff_contacts(sentences: DataFrame) -> DataFrame:
    """Return (pidm, createdatetime, source, source_id) for staff notes and e-mails to students."""
    is_from_staff = col("source").isin(MENTOR, ENROLLMENT) | (
        col("type") == "Email to Student"
    )
    return sentences.filter(is_from_staff).select(
        "pidm", "createdatetime", "source", "source_id"
    )


def match_request_follow_ups(sentences: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Return each request with the next staff contact and the wait in hours, or nulls if none."""
    joined = with_next_event(
        extract_student_requests(sentences, rule_book),
        extract_staff_contacts(sentences),
        "pidm",
        "asked_at",
    )
    return joined.withColumns(
        {
            "follow_up_source": col("next.source"),
            "follow_up_id": col("next.source_id"),
            "follow_up_at": col("next.createdatetime"),
            "wait_hours": _interval_to_hours(
                col("next.createdatetime") - col("asked_at")
            ),
        }
    ).drop("next")


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str = "createdatetime",
) -> DataFrame:
    """Forward as-of join: add `next`, the earliest event for the key strictly after `time_col`.

    Ties are broken by the remaining event columns, in order. To avoid skew from hot keys, the
    search is partitioned by key and hour, and only each hour's first event is backfilled to
    earlier hours.
    """
    payload_cols = [
        name for name in events.columns if name not in (key, event_time_col)
    ]
    deduped_events = (
        events.dropna(subset=[key, event_time_col])
        .groupBy(key, col(event_time_col).alias("at"))
        .agg(F.min(struct(event_time_col, *payload_cols)).alias("event"))
    )
    timeline = (
        df.select(key, col(time_col).alias("at"), struct("*").alias("row"))
        .unionByName(deduped_events, allowMissingColumns=True)
        .withColumn(
            "hour", floor(_interval_to_hours(expr("at - TIMESTAMP_NTZ '1970-01-01'")))
        )
    )

    def next_event_over(window: WindowSpec) -> Column:
        return F.min("event").over(window.rowsBetween(Window.unboundedPreceding, -1))

    first_per_hour = timeline.groupBy(key, "hour").agg(F.min("event").alias("event"))
    cross_hour_window = Window.partitionBy(key).orderBy(desc("hour"))
    backfilled = first_per_hour.select(
        key, "hour", next_event_over(cross_hour_window).alias("carried")
    )
    intra_hour_window = Window.partitionBy(key, "hour").orderBy(
        desc("at"), col("row").isNull()
    )
    return (
        timeline.join(backfilled, [key, "hour"], "left")
        .withColumn("next", coalesce(next_event_over(intra_hour_window), "carried"))
        .filter(col("row").isNotNull())
        .select("row.*", "next")
    )


def _interval_to_hours(interval: Column) -> Column:
    return interval.cast("decimal(26, 6)").cast("double") / 3600
