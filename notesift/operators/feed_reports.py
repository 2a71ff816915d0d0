"""Reports on which feed rows are ingested and which are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lit,
    when,
    zeroifnull,
)

from notesift.functions.columns import is_true
from notesift.functions.dates import DateWindow
from notesift.functions.segments import Boundaries
from notesift.operators.addresses import attribute_emails
from notesift.operators.feeds import (
    EDIT_LOOKBACK_DAYS,
    Feeds,
    build_email_records,
    build_enrollment_records,
    is_included_note_type,
    build_mentor_records,
    union_sources,
    filter_notes_with_text,
)
from notesift.operators.text import clean_html, merge_short_sentences, split_sentences
from notesift.schemas import EMAIL, ENROLLMENT, MENTOR


def report_edit_capture(
    notes: DataFrame, lookback_days: int = EDIT_LOOKBACK_DAYS
) -> DataFrame:
    """Report which daily run covers each enrollment note edit and whether that run ingests it."""
    modified_date = col("modified").cast("date")
    cutoff = date_sub(modified_date, lookback_days).cast("timestamp_ntz")
    return filter_notes_with_text(notes).withColumns(
        {
            "window_day": modified_date,
            "age_days": datediff(modified_date, col("created").cast("date")),
            "picked_up": is_true(col("created") > cutoff),
        }
    )


def count_daily_records(feeds: Feeds) -> DataFrame:
    """Count the records each daily run would ingest per source, for all days in a single pass."""
    edits = report_edit_capture(feeds.enrollment_notes).filter("picked_up")
    records = union_sources(
        build_enrollment_records(edits.withColumn("created", col("modified"))),
        build_mentor_records(feeds.mentor_notes),
        build_email_records(feeds.emails, feeds.register),
    )
    return (
        records.dropna(subset="createdatetime")
        .groupBy(col("createdatetime").cast("date").alias("window_day"), "source")
        .agg(
            count("*").alias("n_records"),
            count_distinct("pidm").alias("n_students"),
            count_if(col("pidm").isNull()).alias("n_without_student"),
        )
    )


def report_dropped_rows(
    feeds: Feeds, window: DateWindow, boundaries: Boundaries = "terminal"
) -> DataFrame:
    """Count the feed rows of a date range ingest by source and outcome (kept or drop reason).

    Sentences are counted before e-mails are joined to students, so bodies are never shuffled.
    """
    created = col("created")
    date_reason = when(created.isNull(), "no_date").when(
        ~window.holds(created), "out_of_range"
    )

    def count_sentences(df: DataFrame, body_col: str, reason: Column) -> DataFrame:
        masked = df.withColumns(
            {"reason": reason, body_col: when(reason.isNull(), col(body_col))}
        )
        segmented = merge_short_sentences(
            split_sentences(clean_html(masked, body_col), body_col, boundaries),
            body_col,
        )
        return segmented.withColumn("sentences", zeroifnull(array_size(body_col))).drop(
            body_col
        )

    emails = count_sentences(feeds.emails, "html", date_reason)
    email_reason = coalesce("reason", when(col("pidm").isNull(), "unknown_address"))
    mentor_reason = date_reason.when(
        ~is_included_note_type(col("type")), "excluded_type"
    )
    attributed = attribute_emails(emails, feeds.register, keep_unknown=True)
    by_source = {
        EMAIL: attributed.withColumn("reason", email_reason),
        MENTOR: count_sentences(feeds.mentor_notes, "text", mentor_reason),
        ENROLLMENT: count_sentences(feeds.enrollment_notes, "text", date_reason),
    }
    combined = union_sources(
        *(
            feed.select(lit(source).alias("source"), "reason", "sentences")
            for source, feed in by_source.items()
        )
    )
    outcome = coalesce("reason", when(col("sentences") == 0, "no_text"), lit("kept"))
    n_ingested = when(col("reason").isNull(), col("sentences")).otherwise(0)
    return combined.groupBy("source", outcome.alias("outcome")).agg(
        count("*").alias("n_rows"), F.sum(n_ingested).alias("n_sentences")
    )
