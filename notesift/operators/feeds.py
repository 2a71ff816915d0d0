"""Combine enrollment notes, mentor notes and e-mails into unified records and sentences."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from notesift.functions.dates import DateWindow, midnight
from notesift.functions.segments import Boundaries
from notesift.functions.text import parse_integer
from notesift.operators.addresses import (
    StudentRegistry,
    build_address_directory,
    attribute_emails,
)
from notesift.operators.text import clean_html, segment_text
from notesift.schemas import EMAIL, ENROLLMENT, MENTOR, SENTENCE
from notesift.skew import can_broadcast
from notesift.sources.pruning import filter_with_file_pruning
from notesift.sources.workspace import materialize

EXCLUDED_NOTE_TYPES = ("Mass Email",)
EDIT_LOOKBACK_DAYS = 90


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds (batch or streaming) and the student registry for attributing e-mails."""

    register: StudentRegistry
    emails: DataFrame
    mentor_notes: DataFrame
    enrollment_notes: DataFrame

    def with_stored_directory(self) -> "Feeds":
        """Materialize the address directory once so that it is not rebuilt for every batch."""
        directory = materialize(build_address_directory(self.register))
        return replace(
            self, register=replace(self.register, stored_directory=directory)
        )

    def within(self, window: DateWindow, backfill: bool) -> "Feeds":
        """Filter each feed to the rows created in `window`.

        Enrollment notes can be edited, so daily runs filter them by modification time instead.
        """
        return replace(
            self,
            emails=filter_date_window(self.emails, "created", window),
            mentor_notes=filter_date_window(self.mentor_notes, "created", window),
            enrollment_notes=(
                filter_date_window(self.enrollment_notes, "created", window)
                if backfill
                else filter_changed_enrollment_notes(self.enrollment_notes, window)
            ),
        )


def filter_date_window(df: DataFrame, column: str, window: DateWindow) -> DataFrame:
    """Return the rows whose `column` falls in the date window, pruning files with no such rows."""
    return filter_with_file_pruning(df, [window.holds(col(column))])[0]


def filter_changed_enrollment_notes(
    notes: DataFrame, window: DateWindow, lookback_days: int = EDIT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the notes modified in the window and created less than `lookback_days` before it."""
    cutoff = midnight(window.first - timedelta(days=lookback_days))
    return filter_date_window(notes, "modified", window).filter(col("created") > cutoff)


def is_included_note_type(
    note_type: Column, excluded_types: Sequence[str] = EXCLUDED_NOTE_TYPES
) -> Column:
    """Return whether a mentor note's type is non-null and not excluded."""
    return note_type.isNotNull() & ~note_type.isin(*excluded_types)


def conform_records(
    df: DataFrame,
    source: str,
    record_type: Column,
    body_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Conform feed rows to the common schema. Malformed timestamps and student ids become null."""
    is_string_id = dict(df.dtypes)["pidm"] == "string"
    pidm = (
        parse_integer(col("pidm")) if is_string_id else col("pidm").try_cast("bigint")
    )
    return df.select(
        col("id").alias("source_id"),
        lit(source).alias("source"),
        col("created").try_cast("timestamp_ntz").alias("createdatetime"),
        pidm.alias("pidm"),
        record_type.alias("type"),
        col(body_col).alias("data"),
        *extra_cols,
    )


def filter_notes_with_text(enrollment_notes: DataFrame) -> DataFrame:
    """Return the enrollment notes whose raw text is neither null nor empty."""
    return enrollment_notes.filter(col("text") != "")


def build_enrollment_records(
    notes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return conform_records(
        filter_notes_with_text(notes),
        ENROLLMENT,
        lit("Enrollment Note"),
        "text",
        extra_cols,
    )


def build_mentor_records(
    notes: DataFrame, excluded_types: Sequence[str] = EXCLUDED_NOTE_TYPES
) -> DataFrame:
    included_notes = notes.filter(is_included_note_type(col("type"), excluded_types))
    return conform_records(included_notes, MENTOR, col("type"), "text")


def build_email_records(emails: DataFrame, registry: StudentRegistry) -> DataFrame:
    return conform_records(
        attribute_emails(emails, registry), EMAIL, col("type"), "html"
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def build_unified_records(feeds: Feeds) -> DataFrame:
    """Return one record with cleaned `data` for each feed row that passes the ingestion filters.

    If the address directory can be broadcast, there is no shuffle and only e-mails with known
    addresses are cleaned. Otherwise e-mails are cleaned before the join to avoid shuffling HTML.
    """
    notes = union_sources(
        build_enrollment_records(feeds.enrollment_notes),
        build_mentor_records(feeds.mentor_notes),
    )
    directory = build_address_directory(feeds.register)
    if can_broadcast(directory, feeds.register.max_broadcast_bytes):
        registry = replace(feeds.register, stored_directory=broadcast(directory))
        return clean_html(
            union_sources(notes, build_email_records(feeds.emails, registry)), "data"
        )
    emails = build_email_records(clean_html(feeds.emails, "html"), feeds.register)
    return union_sources(clean_html(notes, "data"), emails)


def segment_records(
    records: DataFrame, boundaries: Boundaries = "terminal"
) -> DataFrame:
    """Split cleaned records into one row per sentence, using the sentence table schema."""
    return segment_text(records, "data", boundaries).select(*SENTENCE.names)
