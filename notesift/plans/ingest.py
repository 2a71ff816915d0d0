"""Ingest job: read the raw feeds and write the sentence table."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from notesift.functions.dates import DateWindow, Day
from notesift.functions.segments import Boundaries
from notesift.inputs import InputTables
from notesift.operators.feeds import Feeds, segment_records, build_unified_records
from notesift.sources.tables import Table

log = logging.getLogger(__name__)


def ingest(
    feeds: Feeds,
    window: DateWindow,
    backfill: bool = False,
    bounds: Boundaries = "terminal",
) -> DataFrame:
    """Return the sentences in `window`. Only joining e-mails to students may need a shuffle."""
    return segment_records(
        build_unified_records(feeds.within(window, backfill)), bounds
    )


def run_ingest(
    inputs: InputTables,
    target: Table,
    start: Day | None = None,
    end: Day | None = None,
    backfill: bool = False,
    run_date: Day | None = None,
    bounds: Boundaries = "terminal",
) -> int:
    """Overwrite `target` with the sentences dated from `start` to `end`.

    The date range defaults to the day before `run_date`. With `backfill`, enrollment notes are
    filtered by creation time rather than edit time. Returns the record count, which is observed
    during the write.
    """
    window = DateWindow.of(start, end, run_date)
    observation = Observation()
    records = build_unified_records(inputs.feeds().within(window, backfill))
    target.replace(
        segment_records(records.observe(observation, count("*").alias("n")), bounds)
    )
    record_count = observation.get["n"]
    log.info(
        "ingested %d records for %s to %s", record_count, window.first, window.last
    )
    return record_count
