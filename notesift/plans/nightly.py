"""Nightly pipeline: ingest and enrich yesterday's data, merge it into the history and retag."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from notesift.functions.dates import DateWindow, Day
from notesift.functions.segments import Boundaries
from notesift.inputs import InputTables
from notesift.plans.enrich import run_enrich
from notesift.plans.history import run_refresh
from notesift.plans.ingest import run_ingest
from notesift.schemas import TAGGED
from notesift.sources.tables import Table


@dataclass(frozen=True)
class NightlyTables:
    """Output tables: the daily sentences, the daily enriched sentences and the tagged history."""

    sentences: Table
    enriched: Table
    history: Table

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> "NightlyTables":
        """Return the three tables under `base_path`. A missing history table is read as empty."""
        return cls(
            Table(spark, f"{base_path}/sentences"),
            Table(spark, f"{base_path}/enriched"),
            Table(spark, f"{base_path}/history", TAGGED),
        )


def run_nightly(
    inputs: InputTables,
    tables: NightlyTables,
    run_date: Day | None = None,
    bounds: Boundaries = "terminal",
    replace_mode: str = "sentence",
) -> None:
    """Run the pipeline for the day before `run_date`.

    Rules are validated before any processing starts. Each stage overwrites its table atomically
    and is idempotent, so an interrupted job can simply be rerun.
    """
    window = DateWindow.of(run_date=run_date)
    topics = inputs.active_topics()
    run_ingest(inputs, tables.sentences, window.first, window.last, bounds=bounds)
    run_enrich(inputs, tables.sentences.read(), tables.enriched)
    run_refresh(tables.history, tables.enriched.read(), topics, replace_mode)
