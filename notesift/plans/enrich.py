"""Enrichment job: enrich a sentence table and write the result."""

from pyspark.sql import DataFrame

from notesift.inputs import InputTables
from notesift.models.encoders import require_unit_norm
from notesift.operators.enrich import enrich
from notesift.sources.tables import Table


def run_enrich(inputs: InputTables, sentences: DataFrame, target: Table) -> None:
    """Validate the encoder, then overwrite `target` with the enriched sentences."""
    require_unit_norm(inputs.encoder)
    target.replace(enrich(sentences, inputs.encoder, inputs.models))
