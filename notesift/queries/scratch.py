"""Scratch tables that the built-in queries write to."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from notesift.inputs import InputTables
from notesift.plans.history import import_history
from notesift.schemas import TAGGED
from notesift.sources.tables import Table
from notesift.sources.workspace import make_temp_path


def create_scratch_table(
    spark: SparkSession, prefix: str, schema: StructType | None = None
) -> Table:
    """Create a table at a new temporary path in the shared workspace."""
    return Table(spark, make_temp_path(spark, prefix), schema)


def clone_history(inputs: InputTables) -> Table:
    """Create a shallow clone of the history, which shares the input files until first rewritten."""
    table = create_scratch_table(inputs.spark, "history")
    import_history(inputs, table, copy=False)
    return table


def clone_history_to_catalog(
    inputs: InputTables, buckets: int = 0
) -> tuple[Table, str]:
    """Copy the history to a catalog table partitioned by month; return the table and its name."""
    table = create_scratch_table(inputs.spark, "history", TAGGED)
    table_name = f"sentence_history_{uuid.uuid4().hex}"
    table.publish(table_name)
    import_history(inputs, table, buckets=buckets)
    return table, table_name
