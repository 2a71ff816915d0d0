"""Upserts into month-partitioned tables that avoid rewriting unaffected partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from notesift.functions.dates import month_start
from notesift.schemas import MONTH
from notesift.skew import keys_fit_broadcast
from notesift.sources.tables import ORIGIN, Table, build_partition_filter
from notesift.sources.workspace import cached, short_lived


def upsert_by_key(
    table: Table,
    keys_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: str,
) -> None:
    """Replace the rows matching `keys_df` with `merge_fn` of those rows, once per `batch_id`.

    Runs an anti-join and a union over the partitions that lose or gain rows. The input and output
    of `merge_fn` both include `ORIGIN`. A stream only ever replays its latest micro-batch, which
    is skipped if already committed.
    """
    if table.settled_head().properties.get("delivery") == batch_id:
        return
    key_cols = keys_df.columns
    existing_df = table.read_with_origin()
    # Spark does not prune a micro-batch's columns, so each use of uncached keys would reread it all.
    with cached(keys_df):
        if keys_fit_broadcast(keys_df):
            keys_df = broadcast(keys_df)
        matched_df = existing_df.join(keys_df, key_cols, "left_semi")
        with short_lived(merge_fn(matched_df)) as merged_df:
            month = month_start(col("createdatetime")).cast("string").alias(MONTH)
            partitions_df = (
                matched_df.unionByName(merged_df).select(ORIGIN, month).distinct()
            )
            affected_partitions = [row.asDict() for row in partitions_df.collect()]
            unchanged_df = existing_df.filter(
                build_partition_filter(affected_partitions)
            ).join(keys_df, key_cols, "left_anti")
            table.replace_months(
                unchanged_df.unionByName(merged_df),
                affected_partitions,
                delivery=batch_id,
            )
