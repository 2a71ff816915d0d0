"""Evaluate a rule against a stored table, pruning partitions where the table layout allows."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit

from notesift.functions.columns import array_literal
from notesift.functions.matrices import normalize_rows
from notesift.models.encoders import Encoder
from notesift.operators.cells import CellBounds, assign_cell, fit_centroids
from notesift.operators.documents import PREVIEW_SIZE, preview_by_month, preview_matches
from notesift.operators.filters import filter_topic
from notesift.rules.book import RuleBook
from notesift.rules.predicates import combine_leaves
from notesift.rules.tree import Leaf, RuleSpec
from notesift.schemas import CELL, MONTH
from notesift.sources.catalog import TableLayout
from notesift.sources.readers import scan_table
from notesift.sources.tables import BY_MONTH, Table


def write_partitioned_by_cell(
    sentences: DataFrame,
    target: Table,
    encoder: Encoder,
    phrases: Sequence[str] = (),
    num_clusters: int = 24,
) -> None:
    """Overwrite `target` with the sentences, partitioned by embedding cell.

    The centroids are the embeddings of `phrases` (e.g. those of the active topics) plus
    `num_clusters` k-means centroids. Large cells are split across multiple write tasks. The data
    and the cell bounds are committed atomically.
    """
    centroids = fit_centroids(sentences, num_clusters, encoder.dim)
    if phrases:
        centroids = np.vstack([centroids, normalize_rows(encoder.encode(phrases))])
    assigned_df = sentences.withColumn(CELL, assign_cell(col("embedding"), centroids))
    staging_path = target.stage(
        assigned_df.hint("rebalance", CELL), TableLayout((CELL,))
    )
    bounds = CellBounds.measure(
        scan_table(target.spark, staging_path, assigned_df.schema), centroids
    )
    serialized_bounds = {name: array.tolist() for name, array in vars(bounds).items()}
    target.adopt(staging_path, sentences.schema, (CELL,), bounds=serialized_bounds)


def filter_stored(
    table: Table, rule: RuleSpec, encoder: Encoder | None = None
) -> DataFrame:
    """Return the same rows as `filter_topic`, pruning cells or months that cannot match."""
    snapshot = table.head()
    if CELL not in snapshot.layout.partitions:
        return filter_topic(table.read(snapshot), rule, encoder)
    book = RuleBook.of(table.spark, {"rule": rule}, encoder)
    bounds = CellBounds(
        **{name: np.array(v) for name, v in snapshot.properties["bounds"].items()}
    )

    def build_cell_filter(leaf: Leaf, negated: bool) -> Column:
        if leaf.kind != "Similarity":
            return lit(True)
        cells = bounds.possible_cells(leaf, negated, book.vector(leaf.value.phrase))
        return array_contains(array_literal(cells, "int"), col(CELL))

    partition_filter = combine_leaves(book.topics[0].rule, build_cell_filter)
    return table.read(snapshot).filter(partition_filter).filter(book.matches_any())


def preview_stored(
    table: Table,
    rule: RuleSpec,
    encoder: Encoder | None = None,
    limit: int = PREVIEW_SIZE,
) -> DataFrame:
    """Return the same rows as `preview_topic`, scanning monthly partitions oldest first."""
    snapshot = table.head()
    if snapshot.layout.partitions == BY_MONTH:
        months = {partition[MONTH] for partition in table.partitions(snapshot)}
        if None not in months:
            month_starts = sorted(map(date.fromisoformat, months))
            return preview_by_month(
                table.read(snapshot), month_starts, rule, encoder, limit
            )
    return preview_matches(
        filter_stored(table, rule, encoder), table.read(snapshot), limit
    )
