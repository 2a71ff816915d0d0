"""Reshard stored documents with minimal data movement.

A minimum-cost flow from the old shard sizes to the new capacities determines how many bytes each
old shard keeps or transfers to each new shard. Treating a shard's files as concatenated, those byte
counts map to blocks of consecutive rows. Files entirely within a retained block are left in place;
the others are rewritten by the tasks that read them, so no text is shuffled.
"""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    element_at,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from notesift.llm.corpus import text_or_empty, with_result_columns
from notesift.llm.flow import min_cost_flow
from notesift.llm.groups import join_lookup
from notesift.sources.files import StorageFolder
from notesift.sources.readers import create_local_df
from notesift.sources.workspace import materialize

CostFunction = Callable[[int, int], int]

_RANGE_ROWS = 1024
_WHOLE_FILE = 2**63 - 1


@dataclass(frozen=True)
class Shards:
    """Sharded Parquet documents. `manifest` lists each `part`'s path, shard, row count and size.

    A part is a whole file, or up to `span` rows of one. For a partitioned table, `base` is the
    table's root path. A document's size is the UTF-8 byte length of its text (0 if null) plus one.
    """

    manifest: DataFrame
    schema: StructType

    @classmethod
    def from_table(cls, spark: SparkSession, path: str, count: int) -> "Shards":
        """Assign a table's files to `count` shards, round-robin in path order.

        If there are fewer files than shards, equal-sized row ranges are assigned instead. Partition
        columns are treated as regular columns.
        """
        table, base_path = _open_table(spark, path)
        rows_per_part = _WHOLE_FILE
        if len(table.inputFiles()) < count:
            rows_per_part = math.ceil(table.count() / count) or 1
        shard = (row_number().over(Window.orderBy("part")) - 1) % count
        manifest = _part_stats(table, base_path, rows_per_part).withColumn(
            "shard", shard
        )
        return cls(materialize(manifest), table.schema)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        """Load the shards that `reshard` wrote to `folder`."""
        schema = spark.read.parquet(f"{folder}/schema").schema
        return cls(spark.read.parquet(f"{folder}/manifest"), schema)

    def sizes(self) -> dict[int, int]:
        """Return the size of each non-empty shard."""
        return dict(sorted(self.manifest.groupBy("shard").agg(F.sum("size")).collect()))

    def equal_capacities(self, count: int) -> list[int]:
        """Split the total size into `count` capacities that differ by at most one byte."""
        base_capacity, remainder = divmod(sum(self.sizes().values()), count)
        return [base_capacity + (shard < remainder) for shard in range(count)]

    def read(self) -> DataFrame:
        """Read all documents with their `size`, `shard` and `slot` (gapless 0-based index in it).

        These three columns overwrite any stored columns of the same name.
        """
        files = self.manifest.select(
            "part", "shard", _offset_in_shard("rows").alias("first_slot")
        )
        return with_result_columns(
            join_lookup(
                self.rows_of(self.manifest), files, "part", spread_by=["row_index"]
            ),
            size=col("size"),
            shard=col("shard"),
            slot=col("first_slot") + col("row_index"),
        )

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Return (part, row_index, size, row) for every row of the given manifest files."""
        spark, paths_by_scan = files.sparkSession, {}
        for base_path, rows_per_part, path in (
            files.select("base", "span", "path").distinct().collect()
        ):
            escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))
            paths_by_scan.setdefault((base_path, rows_per_part), []).append(
                escaped_path
            )
        scans = (
            _row_locations(
                spark.read.schema(self.schema).load(
                    paths, "parquet", **_base_path_options(base_path)
                ),
                rows_per_part,
            )
            for (base_path, rows_per_part), paths in (
                paths_by_scan or {(None, _WHOLE_FILE): []}
            ).items()
        )
        return reduce(DataFrame.union, scans)


def reshard(
    old_shards: Shards,
    capacities: Sequence[int],
    folder: str,
    cost: CostFunction = lambda source, target: int(source != target),
) -> Shards:
    """Redistribute documents into shards of the given capacities, writing to a new `folder`.

    `cost` is the integer cost of moving one byte from an old shard to a new one. The new manifest
    is written last and references untouched files in place; existing data is never modified.

    A document is assigned by its middle byte, so a shard deviates from its capacity by at most half
    a document, however long, at each end of every block it receives. Null and empty texts have
    size 1. Rows are identified by file and position: null IDs, duplicate rows and identical texts
    get no special handling and may land in different shards. All columns are preserved regardless
    of name, and rewritten files also store the former partition columns. Empty input produces no
    data files.
    """
    spark = old_shards.manifest.sparkSession
    files = old_shards.manifest.withColumn("start", _offset_in_shard("size"))
    end = col("start") + col("size")
    file_plan = materialize(
        files.join(
            broadcast(_plan_transfers(old_shards, capacities, cost)), "shard"
        ).withColumn("untouched", (end <= col("kept")) & (col("span") == _WHOLE_FILE))
    )
    files_to_rewrite = file_plan.filter("NOT untouched")
    rows = old_shards.rows_of(files_to_rewrite)

    target_shard = element_at(
        F.filter("blocks", lambda block: block["first_row"] <= col("row_index")), -1
    )["target"]
    # The partition column name must not collide with any document column.
    partition_col = (
        "shard"
        if "shard" not in map(str.lower, old_shards.schema.names)
        else f"s{uuid.uuid4().hex}"
    )
    rows_with_blocks = join_lookup(
        rows, _blocks(rows, files_to_rewrite), "part", spread_by=["row_index"]
    )
    rows_with_blocks.select(
        "row.*", target_shard.alias(partition_col)
    ).write.partitionBy(partition_col).parquet(f"{folder}/data")

    reader = spark.read.schema(old_shards.schema).option("recursiveFileLookup", True)
    written_files = _part_stats(reader.parquet(f"{folder}/data")).withColumn(
        "shard", regexp_extract("path", r"=(\d+)/[^/]+$", 1).cast("int")
    )
    spark.createDataFrame([], old_shards.schema).limit(0).write.parquet(
        f"{folder}/schema"
    )
    untouched_files = file_plan.filter("untouched").select(*written_files.columns)
    untouched_files.union(written_files).write.parquet(f"{folder}/manifest")
    return Shards.load(spark, folder)


def _plan_transfers(
    old_shards: Shards, capacities: Sequence[int], cost: CostFunction
) -> DataFrame:
    """Return one row per old shard with the bytes `kept` and `transfers` as (end byte, target)."""
    sizes = old_shards.sizes()
    costs = np.array(
        [
            [cost(shard, new_shard) for new_shard in range(len(capacities))]
            for shard in sizes
        ]
    )
    rows = []
    for shard, bytes_sent in zip(
        sizes, min_cost_flow(list(sizes.values()), capacities, costs)
    ):
        targets = sorted(
            np.flatnonzero(bytes_sent).tolist(), key=lambda target: target != shard
        )
        transfers = list(zip(np.cumsum(bytes_sent[targets]).tolist(), targets))
        rows.append((shard, transfers[0][0] if targets[0] == shard else 0, transfers))
    schema = "shard int, kept long, transfers array<struct<end: long, target: int>>"
    return create_local_df(old_shards.manifest.sparkSession, rows, schema)


def _blocks(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Convert each part's byte transfers into `blocks` of rows, as (first_row, target).

    The cumulative byte sum is computed in two stages, within row ranges and across range totals,
    so no task has to sort a whole file.
    """
    row_sizes = materialize(
        rows.selectExpr(
            "part", "row_index", "size", f"row_index DIV {_RANGE_ROWS} AS range"
        )
    )
    range_offset = F.sum("size").over(
        Window.partitionBy("part").orderBy("range")
    ) - col("size")
    ranges = (
        row_sizes.groupBy("part", "range")
        .agg(F.sum("size").alias("size"))
        .join(files.select("part", "start", "transfers"), "part")
        .select(
            "part", "range", "transfers", (col("start") + range_offset).alias("start")
        )
    )
    row_end = F.sum("size").over(
        Window.partitionBy("part", "range").orderBy("row_index")
    )
    midpoint = col("start") + col("end") - shiftright(col("size") + 1, 1)
    target_shard = F.filter("transfers", lambda transfer: transfer["end"] > midpoint)[
        0
    ]["target"]
    return (
        row_sizes.withColumn("end", row_end)
        .join(ranges, ["part", "range"])
        .groupBy("part", target_shard.alias("target"))
        .agg(F.min("row_index").alias("first_row"))
        .groupBy("part")
        .agg(sort_array(collect_list(struct("first_row", "target"))).alias("blocks"))
    )


def _open_table(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    """Read all files under `path`, returning the table and its base path if it is partitioned."""
    files = spark.read.parquet(path, recursiveFileLookup=True)
    try:
        partitioned = spark.read.parquet(path)
    except AnalysisException:
        return files, None
    if partitioned.columns == files.columns:
        return files, None
    return partitioned, StorageFolder(spark, path).uri()


def _base_path_options(base_path: str | None) -> dict[str, str]:
    return {"basePath": base_path} if base_path else {}


def _row_locations(table: DataFrame, rows_per_part: int) -> DataFrame:
    metadata = table.metadataColumn("_metadata")
    part_number = call_function("div", metadata["row_index"], lit(rows_per_part))
    return table.select(
        struct(metadata["file_path"].alias("path"), part_number.alias("number")).alias(
            "part"
        ),
        (metadata["row_index"] % rows_per_part).alias("row_index"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        struct("*").alias("row"),
    )


def _part_stats(
    table: DataFrame, base_path: str | None = None, rows_per_part: int = _WHOLE_FILE
) -> DataFrame:
    parts = _row_locations(table, rows_per_part).groupBy("part")
    return parts.agg(F.count("*").alias("rows"), F.sum("size").alias("size")).select(
        "*",
        "part.path",
        lit(base_path).cast("string").alias("base"),
        lit(rows_per_part).cast("long").alias("span"),
    )


def _offset_in_shard(value: str) -> Column:
    return F.sum(value).over(Window.partitionBy("shard").orderBy("part")) - col(value)
