"""Versioned Parquet tables that tolerate interrupted writes and can be queried by name in SQL.

Spark cannot overwrite a Parquet directory while reading it, and an interrupted overwrite loses
the existing rows. A table is therefore replaced by writing a new directory and then committing a
pointer to it:

    <path>/data/write=<id>/    one version: a plain, optionally partitioned, Parquet directory
    <path>/_commits/<n>.json   the commit log; the highest n points to the current version
    <path>/_names/<name>       the catalog aliases that track the current version

Everything else uses native Spark features: batches and months are partitions, replaced by dynamic
partition overwrite, and a published table is a catalog table. Accumulating sentences are
partitioned *by month*, as `origin=<label>/created_month=<date>`, where the origin identifies the
source of the rows, such as 'batch'.

Old versions are left for a retention policy to expire. A table supports one writer at a time.
"""

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, year
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from notesift.functions.columns import all_of, any_of
from notesift.functions.dates import month_start
from notesift.schemas import CELL, MONTH
from notesift.sources.catalog import CatalogAlias, TableLayout
from notesift.sources.files import StorageFolder
from notesift.sources.readers import create_local_df, repartition_single_file
from notesift.sources.workspace import short_lived_folder

BATCH, ORIGIN = "batch_id", "origin"
BY_BATCH, BY_MONTH = (BATCH,), (ORIGIN, MONTH)

_PARTITION_COLUMN_TYPES = {
    BATCH: StringType(),
    ORIGIN: StringType(),
    MONTH: DateType(),
    CELL: IntegerType(),
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]
PartitionSpec = dict[str, str | None]


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 means the table has never been written."""

    version: int = 0
    schema: StructType | None = None
    folder: str | None = None
    layout: TableLayout = TableLayout()
    properties: dict = field(default_factory=dict)

    @property
    def stored_schema(self) -> StructType:
        """The data columns followed by the partition columns."""
        partition_fields = (
            StructField(name, _PARTITION_COLUMN_TYPES[name])
            for name in self.layout.partitions
        )
        return StructType([*self.schema, *partition_fields])

    @property
    def set_aside(self) -> "Commit | None":
        """Pending partitions: committed, but possibly not yet copied into the data directory."""
        folder = self.properties.get("set_aside")
        return replace(self, folder=folder, properties={}) if folder else None


class Table:
    """A versioned Parquet table. If `schema` is given, it reads as empty until its first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = StorageFolder(spark, path).uri()
        self._initial_schema = schema
        self._commits = StorageFolder(spark, f"{self.path}/_commits")
        self._names = StorageFolder(spark, f"{self.path}/_names")
        self._lock = threading.RLock()

    def head(self) -> Commit:
        """Return the latest commit."""
        filename = self._commits.last_name("*.json")
        if filename is None:
            return Commit(schema=self._initial_schema)
        metadata = json.loads(self._commits.read_bytes(filename))
        return Commit(
            int(filename.removesuffix(".json")),
            StructType.fromJson(metadata["schema"]),
            metadata["folder"],
            TableLayout(tuple(metadata["partitions"]), metadata["buckets"]),
            metadata["properties"],
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a commit, by default the latest. Replacing the table does not affect the result."""
        commit = commit or self.head()
        df = self._scan(commit)
        return df.select(*commit.schema.names) if commit.layout.partitions else df

    def read_with_origin(self) -> DataFrame:
        """Read a month-partitioned table, including its `ORIGIN` column."""
        head = self.head()
        origin = col(ORIGIN) if head.layout.partitions == BY_MONTH else lit("history")
        return self._scan(head).select(*head.schema.names, origin.alias(ORIGIN))

    def partitions(self, commit: Commit | None = None) -> list[PartitionSpec]:
        """List partition specs from directory names, without reading any data."""
        commit = commit or self.head()
        if not (partition_cols := commit.layout.partitions):
            return []
        paths = StorageFolder(self.spark, commit.folder).matching(
            "/".join(f"{c}=*" for c in partition_cols)
        )
        pairs = (
            (part.split("=") for part in path.split("/")[-len(partition_cols) :])
            for path in paths
        )
        return [
            {k: None if v == _NULL_PARTITION else unquote(v) for k, v in p}
            for p in pairs
        ]

    def replace(self, df: DataFrame, **properties) -> None:
        """Replace the rows, schema and properties. `df` may read from this table."""
        self._write(self.head(), df, TableLayout(), properties)

    def rewrite(self, transform: Transform) -> None:
        """Replace the table with the result of applying `transform` to its current rows."""
        head = self.settled_head()
        self._write(head, transform(self._rows_to_rewrite(head)), TableLayout(), {})

    def replace_by_month(self, df: DataFrame, buckets: int = 0, **properties) -> None:
        """Like `replace`, but partition by `ORIGIN` and `createdatetime` month, without a shuffle.

        Spark tracks bucketing only in its catalog, so `buckets` requires a published table.
        """
        self._write(
            self.head(),
            _add_month_column(df),
            TableLayout(BY_MONTH, buckets),
            properties,
        )

    def rewrite_by_month(self, transform: Transform) -> None:
        """Like `rewrite`, but partition the result as in `replace_by_month`. Preserves bucketing."""
        head = self.settled_head()
        month_index = 12 * year("createdatetime") + month("createdatetime")
        result_df = transform(self._rows_to_rewrite(head, month_index))
        self._write(
            head,
            _add_month_column(result_df),
            TableLayout(BY_MONTH, head.layout.buckets),
            {},
        )

    def replace_months(
        self, df: DataFrame, affected_partitions: Sequence[PartitionSpec], **properties
    ) -> None:
        """Overwrite only the `affected_partitions` of a month-partitioned table with `df`.

        The rows are staged and committed before any partition is modified. If the writer fails
        after that, readers use the staged files and the next writer completes the copy.
        """
        head = self.settled_head()
        if head.layout != TableLayout(BY_MONTH):
            raise ValueError(
                f"the table at {self.path} is not stored by month, or has buckets"
            )
        with short_lived_folder(self.spark) as folder:
            _add_month_column(df).write.parquet(folder, partitionBy=list(BY_MONTH))
            staged = replace(head, folder=folder)
            staged_partitions = self.partitions(staged)
            if all(partition in staged_partitions for partition in affected_partitions):
                self.set_properties(set_aside=folder, **properties)
                self.settled_head()
            else:
                # Dynamic partition overwrite cannot empty a partition, so write a new version.
                merged_df = (
                    self._scan(head)
                    .filter(~build_partition_filter(affected_partitions))
                    .union(self._scan(staged))
                )
                self._write(head, merged_df, head.layout, head.properties | properties)

    def settled_head(self) -> Commit:
        """Apply any pending partition overwrite, then return the latest commit."""
        head = self.head()
        if pending := head.set_aside:
            self._overwrite(head, self._scan(pending), self.partitions(pending))
            self.set_properties(set_aside=None)
            return self.head()
        return head

    def append(self, df: DataFrame, batch_id: str, **options: str) -> None:
        """Append a batch as a partition. Reusing an id overwrites it, so retries are idempotent.

        `options` are passed to the Parquet writer. Threads that share this instance may append
        concurrently.
        """
        with self._lock:
            head = self.settled_head()
            schema = head.schema or df.schema
            if _get_column_types(schema) != _get_column_types(df.schema):
                raise ValueError(
                    f"cannot append {df.schema.simpleString()} to {self.path}"
                )
            if head.folder is None:
                self.truncate(schema, BY_BATCH)
            elif head.layout.partitions != BY_BATCH:
                existing_df = self.read(head).withColumn(BATCH, lit("earlier"))
                self._write(head, existing_df, TableLayout(BY_BATCH), head.properties)
            head = self.head()
        batch_df = df.select(*schema.names, lit(batch_id).alias(BATCH))
        self._overwrite(head, batch_df, [{BATCH: batch_id}], **options)
        self.set_properties(delivery=batch_id)

    def truncate(
        self, schema: StructType, partitions: tuple[str, ...] = (), **properties
    ) -> None:
        """Commit a new, empty version."""
        self.adopt(self._empty_folder(), schema, partitions, **properties)

    def create_if_missing(
        self, schema: StructType, partitions: tuple[str, ...] = ()
    ) -> None:
        if self.head().version == 0:
            self.truncate(schema, partitions)

    def set_properties(self, **properties) -> None:
        """Update the JSON-serializable table properties without changing the data."""
        with self._lock:
            head = self.head()
            merged = head.properties | properties
            self._commit(replace(head, version=head.version + 1, properties=merged))

    def new_folder(self) -> str:
        """Return a unique path for a new version's data files."""
        return f"{self.path}/data/write={uuid.uuid4().hex}"

    def stage(self, df: DataFrame, layout: TableLayout = TableLayout()) -> str:
        """Write `df` to a new, uncommitted directory and return its path."""
        folder = self.new_folder()
        if aliases := self._catalog_names():
            aliases[0].write_next(df, folder, layout)
        elif layout.buckets:
            raise ValueError(
                f"publish the table at {self.path} before giving it buckets"
            )
        else:
            df.write.parquet(folder, partitionBy=list(layout.partitions) or None)
        return folder

    def adopt(
        self,
        folder: str,
        schema: StructType,
        partitions: tuple[str, ...] = (),
        **properties,
    ) -> None:
        """Commit existing files as the table's new version without copying them."""
        version = self.head().version + 1
        uri = StorageFolder(self.spark, folder).uri()
        self._commit(Commit(version, schema, uri, TableLayout(partitions), properties))

    def publish(self, name: str) -> None:
        """Register the table in the catalog, with its partition columns, and keep it in sync.

        The name is stored with the table, so publishing it again restores it in a new catalog.
        """
        head = self.head()
        alias = CatalogAlias(self.spark, name)
        schema = self._scan(head).schema
        if not self._names.contains(name):
            if alias.exists():
                raise ValueError(f"the catalog already has a table or view {name}")
            self._names.create_file(name, b"")
        alias.show(head.folder or self._empty_folder(), schema, head.layout)

    def _catalog_names(self) -> list[CatalogAlias]:
        return [CatalogAlias(self.spark, name) for name in self._names.names()]

    def _empty_folder(self) -> str:
        return StorageFolder(self.spark, self.new_folder()).make()

    def _write(
        self, head: Commit, df: DataFrame, layout: TableLayout, properties: dict
    ) -> None:
        schema = df.drop(*layout.partitions).schema
        self._commit(
            Commit(head.version + 1, schema, self.stage(df, layout), layout, properties)
        )

    def _overwrite(
        self,
        head: Commit,
        df: DataFrame,
        partitions: Sequence[PartitionSpec],
        **options: str,
    ) -> None:
        if not head.folder.startswith(f"{self.path}/data/"):
            raise ValueError(f"{head.folder} was adopted, and is never written to")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.options(**options).parquet(
            head.folder, partitionBy=list(head.layout.partitions)
        )
        with self._lock:
            for alias in self._show(head):
                alias.add_partitions(partitions)

    def _commit(self, commit: Commit) -> None:
        metadata = {
            "schema": commit.schema.jsonValue(),
            "folder": commit.folder,
            "properties": commit.properties,
            **commit.layout._asdict(),
        }
        self._commits.create_file(
            f"{commit.version:010d}.json", json.dumps(metadata).encode()
        )
        self._show(commit)

    def _show(self, commit: Commit) -> list[CatalogAlias]:
        aliases = self._catalog_names()
        for alias in aliases:
            alias.show(commit.folder, commit.stored_schema, commit.layout)
        return aliases

    def _scan(self, commit: Commit) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if commit.folder is None:
            return create_local_df(self.spark, [], commit.schema)
        df = self.spark.read.schema(commit.stored_schema).parquet(commit.folder)
        if pending := commit.set_aside:
            return df.filter(~build_partition_filter(self.partitions(pending))).union(
                self._scan(pending)
            )
        return df

    def _rows_to_rewrite(
        self, head: Commit, partition_key: Column | None = None
    ) -> DataFrame:
        if head.layout.buckets:
            return self.spark.table(self._show(head)[0].current).select(
                *head.schema.names
            )
        df = self.read(head)
        return (
            repartition_single_file(df, head.folder, partition_key)
            if head.folder
            else df
        )


def build_partition_filter(partitions: Sequence[PartitionSpec]) -> Column:
    """Build a predicate on partition columns only, so Spark can prune all other partitions."""
    predicates = (
        [col(name).eqNullSafe(value) for name, value in p.items()] for p in partitions
    )
    return any_of([all_of(conditions) for conditions in predicates])


def _add_month_column(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_start(col("createdatetime")))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
