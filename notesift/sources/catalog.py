"""Register Parquet directories as Spark catalog tables, with their partitioning and bucketing.

All tables created here are external, so renaming or dropping one never affects its data files.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notesift.schemas import SENTENCE_KEY
from notesift.sources.files import StorageFolder


class TableLayout(NamedTuple):
    """A table's partition columns and its number of buckets by sentence key (0 if unbucketed)."""

    partitions: tuple[str, ...] = ()
    buckets: int = 0


class CatalogAlias:
    """A stable table name that is repointed to each new version's directory.

    The next version is fully staged as `<name>__next`, then swapped in with two renames. Readers
    see the old data and schema throughout the write, and the new version right after the swap.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.current, self._next, self._previous = (
            ".".join(map(_quote_identifier, (name + suffix).split(".")))
            for suffix in ("", "__next", "__previous")
        )

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.current)

    def write_next(self, df: DataFrame, location: str, layout: TableLayout) -> None:
        """Write the next version to the staging table without publishing it."""
        self._drop(self._next)
        writer = df.write.format("parquet").option("path", location)
        if layout.buckets:
            writer = writer.bucketBy(layout.buckets, *SENTENCE_KEY)
        writer.saveAsTable(self._next, partitionBy=list(layout.partitions) or None)

    def show(self, location: str, schema: StructType, layout: TableLayout) -> None:
        """Point the table name at `location`, recovering from any interrupted write or swap."""
        if self._folder_of(self.current) == location:
            return
        if self._folder_of(self._next) != location:
            self._register_next(location, schema, layout)
        if self.exists():
            self._drop(self._previous)
            self._rename(self.current, self._previous)
        try:
            self._rename(self._next, self.current)
        finally:
            if not self.exists() and self._spark.catalog.tableExists(self._previous):
                self._rename(self._previous, self.current)
        self._drop(self._previous)

    def add_partitions(self, partitions: Iterable[Mapping[str, str | None]]) -> None:
        """Register partitions that were written directly to the table's location."""
        for partition in partitions:
            partition_spec = ", ".join(
                f"{column} = {_to_sql_literal(value)}"
                for column, value in partition.items()
            )
            self._spark.sql(
                f"ALTER TABLE {self.current} ADD IF NOT EXISTS PARTITION ({partition_spec})"
            )
        self._spark.catalog.refreshTable(self.current)

    def _register_next(
        self, location: str, schema: StructType, layout: TableLayout
    ) -> None:
        self._drop(self._next)
        statement = (
            f"CREATE TABLE {self._next} ({schema.toNullable().toDDL()}) USING parquet"
        )
        if layout.partitions:
            statement += f" PARTITIONED BY ({', '.join(layout.partitions)})"
        if layout.buckets:
            statement += f" CLUSTERED BY ({', '.join(SENTENCE_KEY)}) INTO {layout.buckets} BUCKETS"
        self._spark.sql(f"{statement} LOCATION {_to_sql_literal(location)}")
        if layout.partitions:
            self._spark.catalog.recoverPartitions(self._next)

    def _folder_of(self, name: str) -> str | None:
        if not self._spark.catalog.tableExists(name):
            return None
        metadata = {
            row[0]: row[1]
            for row in self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata.get("Type") != "EXTERNAL":
            raise ValueError(f"the catalog's {name} belongs to someone else")
        return StorageFolder(self._spark, metadata["Location"]).uri()

    def _drop(self, name: str) -> None:
        if self._folder_of(name):
            self._spark.sql(f"DROP TABLE {name}")

    def _rename(self, old_name: str, new_name: str) -> None:
        self._spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")


def _quote_identifier(identifier: str) -> str:
    return "`{}`".format(identifier.replace("`", "``"))


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'{}'".format(value.replace("\\", r"\\").replace("'", r"\'"))
    )
