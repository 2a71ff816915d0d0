"""DataFrame readers for stored tables, streaming landing directories and in-memory rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notesift.sources.files import get_single_file_stats

_MIN_TASK_BYTES = 128 << 10


def is_path(location: str) -> bool:
    """Return True if `location` contains a '/'. Any other location is a catalog table name."""
    return "/" in location


def scan_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet path or a catalog table, conformed to `schema`."""
    if not is_path(location):
        df = spark.table(location)
        return df if schema is None else df.to(schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(location)


def conform_to_schema(
    df: DataFrame, schema: StructType, column_map: Mapping[str, str]
) -> DataFrame:
    """Select, rename and cast the columns of `df` to match `schema`. Malformed values become null.

    `column_map` maps `schema` field names to source column names, which are matched literally,
    including periods and spaces. Matching is case-insensitive unless columns differ only by case.
    Raises ValueError unless each name resolves to exactly one column.
    """
    indices = [
        _find_column_index(column_map.get(name, name), df.columns)
        for name in schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.select(
        *(
            col(f"_{i}").try_cast(f.dataType).alias(f.name)
            for i, f in zip(indices, schema)
        )
    )


def repartition_single_file(
    df: DataFrame, path: str, partition_key: Column | None = None
) -> DataFrame:
    """Repartition a single-file input if scanning it would leave most cores idle.

    Spark can split a file only at row group boundaries, and one row group of compressed text can
    take minutes to process. Multi-file inputs, which include all large tables, are not shuffled.
    If an integer `partition_key` is given, rows are assigned by its value modulo the partition
    count, so rows with the same key land in the same partition.
    """
    spark = df.sparkSession
    file_stats = get_single_file_stats(spark, path) if is_path(path) else None
    if file_stats is None:
        return df
    size_bytes, num_row_groups = file_stats
    num_scan_tasks = min(num_row_groups, df.rdd.getNumPartitions())
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_tasks <= 2 * num_scan_tasks:
        return df
    return (
        df.repartition(num_tasks)
        if partition_key is None
        else df.repartitionById(num_tasks, partition_key)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _find_column_index(column: str, names: Sequence[str]) -> int:
    exact_matches = [i for i, name in enumerate(names) if name == column]
    matches = exact_matches or [
        i for i, name in enumerate(names) if name.lower() == column.lower()
    ]
    if len(matches) != 1:
        quantifier = "more than one" if matches else "no"
        raise ValueError(
            f"{quantifier} column {column!r} among {', '.join(map(repr, names))}"
        )
    return matches[0]
