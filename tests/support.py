"""Helpers for building small test DataFrames and comparing results."""

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, when
from pyspark.sql.types import StructType

from notesift.models.lexicon import cue_word_intent
from notesift.models.suite import TextModels
from notesift.schemas import INPUT_TABLES, ROLES
from notesift.sources.readers import create_local_df
from notesift.sources.tables import Table


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from mappings, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def sentence(
    source_id: str = "m1", pos: int = 0, text: str = "Some text", **overrides
) -> dict:
    """Build a tagged sentence record from default values and the given overrides."""
    return {
        "source_id": source_id,
        "source": "MENTOR",
        "createdatetime": at("2024-01-05 10:00"),
        "pidm": 1,
        "type": "Call",
        "sentence_text": text,
        "sentence_pos": pos,
        "sentiment": "neutral",
        "intent_type": "statement",
        "intent_score": 0.5,
        **{role: [] for role in ROLES},
        "embedding": None,
        "topics": [],
        **overrides,
    }


def write_inputs(spark: SparkSession, folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        df = make_df(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def make_failing_models(trigger_word: str) -> TextModels:
    """Build models that fail the job on any text containing `trigger_word`."""

    def failing_intent(text):
        return when(text.contains(trigger_word), raise_error("stop")).otherwise(
            cue_word_intent(text)
        )

    return TextModels(intent=failing_intent)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def run_concurrently(func: Callable, *args) -> list:
    """Call `func` on each argument in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, args))


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan, or the initial plan if the query has not run yet."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans whose nearest downstream exchange is a shuffle, not a broadcast."""
    shuffled_scans, stack = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        stack = [(level, node) for level, node in stack if level < depth] + [
            (depth, line[depth:])
        ]
        exchanges = [node for _, node in stack if re.match(r"\w*Exchange", node)]
        if "FileScan" in line and exchanges and exchanges[-1].startswith("Exchange"):
            shuffled_scans.append(line)
    return shuffled_scans


def measure_scanned_bytes(df: DataFrame) -> int:
    """Run the query and return the total size of the scanned files. The plan must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("filesSize").value()


def capture_write_plans(monkeypatch) -> list[str]:
    """Patch `Table.stage` to append the physical plan of each write to the returned list."""
    plans, original_stage = [], Table.stage

    def spy_stage(table, df, layout):
        plans.append(get_physical_plan(df))
        return original_stage(table, df, layout)

    monkeypatch.setattr(Table, "stage", spy_stage)
    return plans


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the Spark jobs started in the block."""
    job_ids = []
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{tuple(actual_row)} != {expected_row}"
    assert len(actual) == len(expected)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sort_key(value) -> tuple:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0 if value is None else 2,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, value)


def write_small_files(df: DataFrame, folder: Path, rows_per_file: int) -> DataFrame:
    """Split the rows, in order, across many small Parquet files and read them back."""
    folder.mkdir(parents=True)
    table = df.toArrow()
    for start in range(0, table.num_rows, rows_per_file):
        pq.write_table(
            table.slice(start, rows_per_file), folder / f"part {start}%.parquet"
        )
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))
