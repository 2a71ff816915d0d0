"""Prune files by scanning a few narrow columns before reading the wide ones.

Rows are stored roughly in arrival order, so one day's notes, or the sentences a batch replaces,
fall in a small fraction of a table's files. Spark's Parquet reader cannot exploit this on its own:
it does not skip row groups for TIMESTAMP_NTZ filters or for join keys.

A set of files is represented as a bounded-size bitmap of path hashes. A hash collision causes an
extra file to be read, which costs time but is safe because every caller also filters the rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, getbit, pmod, posexplode, xxhash64

from notesift.functions.columns import array_literal
from notesift.schemas import MONTH

# With fewer files, pruning saves too little to justify an extra Spark job.
MIN_FILES = 16

_BITS_PER_FILE = 4096
_MAX_BITS = 1 << 23


def split_by_matching_files(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows of files with at least one match, and all remaining rows.

    `filter_fn` takes a DataFrame and returns its matching rows. If `df` is not a scan of at least
    `MIN_FILES` files, all rows are returned in the first DataFrame.
    """
    indexed_df, num_bits = _add_file_index(df)
    if not num_bits:
        return df, df.limit(0)
    matched_files = filter_fn(indexed_df).select("_file").distinct().toArrow()
    in_matched_file = _is_file_in_bitmap(matched_files["_file"].to_numpy(), num_bits)
    return indexed_df.filter(in_matched_file).drop("_file"), indexed_df.filter(
        ~in_matched_file
    ).drop("_file")


def filter_with_file_pruning(
    df: DataFrame, conditions: Sequence[Column]
) -> list[DataFrame]:
    """Return one filtered DataFrame per condition, using a single scan to prune files for all."""
    indexed_df, num_bits = _add_file_index(df)
    if not num_bits:
        return [df.filter(condition) for condition in conditions]
    evaluated_df = indexed_df.select(
        "_file", posexplode(array(*conditions)).alias("number", "holds")
    )
    matches = (
        evaluated_df.filter("holds").select("_file", "number").distinct().toArrow()
    )
    file_indices, condition_indices = (column.to_numpy() for column in matches)
    return [
        indexed_df.filter(
            _is_file_in_bitmap(file_indices[condition_indices == index], num_bits)
            & condition
        ).drop("_file")
        for index, condition in enumerate(conditions)
    ]


def is_partitioned_by_month(df: DataFrame) -> bool:
    """Return whether `df` is a direct read of a month-partitioned table, so filters can use `MONTH`."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "Project" and MONTH in plan.child().schema().fieldNames()


def _add_file_index(df: DataFrame) -> tuple[DataFrame, int]:
    """Return `df` with a `_file` bitmap index and the bitmap size, or `(df, 0)` to skip pruning."""
    num_files = 0 if df.isStreaming else len(df._jdf.inputFiles())
    if num_files < MIN_FILES:
        return df, 0
    num_bits = min(num_files * _BITS_PER_FILE, _MAX_BITS)
    try:
        return (
            df.withColumn("_file", pmod(xxhash64("_metadata.file_path"), num_bits)),
            num_bits,
        )
    except AnalysisException:
        return df, 0


def _is_file_in_bitmap(file_indices: np.ndarray, num_bits: int) -> Column:
    bitmap = np.zeros(num_bits, bool)
    bitmap[file_indices] = True
    bitmap_words = array_literal(
        np.packbits(bitmap, bitorder="little").view("<i8").tolist(), "long"
    )
    return getbit(bitmap_words[expr("int(_file div 64)")], expr("int(_file % 64)")) == 1
