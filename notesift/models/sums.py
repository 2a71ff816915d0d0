"""Distributed summation of fixed-size arrays, such as gradients or counts, over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Above this many tasks, partial sums are aggregated in Spark before being collected to the driver.
_MAX_COLLECTED_TASKS = 8


def summed_over_rows(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    max_collected_tasks: int = _MAX_COLLECTED_TASKS,
) -> np.ndarray:
    """Sum an array of the given `shape` over all rows in a single pass.

    Each task calls `add(total, batch)` to update its own zero-initialised accumulator. The result
    is independent of partitioning, and the amount of data collected is bounded by `shape`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add(total, batch)
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": indices.astype(np.int32), "addend": total.flat[indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "slot int, addend double")
    if rows.rdd.getNumPartitions() > max_collected_tasks:
        partial_sums = partial_sums.groupBy("slot").sum("addend")
    total = np.zeros(shape)
    np.add.at(total.ravel(), *(column.to_numpy() for column in partial_sums.toArrow()))
    return total
