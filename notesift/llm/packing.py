"""Pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit
decreasing. A lower bound from dual feasible functions (Fekete and Schepers, "New classes of fast
lower bounds for bin packing problems", 2001) certifies the partitions that are packed optimally.
In the other partitions, pieces from partially filled sequences are reshuffled and repacked until
the sequence count stops decreasing. Only row ids and lengths are shuffled in these passes, not
token ids.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from notesift.llm.corpus import with_result_columns
from notesift.sources.workspace import materialize

_STAIRCASES = 20
_PLACEMENT_SCHEMA = "number long, length long, sequence_id long, offset long, is_full boolean, certified boolean"
_FINALIZED_CONDITION = "is_full OR certified"


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces, the number of sequences used, and a lower bound for any packing."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


@dataclass(frozen=True)
class _PackingPass:
    places: DataFrame
    partitions: int
    sequences: int
    open_sequences: int
    open_pieces: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 20_000,
    max_exchanges: int | None = None,
) -> PackingResult:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`, contiguous from 0.

    `certified` indicates whether the partition that placed the row met its lower bound. Duplicate
    rows are placed separately, and pieces of equal length are placed in input order. Empty input
    produces no sequences. A length that is null or outside 1 to `capacity` raises ValueError. Other
    columns are passed through, including nulls, unless an added column replaces them.

    Repacking continues until a pass saves no sequences, or for at most `max_exchanges` passes.
    """
    numbered = materialize(
        pieces.select(
            monotonically_increasing_id().alias("number"),
            col("length").cast("long"),
            struct("*").alias("row"),
        )
    )
    histogram = _length_histogram(numbered, capacity)

    def run_pass(pending: DataFrame, num_pieces: int, seed: int) -> _PackingPass:
        return _pack_partitions(
            pending, math.ceil(num_pieces / partition_pieces) or 1, capacity, seed
        )

    current = run_pass(numbered, int(histogram.sum()), 0)
    finalized = []
    num_sequences = current.sequences
    exchange_limit = math.inf if max_exchanges is None else max_exchanges
    while (
        current.open_pieces
        and current.partitions > 1
        and len(finalized) < exchange_limit
    ):
        pending = current.places.filter(f"NOT ({_FINALIZED_CONDITION})")
        repacked = run_pass(pending, current.open_pieces, len(finalized) + 1)
        if repacked.sequences >= current.open_sequences:
            break
        num_sequences -= current.open_sequences - repacked.sequences
        finalized.append(current.places.filter(_FINALIZED_CONDITION))
        current = repacked

    placements = reduce(DataFrame.union, finalized, current.places).drop("length")
    packed_pieces = with_result_columns(
        numbered.join(placements.hint("shuffle_hash"), "number"),
        **{name: col(name) for name in ("sequence_id", "offset", "certified")},
    )
    return PackingResult(packed_pieces, num_sequences, lower_bound(histogram))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the bins needed for `histogram[n]` items of each length `n`.

    The bin capacity is the histogram's last index.

    A dual feasible function rescales lengths so that any items that fit in a bin still fit. The
    functions used here drop items shorter than a margin, give a whole bin to items within that
    margin of the capacity, and either leave the rest unchanged or round them down with a staircase
    function. Every margin is evaluated.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    margins = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = histogram.sum() - np.cumsum(histogram)[capacity - margins]
    scalings = [(lengths, capacity)]
    for num_steps in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod((num_steps + 1) * lengths, capacity)
        scalings.append(
            (
                np.where(remainder == 0, num_steps * lengths, step * capacity),
                num_steps * capacity,
            )
        )

    def compute_bound(scaled_lengths: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.cumsum(histogram * scaled_lengths)
        medium_item_totals = prefix_sums[capacity - margins] - prefix_sums[margins - 1]
        return int((large_item_counts - (-medium_item_totals // bin_size)).max())

    return max(compute_bound(*scaling) for scaling in scalings)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin that has space for it.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    free_space_mask = 0  # Bit n is set while some bin has exactly n free slots.
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_index
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _pack_partitions(
    pieces: DataFrame, num_partitions: int, capacity: int, seed: int
) -> _PackingPass:
    def pack_partition(partition: pa.Table) -> pa.Table:
        sorted_pieces = partition.sort_by(
            [("length", "descending"), ("number", "ascending")]
        )
        row_ids = sorted_pieces["number"].to_numpy()
        lengths = sorted_pieces["length"].to_numpy()
        bin_ids, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
        bin_loads = np.bincount(bin_ids, lengths)
        min_bins = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        return pa.table(
            {
                "number": row_ids,
                "length": lengths,
                "sequence_id": row_ids[bin_ids],
                "offset": offsets,
                "is_full": bin_loads[bin_ids] == capacity,
                "certified": np.full(
                    len(row_ids), np.count_nonzero(bin_loads) == min_bins
                ),
            }
        )

    partition_key = pmod(xxhash64(lit(seed), "number"), lit(num_partitions)).alias(
        "partition"
    )
    partitioned = pieces.select("number", "length", partition_key).repartition(
        num_partitions, "partition"
    )
    placements = materialize(
        partitioned.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )
    is_first = col("offset") == 0
    is_open = ~expr(_FINALIZED_CONDITION)
    counts = placements.agg(
        count_if(is_first), count_if(is_first & is_open), count_if(is_open)
    )
    return _PackingPass(placements, num_partitions, *counts.first())
