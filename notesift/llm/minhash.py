"""Cluster texts using MinHash LSH and the exact Jaccard similarity of their word shingles."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    collect_list,
    explode,
    octet_length,
    struct,
    xxhash64,
)

from notesift.llm.groups import join_lookup, split_buckets
from notesift.llm.words import (
    GOLDEN_RATIO_64,
    WordBlock,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    iter_word_blocks,
)
from notesift.operators.components import connected_components, build_star_forest
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

_SHINGLES_PER_BATCH = 4096
_BYTES_PER_WEIGHT = 8 << 10
_ENTRY_COLUMNS = ("bucket", "member", "weight")


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Two texts match if their Jaccard similarity is at least `threshold`.

    Bands are tuned so that a pair exactly at the threshold collides with probability at least
    `recall`, using at most `max_hashes` hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 64

    def bands(self, max_band_size: int = 0) -> tuple[int, int]:
        """Return (band count, hashes per band) for the largest band size that meets the recall."""
        for band_size in range(max_band_size or self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // band_size + 1):
                if (1 - self.threshold**band_size) ** num_bands <= 1 - self.recall:
                    return num_bands, band_size
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    num_bands: int,
    band_size: int,
) -> np.ndarray:
    """Return a (texts, bands) array of LSH keys. Text i has `counts[i]` shingles at `starts[i]`."""
    text_shingles = shingles[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)[:-1]
    keys = np.zeros((num_bands, len(starts)), np.uint64)
    for hash_index in range(num_bands * band_size):
        # Multiplying by an odd number permutes the 64-bit hashes.
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=hash_index) | 1)
        keys[hash_index % num_bands] *= GOLDEN_RATIO_64
        keys[hash_index % num_bands] += np.minimum.reduceat(
            text_shingles * multiplier, offsets
        )
    return keys.view(np.int64).T


def band_entries(
    keys: np.ndarray, members: np.ndarray, byte_sizes: np.ndarray
) -> np.ndarray:
    """Return an array with rows (bucket, member, weight) and one column per band of each text.

    A large text is weighted as several members, which bounds the byte size of each bucket part.
    """
    weights = -(-byte_sizes // _BYTES_PER_WEIGHT)
    return np.vstack(
        [keys.ravel(), np.repeat([members, weights], keys.shape[1], axis=1)]
    )


def find_bucket_collisions(
    texts: DataFrame,
    build_entries: Callable[[WordBlock], np.ndarray],
    task_bytes: int = 16 << 20,
) -> DataFrame:
    """Return (bucket, member, weight) for buckets with multiple members. Rows may be duplicated.

    Nearly all buckets have a single entry, so entries are shuffled as arrays instead of rows. Each
    task receives the buckets for about `task_bytes` of text. A block of text sends at most one
    entry per bucket to that bucket's task, so a hot bucket does not cause skew.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_tasks = math.ceil(total_bytes / task_bytes)

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _partition_entries(build_entries(words), num_tasks)
                for words in iter_word_blocks(batch["text"])
            )

    def filter_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if arrays := [
            [batch[name].flatten().to_numpy() for name in _ENTRY_COLUMNS]
            for batch in batches
        ]:
            entries, _, has_collision = _sort_by_bucket(np.hstack(arrays))
            yield pa.record_batch(
                list(entries[:, has_collision & (entries[2] > 0)]), _ENTRY_COLUMNS
            )

    return (
        texts.select("text")
        .mapInArrow(
            emit_entries,
            ", ".join(
                ["task int", *(f"{name} array<long>" for name in _ENTRY_COLUMNS)]
            ),
        )
        .repartitionById(num_tasks, "task")
        .mapInArrow(
            filter_collisions, ", ".join(f"{name} long" for name in _ENTRY_COLUMNS)
        )
    )


def _sort_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted entries, each bucket's start index and a per-entry collision mask.

    An entry collides if its bucket also contains a different entry.
    """
    entries = entries[:, np.argsort(entries[0])]
    bucket_starts = np.flatnonzero(np.diff(entries[0], prepend=~entries[0, :1]))
    mins, maxes = (
        ufunc.reduceat(entries[1:], bucket_starts, axis=1)
        for ufunc in (np.minimum, np.maximum)
    )
    has_collision = (mins != maxes).any(axis=0)
    return (
        entries,
        bucket_starts,
        np.repeat(has_collision, np.diff(bucket_starts, append=entries.shape[1])),
    )


def _partition_entries(entries: np.ndarray, num_tasks: int) -> pa.RecordBatch:
    """Partition entries by bucket, returning one row of arrays per task.

    Entries that already collide are partitioned by member instead. To keep the collision
    detectable, a zero-weight placeholder is sent with each one, and another to its bucket's task.
    """
    entries, bucket_starts, has_collision = _sort_by_bucket(entries)
    placeholders = entries * [[1], [0], [0]]
    by_bucket = np.where(has_collision, placeholders, entries)[:, bucket_starts]
    outgoing = np.hstack(
        [by_bucket, entries[:, has_collision], placeholders[:, has_collision]]
    )
    task_ids = (
        np.concatenate([by_bucket[0], *[entries[1, has_collision]] * 2]) % num_tasks
    )
    unique_task_ids, counts = np.unique(task_ids, return_counts=True)
    sorted_entries = outgoing[:, np.argsort(task_ids)]
    arrays = (
        pa.ListArray.from_arrays(lengths_to_offsets(counts), values)
        for values in sorted_entries
    )
    return pa.record_batch(
        [unique_task_ids.astype(np.int32), *arrays], ["task", *_ENTRY_COLUMNS]
    )


def cluster_candidates(
    collisions: DataFrame, texts: DataFrame, config: MinHashConfig, part_size: int
) -> DataFrame:
    """Return the (node, parent) `connected_components` of all matching pairs that share a bucket.

    `collisions` holds distinct rows from `find_bucket_collisions`, and `texts` holds each member's
    `digest` and `bytes`.

    An oversized bucket is first verified part by part, which merges a large group of near
    duplicates at linear cost. Only members outside its largest cluster are then compared with the
    rest of the bucket.
    """
    parts = materialize(split_buckets(collisions, part_size, "weight"))
    parents = connected_components(
        _verify_candidate_edges(parts, texts, config), "node", "parent"
    )
    oversized = parts.where("parts > 1")
    if oversized.isEmpty():
        return parents
    members = join_lookup(
        collisions,
        oversized.select("bucket").distinct(),
        "bucket",
        spread_by=["member"],
    )
    extra_edges = _verify_candidate_edges(
        _unresolved_tiles(members, parents, part_size), texts, config
    )
    return connected_components(parents.union(extra_edges), "node", "parent")


def _unresolved_tiles(
    bucket_members: DataFrame, parents: DataFrame, part_size: int
) -> DataFrame:
    """Return bounded-size `members` arrays that cover the pairs still to be compared.

    Each member outside its bucket's largest cluster is paired with every other bucket member.
    """
    members = materialize(
        bucket_members.withColumnRenamed("member", "node")
        .join(parents, "node", "left")
        .selectExpr(
            "bucket", "node AS member", "weight", "coalesce(parent, node) AS cluster"
        )
    )
    cluster_sizes = members.groupBy("bucket", "cluster").count()
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "cluster")).alias("largest")
    )
    flagged_members = lookup_join(
        members, largest_clusters, ["bucket"], spread_by=["member"]
    ).selectExpr(
        "struct(bucket, cluster != largest.cluster AS is_outside) AS bucket",
        "member",
        "weight",
    )
    parts = split_buckets(materialize(flagged_members), part_size, "weight").select(
        "bucket.*", "part", "members"
    )
    outside_parts = parts.where("is_outside").selectExpr(
        "bucket", "part AS own", "members AS outsiders"
    )
    return (
        outside_parts.join(parts, "bucket")
        .where("NOT is_outside OR own <= part")
        .select(array_union("outsiders", "members").alias("members"))
    )


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges with the same connectivity as the matching pairs in each `members` array."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, contents = batch["members"].flatten().flatten()
            shingles = _shingle_sets(contents, config.shingle_words)
            edges = []
            offset = 0
            for size in batch["members"].value_lengths().to_pylist():
                edges.append(
                    offset
                    + _jaccard_spanning_edges(
                        list(islice(shingles, size)), config.threshold
                    )
                )
                offset += size
            yield build_star_forest(digests.to_numpy()[np.hstack(edges)])

    return (
        tiles.where("size(members) > 1")
        .select("members")
        .distinct()
        .select(xxhash64("members").alias("tile"), explode("members").alias("digest"))
        .join(texts, "digest")
        .groupBy("tile")
        .agg(collect_list(struct("digest", "bytes")).alias("members"))
        .mapInArrow(verify_tiles, "node long, parent long")
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for words in iter_word_blocks(texts):
        starts = words.window_starts(shingle_words)
        shingles = ngram_hashes(words.hashes(), shingle_words)[starts]
        text_ids = words.owners[starts]
        is_first = ~pd.Index(
            shingles + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
        ).duplicated()
        distinct_shingles = shingles[is_first]
        offsets = np.searchsorted(
            text_ids[is_first], np.arange(len(words.bounds))
        ).tolist()
        yield from (distinct_shingles[start:end] for start, end in pairwise(offsets))


def _jaccard_spanning_edges(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a (2, n) array of edges connecting sets with Jaccard similarity >= `threshold`.

    There are always fewer edges than sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    columns = pd.factorize(np.concatenate(sets))[0]
    doc_freqs = np.bincount(columns)
    is_shared = doc_freqs[columns] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    blocks, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[columns[is_shared]], _SHINGLES_PER_BATCH
    )
    intersections = np.zeros((len(sets), len(sets)))
    for block in range(blocks.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), columns.max() + 1), np.float32)
        incidence[set_ids[blocks == block], columns[blocks == block]] = 1
        intersections += incidence @ incidence.T
    pairs = np.stack(
        np.nonzero(
            intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
    )
    pairs = pairs[:, pairs[0] < pairs[1]]
    return (
        pairs
        if pairs.shape[1] < len(sets)
        else np.stack(build_star_forest(pairs).columns)
    )
