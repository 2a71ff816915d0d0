"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance r match on all but at most r of their blocks, so each distinct
fingerprint is assigned to one shard per block combination and only needs to be looked up there.
Larger inputs use more blocks, and therefore longer keys. Executors build each shard's BK-tree, or
several trees for an oversized shard. The trees are broadcast to the probes if their estimated size
fits the broadcast limit, and are otherwise joined by shard. Exact duplicates share a fingerprint
and are collapsed into one node up front.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from notesift.llm.bits import choose_num_blocks, table_masks
from notesift.llm.bk_tree import build_tree, search_tree
from notesift.llm.corpus import keyed
from notesift.llm.groups import broadcast_limit, split_buckets
from notesift.operators.components import connected_components, build_star_forest
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

_NODE_BYTES = 16


def shingle_simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Return the 64-bit SimHash of a non-null text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.

    Only A-Z are lowercased, words are split on ASCII whitespace, and a shingle is consecutive words
    joined by spaces. A text with fewer than `shingle_words` words is a single shingle, and a text
    with no words has fingerprint 0.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(seed)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            compute_simhash(text.as_py()) for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every input row.

    Fingerprints within Hamming distance `radius` are linked. `component_id` is the smallest id in
    the row's connected component, including its own, and is null only if all those ids are null.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. A tied SimHash
    bit is 0. Texts are never truncated, duplicate rows get identical results, and other columns
    are ignored. Empty input returns an empty DataFrame. `tree_size` affects only the query plan.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(_cluster_fingerprints(fingerprints, radius, tree_size))
    component_ids = clusters.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    labeled_clusters = lookup_join(
        clusters, component_ids, ["root"], spread_by=["fingerprint"]
    )
    return lookup_join(
        fingerprints, labeled_clusters, ["fingerprint"], spread_by=["key"]
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties, including duplicate rows, are broken by
    row hashes.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), radius, tree_size
    )
    canonical_keys = clusters.groupBy("root").agg(F.min("first")["key"].alias("key"))
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    # A materialized key has nullable fields. An implicit cast in the join would reshuffle the texts.
    rows = keyed(docs).withColumn(
        "key", col("key").cast(canonical_keys.schema["key"].dataType)
    )
    deduplicated = rows.groupBy("key").agg(min_by("row", tiebreaker).alias("row"))
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def hamming_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = 2048
) -> DataFrame:
    """Return (node, parent) edges between distinct fingerprints.

    The edges have the same connectivity as all pairs within Hamming distance `radius`.
    """
    num_fingerprints = fingerprints.count()
    masks = table_masks(choose_num_blocks(num_fingerprints, radius), radius)
    num_entries = len(masks) * num_fingerprints
    num_shards = math.ceil(2 * num_entries / tree_size) or 1
    shard_ids = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), lit(num_shards))
        for mask in masks
    ]
    members = fingerprints.select(
        explode(array_distinct(F.array(*shard_ids))).alias("bucket"),
        col("fingerprint").alias("member"),
    )

    @arrow_udf("struct<nodes: array<long>, edges: array<long>>")
    def build_trees(parts: pa.Array) -> pa.Array:
        tree_columns = zip(*(build_tree(part.values.to_numpy()) for part in parts))
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in tree_columns]
        return pa.StructArray.from_arrays(arrays, ["nodes", "edges"])

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
                pairs = search_tree(*(array.values.to_numpy() for array in row), radius)
                yield build_star_forest(pairs[:, pairs[0] != pairs[1]])

    parts = split_buckets(members, tree_size)
    trees = materialize(
        parts.select("bucket", "part", "parts", build_trees("members").alias("tree"))
    )
    probes = trees.select(
        "bucket",
        explode(sequence("part", col("parts") - 1)).alias("part"),
        col("tree.nodes").alias("probes"),
    ).repartition("bucket", "part")
    if num_entries * _NODE_BYTES <= broadcast_limit(trees):
        trees = broadcast(trees)
    trees_with_probes = probes.join(trees, ["bucket", "part"]).select(
        "tree.*", "probes"
    )
    return trees_with_probes.mapInArrow(search_trees, "node long, parent long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = shingle_simhash(col("text"), shingle_words)
    return materialize(keyed(docs).select("key", fingerprint.alias("fingerprint")))


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its `first` row and its cluster's `root` fingerprint."""
    first_row = F.min(struct(col("key.doc_id").isNull().alias("has_no_id"), "key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row.alias("first"))
    )
    parents = connected_components(
        hamming_edges(distinct, radius, tree_size), "node", "parent"
    )
    return distinct.join(parents, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("parent", "fingerprint").alias("root")
    )
