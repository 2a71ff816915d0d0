"""Approximate nearest neighbour search for similar sentences in other documents.

The search uses a hierarchical inverted file (IVF) index. Randomly sampled stored sentences act as
cell pivots, and each stored sentence is assigned to the cell of its nearest pivot. Large cells are
split recursively using their own pivots. At each level a query probes its few nearest pivots
within the cells selected at the previous level, and it is finally compared with every sentence in
its leaf cells. Query cost is therefore logarithmic in the corpus size, and cell selection is the
only approximation. Skewed cells are split into tiles to bound the work per task, and each tile
returns only the top-k matches per query.

Embeddings dominate the data size, so they are shuffled once, to their tiles. The pivots of the
first two levels are a bounded sample that is broadcast; only deeper levels require a join.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    crc32,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from notesift.functions.matrices import row_blocks, to_lists, to_matrix
from notesift.functions.vectors import NORM_TOLERANCE
from notesift.operators.sampling import is_sampled
from notesift.schemas import DOCUMENT_KEY, EMBEDDING_DIM, SENTENCE_KEY
from notesift.skew import keys_fit_broadcast, lookup_join, top_per_group
from notesift.sources.readers import create_local_df
from notesift.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 << 20

_MATCH_KEY = [f"match_{name}" for name in SENTENCE_KEY]
_KEY_FIELDS = "source string, source_id string, sentence_pos int"
_PACKED = f"{_KEY_FIELDS}, vector binary"
_MATCHES = (
    f"{_KEY_FIELDS}, match_source string, match_source_id string, match_sentence_pos int, "
    "score double"
)
_SCORES_PER_BLOCK = 1 << 20


def find_similar_sentences(
    new_df: DataFrame,
    stored_df: DataFrame,
    count: int = 5,
    n_probes: int = 4,
    dim: int = EMBEDDING_DIM,
    cell_rows: int = 256,
    fanout: int = 1024,
    tile_rows: int = 20_000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the top `count` matches found for each new sentence, ranked by exact score.

    Both inputs must have unique sentence keys; only unit-norm embeddings are considered. Raising
    `n_probes` or `cell_rows` improves recall at a higher cost. Each level has up to `fanout` times
    as many cells as the previous one, and second-level pivots are limited to roughly
    `max_broadcast_bytes`.
    """
    corpus = _limit_duplicate_embeddings(_pack_embeddings(stored_df, dim), count)
    if size := corpus.count():
        search = partial(
            _find_top_k_in_tile, count, _collect_fallback_candidates(corpus, count)
        )
        n_cells = min(fanout, math.ceil(size / cell_rows))
        top_pivots = _sample_top_level_pivots(corpus, n_cells, size)
        sub_pivots = None
        n_subcells = min(
            n_cells * fanout,
            size // cell_rows,
            max_broadcast_bytes // top_pivots[0].nbytes,
        )
        if size > 4 * cell_rows * n_cells and n_subcells > n_cells:
            n_cells = n_subcells
            sub_pivots = _collect_second_level_pivots(corpus, n_subcells / size)
        assign_cells = _make_cell_assigner(new_df.sparkSession, top_pivots, sub_pivots)
        queries = materialize(
            _pack_embeddings(new_df, dim).withColumn(
                "cell", explode(assign_cells(n_probes))
            )
        )
        corpus = materialize(corpus.withColumn("cell", assign_cells(1)[0]))
        while size > 4 * cell_rows * n_cells and fanout > 1:
            n_cells = min(n_cells * fanout, size // cell_rows)
            queries, corpus = _split_cells(
                queries, corpus, n_cells / size, n_probes, tile_rows
            )
        matches = _in_tiles(queries, corpus, search, _MATCHES, tile_rows)
    else:
        matches = create_local_df(new_df.sparkSession, [], _MATCHES)

    rank_window = Window.partitionBy(*SENTENCE_KEY).orderBy(desc("score"), *_MATCH_KEY)
    return (
        matches.repartition(*SENTENCE_KEY)
        .groupBy(*SENTENCE_KEY, *_MATCH_KEY)
        .agg(F.max("score").alias("score"))
        .select(
            *SENTENCE_KEY,
            row_number().over(rank_window).alias("rank"),
            *_MATCH_KEY,
            "score",
        )
        .filter(col("rank") <= count)
    )


def _pack_embeddings(sentences: DataFrame, dim: int) -> DataFrame:
    """Serialize the unit-norm embeddings to binary, which Spark moves much faster than arrays."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, matrix = to_matrix(batch["embedding"], dim)
            norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
            is_unit = np.abs(norms - 1) <= NORM_TOLERANCE
            vectors = pa.array([row.tobytes() for row in matrix[is_unit]], pa.binary())
            yield batch.select(SENTENCE_KEY).take(indices[is_unit]).append_column(
                "vector", vectors
            )

    embedding = col("embedding").cast("array<float>")
    return sentences.select(*SENTENCE_KEY, embedding).mapInArrow(pack, _PACKED)


def _unpack_embeddings(rows: pa.Table | pa.Array) -> np.ndarray:
    vectors = rows["vector"] if isinstance(rows, pa.Table) else rows
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(
        len(vectors), -1
    )


def _limit_duplicate_embeddings(corpus: DataFrame, count: int) -> DataFrame:
    """Limit identical embeddings to `count` per document and `2 * count` overall.

    Excluding any one document still leaves `count` copies if that many exist, so scores are
    unaffected. This stops mass e-mails, which no pivots can separate, from skewing a cell. Hashes
    are counted first so that this step only shuffles embeddings with more than `count` copies.
    """
    hash_cols = {"_hash": xxhash64("vector"), "_checksum": crc32("vector")}
    hashed = materialize(corpus.withColumns(hash_cols))

    def limit_duplicates(df: DataFrame) -> DataFrame:
        per_document = top_per_group(
            df, [*hash_cols, *DOCUMENT_KEY], ["sentence_pos"], count
        )
        overall = top_per_group(per_document, [*hash_cols], SENTENCE_KEY, 2 * count)
        return materialize(overall.select(*corpus.columns))

    hot_keys = materialize(
        hashed.groupBy(*hash_cols).count().filter(col("count") > count).drop("count")
    )
    if not keys_fit_broadcast(hot_keys):
        return limit_duplicates(hashed)
    rare, frequent = (
        hashed.join(broadcast(hot_keys), [*hash_cols], how) for how in ("anti", "semi")
    )
    return rare.select(*corpus.columns).union(limit_duplicates(frequent))


def _collect_fallback_candidates(corpus: DataFrame, count: int) -> pa.Table:
    """Collect fallback candidates for queries whose cells have too few rows from other documents.

    A document is contiguous in key order, so after excluding one, the first and last `count` rows
    still provide `count` candidates, or all remaining rows if there are fewer.
    """
    first = corpus.orderBy(*SENTENCE_KEY).limit(count)
    last = corpus.orderBy(*SENTENCE_KEY, ascending=False).limit(count)
    return first.union(last).distinct().toArrow()


def _sample_top_level_pivots(corpus: DataFrame, n_cells: int, size: int) -> np.ndarray:
    """Randomly sample at most `n_cells` vectors."""
    sampled = corpus.filter(
        is_sampled(SENTENCE_KEY, min(1.0, (2 * n_cells + 64) / size), "pivots")
    )
    return _unpack_embeddings(
        sampled.orderBy(xxhash64(*SENTENCE_KEY)).limit(n_cells).toArrow()
    )


def _collect_second_level_pivots(
    corpus: DataFrame, pivot_fraction: float
) -> np.ndarray | None:
    sampled = _sample_pivots(corpus, pivot_fraction)
    pivots = sampled.select("vector", xxhash64(*SENTENCE_KEY).alias("turn")).toArrow()
    return _unpack_embeddings(pivots.sort_by("turn")) if pivots.num_rows else None


def _sample_pivots(corpus: DataFrame, pivot_fraction: float) -> DataFrame:
    return corpus.filter(
        is_sampled(SENTENCE_KEY, pivot_fraction, f"pivots:{pivot_fraction}")
    )


def _make_cell_assigner(
    spark: SparkSession, top: np.ndarray, below: np.ndarray | None
) -> Callable[[int], Column]:
    """Broadcast one or two levels of pivots and return a function that finds the nearest cells."""
    if below is None:
        find_cells, levels = _find_nearest_indices, (top,)
    else:
        parents = _find_nearest_indices(below, top)[:, 0]
        order = np.argsort(parents, kind="stable")
        starts = np.searchsorted(parents[order], np.arange(len(top) + 1))
        find_cells, levels = _find_nearest_subcells, (top, below[order], starts)
    broadcast_levels = spark.sparkContext.broadcast(levels)

    def assign_cells(n_probes: int) -> Column:
        def nearest_cells_batch(vectors: pa.Array) -> pa.Array:
            return to_lists(
                find_cells(
                    _unpack_embeddings(vectors), *broadcast_levels.value, n_probes
                )
            )

        return array_remove(
            arrow_udf(nearest_cells_batch, ArrayType(LongType()))("vector"), -1
        )

    return assign_cells


def _find_nearest_subcells(
    vectors: np.ndarray,
    top: np.ndarray,
    below: np.ndarray,
    starts: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return each vector's `count` nearest subcells within its `count` nearest top-level cells.

    Results are padded with -1. The pivots of top-level cell n start at `below[starts[n]]`. A
    top-level cell with no such pivots is left unsplit and gets the id `len(below) + n`.
    """
    top_cells = _find_nearest_indices(vectors, top, count)
    cells = np.full((*top_cells.shape, count), -1)
    similarity = np.full(cells.shape, -np.inf, np.float32)
    order = np.argsort(top_cells, axis=None)
    parents, offsets = np.unique(top_cells.flat[order], return_index=True)
    for parent, flat_indices in zip(parents, np.split(order, offsets[1:]), strict=True):
        rows, probe = np.divmod(flat_indices, top_cells.shape[1])
        members = vectors[rows]
        pivots = below[starts[parent] : starts[parent + 1]]
        for rank, nearest in enumerate(_find_nearest_indices(members, pivots, count).T):
            cells[rows, probe, rank] = starts[parent] + nearest
            similarity[rows, probe, rank] = np.einsum(
                "ij,ij->i", members, pivots[nearest]
            )
    top_k = np.argsort(-similarity.reshape(len(vectors), -1), kind="stable")[:, :count]
    unsplit_cells = np.where(
        starts[top_cells] == starts[top_cells + 1], len(below) + top_cells, -1
    )
    return np.hstack(
        [np.take_along_axis(cells.reshape(len(vectors), -1), top_k, 1), unsplit_cells]
    )


def _split_cells(
    queries: DataFrame,
    corpus: DataFrame,
    pivot_fraction: float,
    n_probes: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Reassign queries and corpus rows to the next level, sampling pivots in proportion to cell size.

    A cell with no pivots is left unsplit. If a cell's pivots span several tiles, each corpus row is
    assigned to its nearest pivot in every tile.
    """
    sampled = _sample_pivots(corpus, pivot_fraction)
    pivots = materialize(sampled.withColumn("subcell", xxhash64("cell", *SENTENCE_KEY)))

    def assign_next_level(df: DataFrame, count: int) -> DataFrame:
        schema = f"{_PACKED}, cell long, nearness float"
        return materialize(
            _in_tiles(
                df, pivots, partial(_assign_to_subcells, count), schema, tile_rows
            )
        )

    candidates = assign_next_level(queries, n_probes)
    is_unsplit = col("nearness").isNull()
    sort_keys = [desc("nearness"), "cell"]
    top_k = top_per_group(
        candidates.filter(~is_unsplit), SENTENCE_KEY, sort_keys, n_probes
    )
    assigned_queries = (
        top_k.drop("rank").union(candidates.filter(is_unsplit)).drop("nearness")
    )
    return materialize(assigned_queries), assign_next_level(corpus, 1).drop("nearness")


def _assign_to_subcells(count: int, rows: pa.Table, pivots: pa.Table) -> pa.Table:
    """Emit each row once for each of its `count` nearest pivots, with the cell and similarity."""
    cells = rows["cell"]
    similarity = pa.nulls(rows.num_rows, pa.float32())
    if pivots.num_rows:
        pivots = pivots.sort_by("subcell")
        vectors = _unpack_embeddings(rows)
        pivot_vectors = _unpack_embeddings(pivots)
        by_rank = _find_nearest_indices(vectors, pivot_vectors, count).T
        dot_products = [
            np.einsum("ij,ij->i", vectors, pivot_vectors[nearest])
            for nearest in by_rank
        ]
        rows = pa.concat_tables([rows] * len(by_rank))
        cells = pivots["subcell"].take(by_rank.ravel())
        similarity = pa.array(np.hstack(dot_products))
    projected = rows.select([*SENTENCE_KEY, "vector"])
    return projected.append_column("cell", cells).append_column("nearness", similarity)


def _in_tiles(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Hash each cell's left and right rows into slices and apply `work` to each left-right pair."""

    def count_slices(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(F.count("*") / tile_rows).alias(f"{side}_slices")
        )

    grid = materialize(
        count_slices(left, "left")
        .join(count_slices(right, "right"), "cell", "left")
        .fillna(1)
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            lookup_join(df, grid, ["cell"], spread_by=SENTENCE_KEY)
            .withColumn(side, pmod(xxhash64(*SENTENCE_KEY), col(f"{side}_slices")))
            .withColumn(
                other_side, explode(sequence(lit(0), col(f"{other_side}_slices") - 1))
            )
            .drop("left_slices", "right_slices")
            .groupBy("cell", "left", "right")
        )

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return work(left_rows, right_rows) if left_rows.num_rows else pa.table({})

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(process_tile, schema)


def _find_top_k_in_tile(
    count: int, reserve: pa.Table, queries: pa.Table, corpus: pa.Table
) -> pa.Table:
    if corpus.num_rows == 0:
        return _find_top_k_matches(queries, reserve, count)
    matches = _find_top_k_matches(queries, corpus, count)
    if matches.num_rows == count * queries.num_rows:
        return matches
    return pa.concat_tables([matches, _find_top_k_matches(queries, reserve, count)])


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return each query's top candidates from other documents, scored in double precision."""
    query_vecs = _unpack_embeddings(queries)
    candidate_vecs = _unpack_embeddings(candidates)
    query_docs, candidate_docs = np.split(
        _encode_document_keys(queries, candidates), [len(query_vecs)]
    )
    top_k = _find_nearest_indices(
        query_vecs,
        candidate_vecs,
        count,
        lambda block: query_docs[block, None] == candidate_docs,
    )
    query_idx, ranks = np.nonzero(top_k >= 0)
    match_idx = top_k[query_idx, ranks]
    scores = np.empty(len(query_idx))
    for block in row_blocks(len(query_idx), query_vecs.shape[1]):
        pairs = query_vecs[query_idx[block]], candidate_vecs[match_idx[block]]
        scores[block] = np.einsum("ij,ij->i", *pairs, dtype=np.float64)
    keys = [
        *queries.select(SENTENCE_KEY).take(query_idx),
        *candidates.select(SENTENCE_KEY).take(match_idx),
    ]
    return pa.table([*keys, scores], [*SENTENCE_KEY, *_MATCH_KEY, "score"])


def _encode_document_keys(*tables: pa.Table) -> np.ndarray:
    """Encode each row's document key as an integer id that is unique per document across tables."""
    keys = pa.concat_tables([table.select(DOCUMENT_KEY) for table in tables])
    source, source_id = (
        pc.rank(column, tiebreaker="dense").to_numpy() for column in keys
    )
    return source * (keys.num_rows + 1) + source_id


def _find_nearest_indices(
    vectors: np.ndarray,
    targets: np.ndarray,
    count: int = 1,
    ruled_out: Callable[[slice], np.ndarray] | None = None,
) -> np.ndarray:
    """Return the indices of each vector's nearest targets, or -1 where no eligible target remains."""
    indices = np.empty((len(vectors), min(count, len(targets))), np.int64)
    for block in row_blocks(len(vectors), len(targets), _SCORES_PER_BLOCK):
        scores = vectors[block] @ targets.T
        if ruled_out is not None:
            scores[ruled_out(block)] = -np.inf
        rows = np.arange(len(scores))
        for rank in range(indices.shape[1]):
            best = scores.argmax(axis=1)
            indices[block, rank] = np.where(scores[rows, best] > -np.inf, best, -1)
            scores[rows, best] = -np.inf
    return indices
