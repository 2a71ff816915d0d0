import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from notesift.llm.packing import assemble_sequences, best_fit, lower_bound, pack_pieces
from notesift.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from notesift.sources.readers import create_local_df
from tests.llm.samples import documents, make_edge_case_rows, generate_text, rows_of


def optimal_bin_count(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of bins by trying every bin for every item."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = {(*free_space, capacity - first)} | {
        tuple(sorted((*free_space[:i], space - first, *free_space[i + 1 :])))
        for i, space in enumerate(free_space)
        if space >= first
    }
    return min(optimal_bin_count(rest, capacity, option) for option in options)


def reference_chunks(rows: list[tuple], path: str, size: int) -> list[tuple]:
    tokenizer, chunks = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), size)):
            chunk = np.array(ids[start : start + size], "<u4")
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_contiguous_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None)
@given(st.integers(1, 30), st.data())
def test_optimum_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=7))
    bound = lower_bound(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    bin_ids, _ = best_fit(sorted(lengths, reverse=True), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.bincount([34] * 10, minlength=101)) == 5
    assert lower_bound(np.bincount([70] * 4 + [40] * 4, minlength=101)) == 6


def test_best_fit_picks_fullest_bin_that_fits():
    assert best_fit([6, 5, 4, 3, 2], 12) == ([0, 0, 2, 2, 2], [0, 6, 0, 4, 7])
    assert best_fit([7, 5, 4, 1], 10) == ([0, 1, 1, 1], [0, 0, 5, 9])


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_chunks_match_full_text_tokenization(spark, name, word_by_word):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "It's é ́x ΟΔΟΣ 12.5 İstanbul, a). x<|endoftext|>y \x1c   'll"),
    ]
    # Intentionally garbled text, to cover every pair of adjacent character classes.
    rng = random.Random(1)
    alphabet = [*"AbJÉİßΣ中1'., \n\xa0\N{COMBINING CARON}", "<|endoftext|>"]
    rows += [(10 + n, "".join(rng.choices(alphabet, k=15))) for n in range(3000)]
    path = resolve_tokenizer_path(name)
    chunks = rows_of(
        tokenize_into_pieces(documents(spark, rows), path, 64, 0, word_by_word)
    )
    assert Counter(tuple(row.values()) for row in chunks) == Counter(
        reference_chunks(rows, path, 64)
    )


def test_chunks_are_recoverable_from_assembled_sequences(spark):
    docs = documents(spark, [(n, generate_text(n, 3 * n)) for n in range(20)] * 2)
    chunks_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), 32, 0, word_by_word=True
    )
    conflicting_columns_df = chunks_df.withColumns(
        {"number": lit("mine"), "offset": lit("replaced")}
    )
    packing = pack_pieces(conflicting_columns_df, 32)
    packed_rows = rows_of(packing.pieces)
    assert (
        packing.lower_bound
        <= packing.sequences
        == count_contiguous_sequences(packed_rows, 32)
    )
    sequences = {
        row["sequence_id"]: row for row in rows_of(assemble_sequences(packing.pieces))
    }
    for row in packed_rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["token_ids"][4 * row["offset"] :].startswith(row["token_ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )
        assert row["number"] == "mine"


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(3)
    lengths = [rng.randint(15, 60) for _ in range(3000)]
    chunks_df = create_local_df(spark, zip(lengths), "length long")
    without_exchanges = pack_pieces(
        chunks_df, 100, partition_pieces=100, max_exchanges=0
    )
    with_exchanges = pack_pieces(chunks_df, 100, partition_pieces=100)
    packed_rows = rows_of(with_exchanges.pieces)
    assert sorted(row["length"] for row in packed_rows) == sorted(lengths)
    assert with_exchanges.sequences == count_contiguous_sequences(packed_rows, 100)
    assert (
        with_exchanges.lower_bound
        <= with_exchanges.sequences
        < without_exchanges.sequences
    )


def test_exchanges_continue_while_sequence_count_decreases(spark):
    rng = random.Random(11)
    lengths = [rng.randint(15, 45) for _ in range(3000)]
    chunks_df = create_local_df(spark, zip(lengths), "length long").coalesce(1)
    capped = pack_pieces(chunks_df, 100, partition_pieces=100, max_exchanges=4)
    converged = pack_pieces(chunks_df, 100, partition_pieces=100)
    packed_rows = rows_of(converged.pieces)
    assert sorted(row["length"] for row in packed_rows) == sorted(lengths)
    assert converged.sequences == count_contiguous_sequences(packed_rows, 100)
    assert converged.lower_bound <= converged.sequences < capped.sequences


def test_equal_lengths_are_certified_without_exchanges(spark):
    packing = pack_pieces(create_local_df(spark, [(34,)] * 10, "length long"), 100)
    assert packing.sequences == packing.lower_bound == 5
    assert all(row["certified"] for row in rows_of(packing.pieces))


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(None,), (0,), (5,), (11,)], "length long"), 10
        )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 8, 0
    )
    packing = pack_pieces(chunks_df, 8)
    assert (rows_of(packing.pieces), packing.sequences, packing.lower_bound) == (
        [],
        0,
        0,
    )
