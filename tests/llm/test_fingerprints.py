import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, concat, lit

from notesift.llm.bits import choose_num_blocks, table_masks
from notesift.llm.corpus import keyed
from notesift.llm.fingerprints import (
    compare_revisions,
    count_neighbours,
    fingerprint_texts,
    fingerprint_similarity,
    find_near_fingerprint_pairs,
)
from notesift.sources.readers import create_local_df
from tests.llm.samples import (
    assert_preserves_input_rows,
    documents,
    edited,
    lowered,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    """Compute the unsigned SimHash. Like Spark, seed each word's hash with the previous one's."""
    words, bit_weights = [word.encode() for word in words_of(lowered(text))], np.zeros(
        64, int
    )
    for i in range(len(words)):
        shingle, hash_value = words[i : i + 2], 42
        for word in shingle:
            hash_value = xxhash.xxh64_intdigest(word, hash_value)
        bits = np.unpackbits(
            np.array([hash_value], "<u8").view(np.uint8), bitorder="little"
        )
        bit_weights += math.isqrt(16 * sum(map(len, shingle))) * np.where(bits, 1, -1)
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a bb A"),
        (2, "x" * 100 + " y z"),
        (3, "A  BB\na"),
        (9001, None),
    ]
    docs_df = documents(spark, rows)
    result = rows_of(
        fingerprint_texts(docs_df, [f"`{name}`" for name in docs_df.columns])
    )
    assert_preserves_input_rows(result, rows)
    assert all(
        row["fingerprint"] % 2**64 == reference_fingerprint(row["text"])
        for row in result
    )


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 600)
    texts = [
        text,
        edited(text, 1, edits=6),
        edited(text, 1, edits=120),
        generate_text(2, 600),
    ]
    original = lit(int(np.uint64(reference_fingerprint(text)).astype(np.int64)))
    fingerprints_df = fingerprint_texts(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    similarities = fingerprints_df.select(
        fingerprint_similarity(col("fingerprint"), original)
    ).collect()
    identical, few_edits, many_edits, unrelated = (row[0] for row in similarities)
    assert 1 == identical >= few_edits > many_edits > unrelated > 0.3


@pytest.mark.parametrize("radius", [2, 3])
@pytest.mark.parametrize("count", [0, 10**3, 10**6, 10**9, 10**12])
def test_key_space_scales_with_fingerprint_count(radius, count):
    masks = table_masks(choose_num_blocks(count, radius), radius)
    assert (
        min(2 ** (mask % 2**64).bit_count() for mask in masks) >= count
        and len(masks) < 100
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "part_size"),
    [(3, None, 512), (3, 5, 512), (4, 5, 8), (0, 1, 8)],
)
def test_finds_each_pair_within_hamming_radius_once(spark, radius, blocks, part_size):
    rng = random.Random(radius)
    values = [0, 2**63, 2**64 - 1]
    for base_value in (*values, rng.getrandbits(64)):
        for _ in range(50):
            flipped_bits = rng.sample(range(64), rng.randint(1, 3))
            values.append(base_value ^ sum(1 << bit for bit in flipped_bits))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, zip([*signed_values, *signed_values[:9], None]), "fingerprint long"
    )

    expected = [
        (low, high, distance)
        for low, high in combinations(sorted({*signed_values}), 2)
        if (distance := ((low ^ high) % 2**64).bit_count()) <= radius
    ]
    pairs_df = find_near_fingerprint_pairs(fingerprints_df, radius, blocks, part_size)
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_counts_neighbours_for_both_sides_of_each_pair(spark):
    pairs_df = create_local_df(spark, [(1, 2), (1, 3)], "low long, high long")
    assert dict(count_neighbours(pairs_df).collect()) == {1: 2, 2: 1, 3: 1}


def test_compare_revisions_matches_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 900)),
        (2, f"{generate_text(1, 900)} a"),
    ]
    docs_df = documents(spark, rows)
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    baseline_key = keyed(docs_df).filter("key.doc_id = 1").select("key").scalar()
    revisions_df = keyed(docs_df).select(
        "key",
        baseline_key.alias("other_key"),
        col("row.text").alias("a.b"),
        concat("text", lit(" and more")).alias("text"),
    )
    result = rows_of(compare_revisions(docs_df, revisions_df))
    assert sorted(str(row["a.b"]) for row in result) == sorted(
        str(text) for _, text in rows
    )
    for row in result:
        original, revised = fingerprints[row["a.b"]], reference_fingerprint(
            f"{row['a.b'] or ''} and more"
        )
        assert (row["fingerprint"] % 2**64, row["revised_fingerprint"] % 2**64) == (
            original,
            revised,
        )
        assert row["near_revised"] == 1 - (original ^ revised).bit_count() / 64
        assert (
            row["near_other"]
            == 1 - (original ^ fingerprints[generate_text(1, 900)]).bit_count() / 64
        )
        assert row["n_near"] == sum(
            0 < (original ^ x).bit_count() <= 3 for x in set(fingerprints.values())
        )
    assert any(row["n_near"] for row in result)


def test_empty_input_returns_no_rows(spark):
    fingerprints_df = fingerprint_texts(documents(spark, []))
    assert (
        rows_of(fingerprints_df)
        == rows_of(find_near_fingerprint_pairs(fingerprints_df))
        == []
    )
