import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from notesift.llm.bk_tree import build_tree, search_tree
from notesift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    find_connected_components,
    documents,
    edited,
    lowered,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)
from tests.support import get_physical_plan

ROWS = [
    *make_edge_case_rows(),
    *((n, edited(generate_text(1, 400), n, edits=1 + n % 3)) for n in range(60)),
    *((100 + n, generate_text(2, 50)) for n in range(40)),
    (None, generate_text(2, 50)),
    (200, "Four Words tie BITS"),
    (201, "four\twords\ntie  bits"),
]


def reference_fingerprint(text: str | None) -> int:
    words = words_of(lowered(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each row."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )

    def get_component_id(value: int) -> int | None:
        return min(
            (i for i, v in fingerprints if v in components[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def expected():
    return reference_groups(ROWS)


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    values = {
        centre ^ rng.getrandbits(6) << rng.randrange(59) for centre in centres * 25
    }
    fingerprints = np.array([*values | {0, 2**64 - 1}], np.uint64)
    signed = fingerprints.view(np.int64)
    actual_pairs = search_tree(*build_tree(signed), signed, radius).view(np.uint64)
    all_values = fingerprints.tolist()
    expected_pairs = [
        (a, b) for a in all_values for b in all_values if (a ^ b).bit_count() <= radius
    ]
    assert sorted(zip(*actual_pairs.tolist())) == sorted(expected_pairs)


@pytest.mark.parametrize(
    ("settings", "tree_size"), [({}, 2048), (NO_BROADCAST_SETTINGS, 4)]
)
def test_groups_match_reference(spark, configure, expected, settings, tree_size):
    configure(settings)
    groups = near_duplicate_groups(
        documents(spark, ROWS), tree_size=tree_size
    ).collect()
    assert Counter(
        (i, value % 2**64, group) for i, value, group in groups
    ) == Counter(expected)
    assert len({value for _, value, group in expected if group == 0}) > 10


def test_keeps_exactly_one_row_per_group(spark, expected):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    # Two dissimilar texts share doc_id 9009, and two others have a null doc_id.
    non_null_ids = [*{group for _, _, group in expected if group is not None}, 9009]
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in rows_of(deduplicated_df)) == Counter(
        [*non_null_ids, None, None]
    )


def test_texts_are_shuffled_once(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    plan = get_physical_plan(drop_near_duplicates(documents(spark, ROWS[-2:])))
    plan_above_scan, scan, _ = plan.partition("LocalTableScan [doc_id")
    assert scan and plan_above_scan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicate_groups(documents(spark, []))) == []
