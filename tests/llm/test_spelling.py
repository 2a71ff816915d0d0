"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notesift.llm import queries
from notesift.llm.frequency_trie import FrequencyTrie
from notesift.llm.spelling import group_spellings, word_occurrences
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    assert_equals_sql,
    documents,
    lowered,
    make_edge_case_rows,
    generate_text,
)

WORDS = st.text("abc", min_size=1, max_size=5) | st.text(min_size=1, max_size=2)


def is_spelling_variant(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    letters = iter(longer)
    return len(longer) == len(shorter) + 1 and all(
        letter in letters for letter in shorter
    )


def reference_groups(texts, min_length: int = 5, min_count: int = 3) -> set[tuple]:
    """Compute the expected rows by comparing all pairs of words."""
    all_counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", lowered(text))
    )
    counts = {
        word: n
        for word, n in all_counts.items()
        if n >= min_count and len(word) >= min_length
    }
    neighbors = {
        word: [other for other in counts if is_spelling_variant(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return {
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    }


def collect_spelling_groups(spark, rows, **options) -> list[tuple]:
    occurrences_df = word_occurrences(documents(spark, rows))
    return [tuple(row) for row in group_spellings(occurrences_df, **options).collect()]


@settings(deadline=None)
@given(st.sets(WORDS, min_size=1))
def test_trie_finds_each_variant_pair_within_shard_once(vocabulary):
    words = sorted(vocabulary)
    shards = np.arange(len(words)) % 7 // 6
    batches = FrequencyTrie(pa.array(words), shards).near_pairs(
        np.ones(len(words), bool)
    )
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if shards[a] == shards[b] and is_spelling_variant(words[a], words[b])
    ]


def test_trie_prunes_most_comparisons():
    words = sorted(set(generate_text(1, 20_000).split()))
    trie = FrequencyTrie(pa.array(words), np.zeros(len(words), int))
    n_comparisons = sum(
        len(left) for left, _ in trie.candidates(np.ones(len(words), bool))
    )
    assert 0 < n_comparisons < 0.05 * len(words) ** 2 / 2


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "Receive": 48,
        "receve": 24,
        "recev": 12,
        "recav": 6,
        "ricav": 3,
        "deceive": 25,
    }
    counts |= {"cater": 6, "later": 6, "water": 3, "Émile": 9, "émile": 4, "erceive": 3}
    counts |= {"wafer": 2, "late": 50}
    text = "-".join(word for word, n in counts.items() for _ in range(n))
    actual = {
        word: tuple(rest) for word, *rest in collect_spelling_groups(spark, [(1, text)])
    }
    assert actual["ricav"] == ("recav", "receive", 3, 1, 6)
    assert actual["deceive"] == (None, "deceive", 25, 1, None)
    assert actual["erceive"] == (None, "erceive", 3, 0, None)
    assert actual["water"] == ("cater", "cater", 3, 2, 6)
    assert actual["émile"] == ("Émile", "Émile", 4, 1, 9)
    assert {(word, *rest) for word, rest in actual.items()} == reference_groups([text])


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("abcdé", k=200_000))
    rows = [
        *make_edge_case_rows(),
        (1, f"{long_word} " * 20),
        *[(2, f"{long_word[:777]}{long_word[778:]}")] * 10,
    ]
    actual = collect_spelling_groups(spark, rows, min_count=9)
    assert sorted(actual, key=str) == sorted(
        reference_groups([t for _, t in rows], 5, 9), key=str
    )
    assert sum(form == long_word for _, form, *_ in actual) == 1


def test_repartitioning_skewed_shards_preserves_result(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    suffixes = [
        "".join(letters) for size in range(6) for letters in product("abc", repeat=size)
    ]
    words = [*suffixes, *(f"common{suffix}" for suffix in suffixes)]
    words += ["".join(letters) for letters in permutations("abcde")]
    texts = [f"{word} " * (1 + n * n % 11) for n, word in enumerate(words)]
    actual = collect_spelling_groups(
        spark, enumerate(texts), min_length=1, min_count=1, shard_words=10
    )
    assert sorted(actual, key=str) == sorted(reference_groups(texts, 1, 1), key=str)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "12 345")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert collect_spelling_groups(spark, rows) == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        collect_spelling_groups(spark, [], dominance=1)


def test_report_matches_reference_sql(spark, medium):
    report_df = queries.spelling_groups(spark, medium)
    assert not report_df.filter("root != form").isEmpty()
    assert_equals_sql(report_df, queries.SPELLING_GROUPS_SQL, medium, "documents")
