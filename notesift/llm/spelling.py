"""Group rare spelling variants under their canonical form using frequency-vector tries.

A corpus vocabulary is too large for a single trie. Since a single edit leaves one half of a word
unchanged, words are sharded by their halves and each shard gets its own trie. Oversized shards are
split recursively on the remaining characters, so no task holds more than a few thousand words of
one shard, and tasks emit only verified pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from notesift.llm.corpus import ascii_lower, extract_matches, text_or_empty
from notesift.llm.frequency_trie import FrequencyTrie
from notesift.llm.groups import join_lookup, map_groups
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_WORDS_PER_BATCH = 50_000


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least `min_length` letters.

    ASCII letters are lowercased. Null and empty texts produce no rows, long texts are not
    truncated, and duplicate rows are counted separately.
    """
    words = extract_matches(
        ascii_lower(text_or_empty()), f"[{letters}]{{{min_length},}}+"
    )
    # A plain explode would add a filter that evaluates the regex a second time.
    return docs.select("doc_id", explode_outer(words).alias("word")).dropna(
        subset="word"
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    shard_words: int = 4096,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n), given one row per occurrence of a `word`.

    Only words with at least `min_length` code points and `min_count` occurrences (`n`) are kept.
    Two words are neighbors if their Levenshtein distance over code points is 1. A word's `form` is
    the most frequent of its `n_near` neighbors, with ties broken by code point order, provided it
    is at least `dominance` times as frequent; `form_n` is its count. Otherwise both are null.
    `root` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, and words are never truncated. Other columns are ignored, and
    empty input gives empty output. `shard_words` limits trie size and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = materialize(
        occurrences.groupBy("word")
        .agg(count("*").alias("n"))
        .filter((col("n") >= min_count) & (length("word") >= max(min_length, 1)))
    )
    symmetric_pairs = find_near_word_pairs(vocabulary, shard_words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    best_neighbor = F.min(struct((-col("other_n")).alias("minus_n"), "other"))
    is_dominant = -col("best.minus_n") >= dominance * col("n")
    word_forms = materialize(
        symmetric_pairs.groupBy("word", "n")
        .agg(count("*").alias("n_near"), best_neighbor.alias("best"))
        .select(
            "word",
            "n_near",
            when(is_dominant, col("best.other")).alias("form"),
            when(is_dominant, -col("best.minus_n")).alias("form_n"),
        )
    )
    return (
        vocabulary.join(word_forms, "word", "left")
        .join(_roots(word_forms.dropna(subset="form")), "word", "left")
        .withColumns({"root": coalesce("root", "word"), "n_near": zeroifnull("n_near")})
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def find_near_word_pairs(vocabulary: DataFrame, shard_words: int = 4096) -> DataFrame:
    """Return (word, n, other, other_n) once for each pair of (word, n) rows at edit distance 1.

    The words must be distinct and non-empty.
    """
    members = _assign_shards(vocabulary, shard_words).select(
        "shard", "length", "word", "n"
    )
    schema = "word string, n long, other string, other_n long"
    pairs = map_groups(members, "shard", _search_shards, schema, _WORDS_PER_BATCH)
    # Deduplicate, since a doubled letter or an insertion at the midpoint preserves both halves.
    return pairs.filter("word != other").distinct()


def _assign_shards(vocabulary: DataFrame, shard_words: int) -> DataFrame:
    """Assign each word to shards for its own `length` and for words one letter shorter.

    Words in a shard share their first `head` and last `tail` letters. Splitting stops when only
    one letter is unconstrained, because the alphabet then bounds the shard size.
    """
    pending = vocabulary.selectExpr(
        "word",
        "n",
        "explode(array(length(word), length(word) - 1)) AS length",
        "0 head",
        "0 tail",
    ).filter("length > 0")
    assigned = []
    while True:
        members = _split_shards(pending)
        shard_sizes = (
            members.filter("length - head - tail > 1").groupBy("shard").count()
        )
        oversized = materialize(shard_sizes.filter(col("count") > shard_words))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, members)
        flagged = materialize(
            join_lookup(members, oversized, "shard", "left", spread_by=["word"])
        )
        assigned.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")


def _split_shards(members: DataFrame) -> DataFrame:
    half = "int((length - head - tail) div 2)"
    halves = (
        f"stack(2, head + {half}, tail, head, length - head - {half}) AS (head, tail)"
    )
    return members.selectExpr("word", "n", "length", halves).withColumn(
        "shard", expr("xxhash64(length, head, left(word, head), right(word, tail))")
    )


def _search_shards(members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    trie = FrequencyTrie(members["word"], members["shard"].to_numpy())
    # Pairs of two longer words are skipped here; they are found in the shards for their own length.
    pairs = trie.near_pairs(trie.lengths == members["length"].to_numpy())
    sides = (
        members.select(["word", "n"]).take(np.concatenate(side)) for side in zip(*pairs)
    )
    columns = [column for side in sides for column in side.columns]
    yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve (word, root) by pointer jumping. Counts grow at every link, so chains are short."""
    roots = forms.select("word", col("form").alias("root"), lit(True).alias("moved"))
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        roots = materialize(
            lookup_join(
                roots, next_hops, ["root"], "left", spread_by=["word"]
            ).selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
    return roots.drop("moved")
