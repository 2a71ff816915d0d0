import random
import re

import numpy as np
import pytest

from notesift.llm.groups import split_buckets
from notesift.llm.minhash import find_bucket_collisions
from notesift.llm.paragraphs import MatchConfig, remove_repeated_paragraphs
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    assert_preserves_input_rows,
    find_connected_components,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)

PARAGRAPH = generate_text(1, 200)
PASSAGE = generate_text(2, 50)
ROWS = [
    *make_edge_case_rows(),
    (1, f"{generate_text(10, 40)}\n{PARAGRAPH}\nShort lines may repeat."),
    (2, f"Short lines may repeat.\n{PARAGRAPH}\né"),
    (3, f"{edited(PARAGRAPH, 1, edits=3)}\n{generate_text(11, 40)}"),
    (None, PARAGRAPH),
    (4, f"{generate_text(12, 60)}\n{generate_text(12, 60)}"),
    (5, "\n".join(generate_text(500 + n, 28) for n in range(60))),
    *(
        (
            n,
            f"{generate_text(n, n - 70)} <{n} {PASSAGE} {n}> {generate_text(100 + n, 60)}",
        )
        for n in range(100, 130)
    ),
]


def jaccard(left: str, right: str) -> float:
    a, b = ({*zip(*(words_of(text)[i:] for i in range(5)))} for text in (left, right))
    return len(a & b) / len(a | b)


def get_removed_word_positions(row: dict) -> set[int]:
    """Return the positions of the words inside a result row's removed spans."""
    starts = [
        word.start() for word in re.finditer(rb"\S+", (row["text"] or "").encode())
    ]
    byte_ranges = [range(span["start"], span["end"]) for span in row["removed"]]
    return {
        position
        for position, start in enumerate(starts)
        if any(start in byte_range for byte_range in byte_ranges)
    }


def find_repeated_word_positions(
    texts: dict[int, str | None], window_size: int
) -> dict[int, set[int]]:
    """Return, per document, the word positions in any previously seen window or whole text."""
    seen = set()
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        windows = [
            (start, start + window_size, "")
            for start in range(len(words) - window_size + 1)
        ]
        for start, end, kind in [*windows, (0, len(words), "whole")]:
            if (window := (kind, " ".join(words[start:end]))) in seen:
                positions[doc_id].update(range(start, end))
            seen.add(window)
    return positions


def find_near_duplicate_line_positions(
    texts: dict[int, str | None],
) -> dict[int, set[int]]:
    """Return the word positions in all but the first line of each cluster, comparing all pairs."""
    lines = []
    positions = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        start = 0
        for line in map(words_of, (text or "").split("\n")):
            if shingles := {*zip(*(line[i:] for i in range(5)))}:
                lines.append((doc_id, range(start, start + len(line)), shingles))
            start += len(line)

    def is_similar(left: int, right: int) -> bool:
        a, b = lines[left][2], lines[right][2]
        return not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8

    for line_index, cluster in find_connected_components(
        range(len(lines)), is_similar
    ).items():
        if line_index != min(cluster):
            positions[lines[line_index][0]].update(lines[line_index][1])
    return positions


def assert_removes_only_duplicates(result: list[dict], has_edits: bool = True) -> None:
    """Assert that near-duplicate lines, duplicate texts and 50-word repeats are fully removed.
    Also allow removing 28-word repeats, and the 50 words around an edit if at least 40 of them
    are in previously seen shingles."""
    texts = {row["doc_id"]: row["text"] for row in result}
    lines = find_near_duplicate_line_positions(texts)
    passages, runs, shingles = (
        find_repeated_word_positions(texts, size) for size in (50, 28, 5)
    )
    assert any(passages.values())
    for row in result:
        doc_id, removed = row["doc_id"], get_removed_word_positions(row)
        assert lines[doc_id] | passages[doc_id] <= removed, doc_id
        for position in removed - lines[doc_id] - runs[doc_id]:
            windows = (
                range(start, start + 50) for start in range(position - 49, position + 1)
            )
            assert has_edits and any(
                len(shingles[doc_id].intersection(window)) >= 40 for window in windows
            )


@pytest.fixture(scope="module")
def result(spark):
    actual = rows_of(remove_repeated_paragraphs(documents(spark, ROWS)))
    assert_preserves_input_rows(actual, ROWS)
    return actual


def test_lsh_bands_meet_target_recall_at_threshold():
    bands, hashes = MatchConfig().bands()
    assert (
        1 - (1 - 0.8**hashes) ** bands >= 0.995 and hashes > 1 and bands * hashes <= 64
    )
    with pytest.raises(ValueError, match="recall"):
        MatchConfig(max_hashes=2).bands()


def test_keeps_first_of_exact_or_near_duplicate_paragraphs(result):
    deduplicated = {
        row["doc_id"]: (row["kept_text"], row["kept_in"])
        for row in result
        if row["removed"]
    }
    assert deduplicated[2] == ("Short lines may repeat.\n\né", [1])
    assert deduplicated[3] == (f"\n{generate_text(11, 40)}", [1])
    assert deduplicated[None] == ("", [1])
    assert deduplicated[4] == (f"{generate_text(12, 60)}\n", [4])
    assert deduplicated.keys() == {2, 3, 4, None, *range(101, 130)}
    assert {row["doc_id"] for row in result if row["has_repeats"]} == {
        1,
        100,
        *deduplicated,
    }


def test_removes_inline_passage_and_keeps_surrounding_text(result):
    for row in result:
        if row["doc_id"] in range(101, 130):
            before, after = row["text"].split(PASSAGE)
            assert (row["kept_text"], row["kept_in"]) == (before + after, [100])


@pytest.mark.parametrize("batch_rows", [7, 2_000])
def test_removes_full_extent_of_overlapping_excerpts(spark, configure, batch_rows):
    # Each document quotes a different span of one source, padded with words that often match.
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
            **NO_BROADCAST_SETTINGS,
        }
    )
    rng = random.Random(1)
    source = generate_text(30, 400).split()
    texts = []
    for doc_id in range(150):
        start = rng.choice([0, 100, rng.randrange(350)])
        excerpt = source[start : start + rng.choice([60, 30 + doc_id])]
        words = [
            *rng.choices("abcdef", k=doc_id % 9),
            *excerpt,
            *rng.choices("abcdef", k=8),
        ]
        separators = (
            "\n" if n % 4 == 3 else rng.choice([" ", " \t"]) for n in range(len(words))
        )
        texts.append(
            "".join(word + separator for word, separator in zip(words, separators))
        )
    actual = rows_of(remove_repeated_paragraphs(documents(spark, enumerate(texts))))
    assert_removes_only_duplicates(actual, has_edits=False)


def test_lsh_finds_and_verifies_edited_inline_passages(spark):
    passages = [generate_text(300 + n, 60 + n) for n in range(150)]
    copies = [edited(text, n, edits=(60 + n) // 50) for n, text in enumerate(passages)]
    assert min(map(jaccard, passages, copies)) >= 0.8
    indexed_passages = enumerate(passages + copies, start=1_000)
    texts = [
        f"{generate_text(2 * n, 70)} <{n} {text} {n}> {generate_text(2 * n + 1, 70)}"
        for n, text in indexed_passages
    ]
    docs = documents(spark, enumerate(texts))

    def deduplicate_copies(config: MatchConfig) -> list[dict]:
        actual = rows_of(remove_repeated_paragraphs(docs, config).orderBy("doc_id"))
        assert not any(row["removed"] for row in actual[:150])
        return actual[150:]

    fuzzy_rows = deduplicate_copies(MatchConfig())
    exact_rows = deduplicate_copies(MatchConfig(threshold=1.0))
    for row, copy in zip(fuzzy_rows, copies, strict=True):
        before, after = row["text"].split(copy)
        assert row["kept_text"].startswith(before) and row["kept_text"].endswith(after)
    assert sum(bool(row["removed"]) for row in fuzzy_rows) >= 0.9 * len(copies)
    word_count = sum(len(words_of(copy)) for copy in copies)
    removal_rates = [
        sum(len(get_removed_word_positions(row)) for row in rows) / word_count
        for rows in (fuzzy_rows, exact_rows)
    ]
    assert removal_rates[0] > max(0.85, removal_rates[1] + 0.05)


def test_removes_duplicate_texts_and_reports_short_repeats_separately(spark):
    short_lines = "\n".join(generate_text(40 + line, 4) for line in range(30))
    texts = [
        short_lines,
        short_lines,
        f"Dear all,\n{generate_text(80, 9)}",
        f"Dear all,\n{generate_text(81, 9)}",
    ]
    docs = documents(spark, enumerate([*texts, "echo " * 51]))
    *actual, periodic = rows_of(remove_repeated_paragraphs(docs).orderBy("doc_id"))
    assert words_of(periodic["kept_text"]) == ["echo"]
    assert [row["kept_text"] for row in actual] == [short_lines, "", *texts[2:]]
    assert [row["has_repeats"] for row in actual] == [True, True, False, False]
    assert [row["short_repeats"] for row in actual[2:]] == [
        [],
        [{"start": 0, "end": 9}],
    ]
    assert all(row["has_repeated_lines"] for row in actual)


def test_texts_without_removed_spans_are_unchanged(result):
    assert all(row["kept_text"] == row["text"] for row in result if not row["removed"])


def test_clusters_match_brute_force(spark, configure):
    # Sliding windows over one text form transitive chains: neighbours are similar, the ends are not.
    # At 49 words, a shift of five gives a Jaccard similarity of exactly 0.8.
    configure(NO_BROADCAST_SETTINGS)
    words = [f"w{n}" for n in range(400)]
    shifts = [0, 5, 10, 12, 18, 19, 20, 60, 66, 70, *range(120, 150), 300]
    texts = [" ".join(words[shift : shift + 49]) for shift in shifts]
    texts += [edited(texts[-1], seed, edits=1 + seed % 2) for seed in range(30)]
    components = find_connected_components(
        range(len(texts)), lambda a, b: jaccard(texts[a], texts[b]) >= 0.8
    )

    config = MatchConfig(recall=0.99999, min_words=49)
    result_df = remove_repeated_paragraphs(
        documents(spark, enumerate(texts)), config, part_size=4
    )
    for row in rows_of(result_df):
        canonical_id = min(components[row["doc_id"]])
        expected = (
            (row["text"], []) if canonical_id == row["doc_id"] else ("", [canonical_id])
        )
        assert (row["kept_text"], row["kept_in"]) == expected


def test_fully_removes_shifted_and_edited_copy_of_long_line(spark):
    line = generate_text(5, 4096)
    copy = f"{generate_text(6, 100)} {edited(line, 5, edits=41)}"
    assert jaccard(line, copy) >= 0.8
    actual = rows_of(
        remove_repeated_paragraphs(documents(spark, [(1, line), (2, copy)]))
    )
    word_and_span_counts = {
        row["doc_id"]: (len(words_of(row["kept_text"])), len(row["removed"]))
        for row in actual
    }
    assert word_and_span_counts == {1: (4096, 0), 2: (0, 1)}


def test_compares_long_lines_that_each_fill_a_bucket_part(spark):
    texts = [
        f"{generate_text(n, 100 * n)} {edited(generate_text(5, 8000), n, edits=20)}"
        for n in range(1, 6)
    ]
    actual = rows_of(
        remove_repeated_paragraphs(documents(spark, enumerate(texts)), part_size=4)
    )
    assert {row["doc_id"] for row in actual if row["kept_text"]} == {0}


def test_finds_bucket_collisions_within_and_across_blocks_and_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(2)
    pairs = [(rng.choice([0, rng.randint(-400, 400)]), n % 3 * n) for n in range(1_500)]

    def parse_bucket_entries(words):
        numbers = np.array(words.spellings()).astype(int)[words.ids].reshape(-1, 2).T
        return np.vstack([numbers, np.ones_like(numbers[0])])

    docs = documents(spark, enumerate(f"{bucket} {member}" for bucket, member in pairs))
    collisions = (
        find_bucket_collisions(docs, parse_bucket_entries, task_bytes=1_000)
        .distinct()
        .collect()
    )
    buckets = [bucket for bucket, _ in set(pairs)]
    assert sorted(collisions) == sorted(
        (*pair, 1) for pair in set(pairs) if buckets.count(pair[0]) > 1
    )


def test_splits_buckets_by_total_member_weight(spark):
    members_df = spark.range(40).selectExpr(
        "id % 2 AS bucket", "id AS member", "1 + id % 2 * 63 AS w"
    )
    parts = rows_of(split_buckets(members_df, 256, "w"))
    assert {(row["bucket"], row["parts"]) for row in parts} == {(0, 1), (1, 5)}
    assert sorted(member for row in parts for member in row["members"]) == list(
        range(40)
    )


def test_removes_duplicate_short_lines_and_short_texts(spark):
    five_words = generate_text(20, 5)
    twenty_seven_words = generate_text(21, 27)
    texts = [
        f"{generate_text(n, 40)}\n{five_words}\n{generate_text(n + 2, 40)}\n{twenty_seven_words}"
        for n in (22, 23)
    ]
    texts += ["ka lo", "ka lo", "mi ne\nsu", "mi ne\nsu"]
    actual = rows_of(remove_repeated_paragraphs(documents(spark, enumerate(texts))))
    deduplicated = {row["doc_id"]: row["kept_text"] for row in actual if row["removed"]}
    assert deduplicated == {
        1: f"{generate_text(23, 40)}\n\n{generate_text(25, 40)}\n",
        3: "",
        5: "",
    }
    assert all(row["has_repeated_lines"] for row in actual)
    assert {row["doc_id"] for row in actual if row["has_repeats"]} == {2, 3, 4, 5}


def test_deduplicates_lines_shorter_than_a_shingle_when_configured(spark):
    docs = documents(spark, [(1, "ka lo\nmi"), (2, "ne\nka lo")])
    actual = rows_of(remove_repeated_paragraphs(docs, MatchConfig(min_line_words=1)))
    assert {row["doc_id"]: row["kept_text"] for row in actual} == {
        1: "ka lo\nmi",
        2: "ne\n",
    }


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_paragraphs(documents(spark, []))) == []
