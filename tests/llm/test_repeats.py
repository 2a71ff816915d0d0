import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from notesift.llm.radix import find_tied_suffixes
from notesift.llm.repeats import remove_repeated_substrings
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    assert_preserves_input_rows,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    rows_of,
    words_of,
)


def reference_removals(
    texts: list[str | None], window_bytes: int
) -> dict[str | None, tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes, using brute-force window counts."""

    def hash_windows(text: str | None):
        data = (text or "").encode()
        return (
            hash(data[i : i + window_bytes])
            for i in range(len(data) - window_bytes + 1)
        )

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    result = {}
    for text in set(texts):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[start : start + window_bytes] = b"x" * window_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        result[text] = spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )
    return result


def reference_passages(
    texts: list[str | None], window_words: int
) -> dict[str | None, list]:
    """Return each text's word spans covered by repeated windows, using brute-force counts."""

    def iter_windows(text: str | None):
        words = words_of(text)
        return (
            " ".join(words[i : i + window_words])
            for i in range(len(words) - window_words + 1)
        )

    counts = Counter(window for text in texts for window in iter_windows(text))
    result = {}
    for text in set(texts):
        mask = bytearray(len(words_of(text)))
        for start, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                mask[start : start + window_words] = b"x" * window_words
        result[text] = [match.span() for match in re.finditer(b"x+", mask)]
    return result


def assert_removals_match_reference(
    spark, rows: list[tuple], window_bytes: int, window_words: int, **options
) -> None:
    result = rows_of(
        remove_repeated_substrings(
            documents(spark, rows), window_bytes, window_words, **options
        )
    )
    assert_preserves_input_rows(result, rows)
    texts = [text for _, text in rows]
    expected = reference_removals(texts, window_bytes)
    passages = reference_passages(texts, window_words)
    for row in result:
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        assert (spans, row["kept_bytes"]) == expected[row["text"]], row["doc_id"]
        assert [(span["start"], span["end"]) for span in row["passages"]] == passages[
            row["text"]
        ]


@given(
    st.lists(st.sampled_from([b"aaaaaaa", b"b", b"\xff\x00"]), min_size=20),
    st.integers(8, 20),
)
def test_tied_suffixes_match_repeated_windows(chunks, depth):
    data = b"".join(chunks)
    starts = np.arange(len(data) - depth + 1)
    counts = Counter((start % 2, data[start : start + depth]) for start in starts)
    expected = [
        start for start in starts if counts[start % 2, data[start : start + depth]] > 1
    ]
    actual = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )
    assert sorted(actual) == expected


def test_removes_all_occurrences_of_long_repeats(spark):
    shared, short = (
        f"{n:03d}".join("abcdefghijklmnopqrstuvwxyz0123456789") for n in (1, 2)
    )
    exact_window, near_miss = (
        random.Random(seed).randbytes(200).hex() for seed in (1, 2)
    )
    long_text = make_edge_case_rows()[5][1]
    rows = [
        *make_edge_case_rows(),
        (1, f"<{exact_window}>"),
        (2, f"é{exact_window}è"),
        (3, f"Ũ{exact_window}é"),
        (4, f"<{near_miss[1:]}>"),
        (5, f"[{near_miss[1:]}]"),
        (6, near_miss[:200]),
        (7, near_miss[200:]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, f"{generate_text(1, 30)} {'periodic ' * 300}{generate_text(2, 30)}"),
        (11, f"{shared * 2}|{short}|{shared * 4}"),
        (12, long_text[57_000:62_000]),
        (13, f"before {generate_text(7, 50)} after {generate_text(8, 49)} end"),
        (
            14,
            "\t\n".join(f"{generate_text(8, 49)} ahead {generate_text(7, 50)}".split()),
        ),
        *((100 + n, edited(generate_text(3, 500), n, edits=4)) for n in range(6)),
    ]
    assert_removals_match_reference(spark, rows, 400, 50)


def test_splitting_skewed_buckets_preserves_result(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    rng = random.Random(1)
    passage = generate_text(4, 13)

    def make_noise() -> str:
        return "".join(rng.choices(["ab", "ba", "abcabcabc"], k=rng.randint(0, 14)))

    rows = [(n, make_noise() + passage[n % 5 :] + make_noise()) for n in range(150)]
    rows += [
        (n, " ".join([*make_noise(), passage, *make_noise()])) for n in range(150, 250)
    ]
    assert_removals_match_reference(spark, rows, 80, 16, bucket_pieces=8)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_substrings(documents(spark, []))) == []
