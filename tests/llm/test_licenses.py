import random
import re

import pytest

from notesift.llm.license_templates import (
    BASE_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from notesift.llm.licenses import scan_licenses
from tests.llm.samples import (
    assert_preserves_input_rows,
    documents,
    lowered,
    make_edge_case_rows,
    generate_text,
    rows_of,
)

BSD = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd").split()
TEXTS = {
    "name twice": "MIT-License, mit license",
    "accented": "mit licenseé and MİT license and mit license",
    "variant": "Licensed under CC BY-NC 4.0.",
    "notice": f"{generate_text(1, 10)} {' '.join(BSD)} {generate_text(2, 10)}",
    "edited notice": " ".join([*BSD[:12], "of", "any", "kind", *BSD[12:24], *BSD[26:]]),
    "notice twice": " ".join([*BSD, generate_text(3, 5), *BSD]),
    "scattered notice": " ".join(
        [*BSD[:13], generate_text(4, 50), *BSD[13:26], generate_text(5, 50), *BSD[26:]]
    ),
    "reordered notice": " ".join([*BSD[26:], *BSD[13:26], *BSD[:13]]),
    "late name": f"{generate_text(6, 50_000)} Apache License",
}


def reference_base_names(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the (word offset, label) of each base license name match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    patterns = [
        (template.text.lower().split(), template.label)
        for template in BASE_NAME_TEMPLATES
    ]
    return len(words), [
        (offset, label)
        for offset in range(len(words))
        for pattern, label in patterns
        if words[offset : offset + len(pattern)] == pattern
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    rng, vocabulary = (
        random.Random(1),
        "gnu general public license apache cc by mit".split(),
    )
    vocabulary += ["GNU general public", "general public License"]
    random_texts = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(30)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*TEXTS.values(), *random_texts]),
        (0, TEXTS["name twice"]),
    ]
    result = rows_of(scan_licenses(documents(spark, rows)))
    assert_preserves_input_rows(result, rows)
    return result


def get_license_spans(scan_results: list[dict], case_name: str) -> list[tuple]:
    row = next(row for row in scan_results if row["text"] == TEXTS[case_name])
    return [
        (s["label"], s["start"], s["end"], round(s["score"], 2))
        for s in row["licenses"]
    ]


def test_base_names_match_brute_force_search(scanned):
    for row in scanned:
        base_matches = [
            (span["start"], span["label"])
            for span in row["licenses"]
            if span["is_base"]
        ]
        assert (row["n_words"], base_matches) == reference_base_names(row["text"])


def test_names_require_exact_match_and_may_overlap(scanned):
    assert get_license_spans(scanned, "name twice") == [
        ("mit", 0, 2, 1),
        ("mit", 2, 4, 1),
    ]
    assert get_license_spans(scanned, "variant") == [
        ("cc-by", 2, 4, 1),
        ("cc-by-nc", 2, 5, 1),
    ]
    assert get_license_spans(scanned, "accented") == []
    assert get_license_spans(scanned, "late name") == [("apache", 50_000, 50_002, 1)]


def test_merges_nearby_alignments_into_one_notice_span(scanned):
    notice_length = len(BSD)
    assert get_license_spans(scanned, "notice") == [("bsd", 10, 10 + notice_length, 1)]
    score = round((notice_length - 2) / (notice_length + 1), 2)
    assert get_license_spans(scanned, "edited notice") == [
        ("bsd", 0, notice_length + 1, score)
    ]
    assert [span[1] for span in get_license_spans(scanned, "notice twice")] == [
        0,
        notice_length + 5,
    ]


def test_ignores_scattered_or_reordered_notice_fragments(scanned):
    assert (
        get_license_spans(scanned, "scattered notice")
        == get_license_spans(scanned, "reordered notice")
        == []
    )


def reference_notice_match(
    words: list[str], notice: list[str]
) -> tuple[int, int, float] | None:
    """Return the span and score of a single in-order notice, using brute-force 4-gram matching."""
    ngrams = {tuple(notice[i : i + 4]) for i in range(len(notice) - 3)}
    offsets = [i for i in range(len(words)) if tuple(words[i : i + 4]) in ngrams]
    if not offsets:
        return None
    matched = {i + shift for i in offsets for shift in range(4)}
    start = offsets[0]
    end = offsets[-1] + 4
    score = len(matched) / max(len(notice), end - start)
    return (start, end, score) if score >= 0.6 else None


def test_edited_notice_scores_match_brute_force_search(spark):
    rng, texts = random.Random(2), []
    notices = {
        f"n{size}": [f"w{size}x{n}" for n in range(size)] for size in (20, 45, 90)
    }
    for seed in range(200):
        words = list(rng.choice(list(notices.values())))
        for _ in range(rng.randrange(9)):
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randrange(3)] = ["edit"] * rng.randrange(3)
        texts.append(" ".join([*generate_text(seed, seed % 30).split(), *words, "end"]))
    templates = [
        LicenseTemplate(label, " ".join(words), False)
        for label, words in notices.items()
    ]
    result = rows_of(scan_licenses(documents(spark, enumerate(texts)), templates))
    for row in result:
        expected = {
            label: reference_notice_match(row["text"].split(), notice)
            for label, notice in notices.items()
        }
        actual = {
            s["label"]: (s["start"], s["end"], s["score"]) for s in row["licenses"]
        }
        assert actual == {label: span for label, span in expected.items() if span}
    assert 100 < sum(bool(row["licenses"]) for row in result) < 200


def test_empty_input_returns_no_rows(spark):
    assert rows_of(scan_licenses(documents(spark, []))) == []
