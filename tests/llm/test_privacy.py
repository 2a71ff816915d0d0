"""All names, addresses, card numbers and phone numbers in this module are synthetic test data."""

import math
import random
import re

import pytest

from notesift.llm.privacy import PrivacyPolicy, find_personal_data, sanitise_documents
from tests.llm.samples import (
    NO_BROADCAST_SETTINGS,
    assert_preserves_input_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LONG_RUNS = f"{'a' * 200_000} {'1' * 200_000} x@{'b.' * 50_000}c"
ROWS = [
    *make_edge_case_rows(),
    (1, "﻿😀 a@b.cd﻿, 10.0.0.255; 4111 1111 1111 1111 or +1 (555) 010-0199."),
    (2, "256.1.1.1 and 4111 1111 1111 1112 and +1 555 and a@b"),
    (3, "+4222222222222 x 1.2.3.4@b.cd"),
    *[(4, "a@b.c_d@e.f 001.2.3.0000000000004.5")] * 2,
    (5, LONG_RUNS),
    (6, "é me@x.yz " * 20_000),
    *(
        (400 + n, f"Zorblat of 77b: ask zb@mail.test today. Zorblat{'.' * n}")
        for n in range(60)
    ),
    *((20 + n, "Flat 77b is free today, of course.") for n in range(9)),
    (30, f"Quillon q@mail.test {'of ' * 10}faraway Quillon"),
    *((100 + n, f"of today ask or x é 5 {generate_text(n, 5)}") for n in range(200)),
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_entities(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def reference_revealing_terms(
    texts: list[str], threshold: float
) -> dict[str, set[str]]:
    """Return the revealing terms of each text, using the textbook Wilson score interval."""
    parsed_texts = [
        ({t[a:b] for _, a, b in reference_entities(t)}, {*re.findall(r"\w+", t)})
        for t in texts
    ]

    def reveals_entity(term: str, entity: str) -> bool:
        prior = sum(entity in entities for entities, _ in parsed_texts) / len(texts)
        cooccurrences = [
            t
            for t, (entities, terms) in zip(texts, parsed_texts)
            if entity in entities and term in terms
        ]
        p = len(cooccurrences) / sum(term in terms for _, terms in parsed_texts)
        n, z = len(set(cooccurrences)) / p, 1.96
        lower_bound = (
            p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        ) / (1 + z * z / n)
        return (
            len(set(cooccurrences)) >= 4
            and math.log(lower_bound / prior) / -math.log(prior) >= threshold
        )

    return {
        text: {
            term
            for term in terms
            if any(reveals_entity(term, entity) for entity in entities)
        }
        for text, (entities, terms) in zip(texts, parsed_texts)
    }


def marked_terms(row: dict) -> list[str]:
    return [
        row["text"][s["start"] : s["end"]] for s in row["spans"] if s["kind"] == "term"
    ]


@pytest.fixture(scope="module")
def result(spark):
    rng = random.Random(1)
    fragments = [*"@.+- (_é", "a", "1", "25", ".7", "4222222222222", "b.c"]
    rows = [
        *ROWS,
        *((1000 + n, "".join(rng.choices(fragments, k=60))) for n in range(300)),
    ]
    actual = rows_of(find_personal_data(documents(spark, rows)))
    assert_preserves_input_rows(actual, rows)
    return actual


@pytest.fixture(scope="module")
def sanitised(result):
    return {row["doc_id"]: row["sanitised_text"] for row in result}


def test_entities_match_reference_regexes(result):
    for row in result:
        if row["text"] != LONG_RUNS:
            actual = [
                tuple(span.values()) for span in row["spans"] if span["kind"] != "term"
            ]
            assert sorted(actual) == sorted(reference_entities(row["text"]))


def test_replaces_entities_with_type_placeholders(sanitised):
    assert sanitised[1] == "﻿😀 [EMAIL]﻿, [IP]; [CARD] or [PHONE]."
    assert sanitised[3] == "[PHONE] x [EMAIL]"
    assert sanitised[4] == "[EMAIL][EMAIL] [IP].5"
    assert sanitised[5] == LONG_RUNS.partition("x@")[0] + "[EMAIL]"
    assert sanitised[6] == "é [EMAIL] " * 20_000


def test_removes_or_generalises_terms_by_disclosure_score(result, sanitised):
    assert sanitised[400] == " of [NUMBER]: ask [EMAIL] today. "
    spans = next(row["spans"] for row in result if row["doc_id"] == 400)
    terms = [(span["start"], span["end"]) for span in spans if span["kind"] == "term"]
    assert terms == [(0, 7), (11, 14), (40, 47)]


def test_keeps_rare_words_that_cooccur_with_an_entity_by_chance(spark, sanitised):
    assert sanitised[30] == f"Quillon [EMAIL] {'of ' * 10}faraway Quillon"
    duplicates_df = documents(
        spark, [(n, "photosynthesis, chlorophyll: a@b.cd") for n in range(500)]
    )
    filler_df = spark.range(1_000_000).selectExpr(
        "id + 500 AS doc_id", "'common' AS text"
    )
    sanitised_df = sanitise_documents(
        duplicates_df.select("doc_id", "text").union(filler_df)
    )
    actual = {row["text"] for row in rows_of(sanitised_df.select("text").distinct())}
    assert actual == {"photosynthesis, chlorophyll: [EMAIL]", "common"}


def test_flags_only_names_that_repeatedly_cooccur_with_an_email(spark):
    people = [
        (f"Name{n}", f"p{n}@example.org") for n in range(40) for _ in range(4 + n % 9)
    ]
    texts = [
        f"{name} {generate_text(n, 150)} {address}"
        for n, (name, address) in enumerate(people)
    ]
    texts += [generate_text(n, 150) for n in range(1_000, 3_000)]
    for row in rows_of(find_personal_data(documents(spark, enumerate(texts)))):
        assert marked_terms(row) == re.findall(r"Name\d+", row["text"])


def test_flags_terms_at_any_distance_from_an_entity(spark):
    padding = "of " * 500
    cases = [
        (f"Zorblat {padding}zb@mail.test 10.0.0.1", f" {padding}[EMAIL] [IP]", 60),
        ("Quillon q@mail.test", " [EMAIL]", 15),
        (f"Quillon {padding}q@mail.test", f" {padding}[EMAIL]", 45),
        ("Vexley, 42 Elm St, card 4111 1111 1111 1111", ", 42 Elm St, card [CARD]", 60),
        ("card of 42 Elm St", "card of 42 Elm St", 1_200),
    ]
    expected = {
        text + "!" * n: redacted + "!" * n
        for text, redacted, count in cases
        for n in range(count)
    }
    actual = rows_of(find_personal_data(documents(spark, enumerate(expected))))
    assert {row["text"]: row["sanitised_text"] for row in actual} == expected


def test_handles_many_revealing_terms_in_one_text_in_linear_time(spark):
    long_text = " ".join(f"k{n:x}" for n in range(500_000))
    texts = [*(f"a@b.cd {long_text}{'!' * n}" for n in range(2)), *["other"] * 20]
    result_df = find_personal_data(
        documents(spark, enumerate(texts)), PrivacyPolicy(z_score=0, min_texts=2)
    )
    span_counts_df = result_df.selectExpr(
        "size(spans)", "replace(sanitised_text, ' ')"
    ).distinct()
    assert sorted(span_counts_df.collect()) == [
        (0, "other"),
        (500_001, "[EMAIL]"),
        (500_001, "[EMAIL]!"),
    ]


def test_revealing_terms_match_reference_with_multiple_entities(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    rng, texts = random.Random(4), []
    for _ in range(400):
        hosts = [int(rng.paretovariate(0.5)) % 256 for _ in range(rng.randrange(4))]
        names = [f"t{host}" for host in hosts if rng.random() < 0.8]
        noise_terms = [f"t{int(rng.paretovariate(0.3))}" for _ in "ab"]
        texts.append(
            ", ".join(
                [*names, *noise_terms, *["of"] * 15, *(f"10.0.0.{n}" for n in hosts)]
            )
        )
    assert_marks_match_reference(
        spark, [*enumerate(texts), *enumerate(texts[:20])], 0.6
    )


def test_revealing_terms_match_reference(spark):
    rng, texts = random.Random(2), []
    for _ in range(300):
        host = rng.randrange(-3, 9)
        words = [f"t{int(rng.paretovariate(0.4))}" for _ in "abcd"]
        words += [f"t{abs(host)}x{rng.randrange(1 + abs(host))}"] * 2
        texts.append(" ".join(words) + ("" if host < 0 else f" 10.0.0.{host}"))
    assert_marks_match_reference(
        spark, [*enumerate(texts), *enumerate(texts[:20])], 0.8
    )


def assert_marks_match_reference(spark, rows: list[tuple], threshold: float) -> None:
    expected = reference_revealing_terms([text for _, text in rows], threshold)
    result = rows_of(
        find_personal_data(
            documents(spark, rows), PrivacyPolicy(generalise_at=threshold)
        )
    )
    for row in result:
        words = re.findall(r"t\w+|of", row["text"])
        assert marked_terms(row) == [
            word for word in words if word in expected[row["text"]]
        ]
    assert any(map(marked_terms, result))


def test_documents_without_entities_are_unchanged(result):
    clean_rows = [
        row
        for row in result
        if row["doc_id"] != 5 and not reference_entities(row["text"])
    ]
    assert {2, 20, 9001, 9002} <= {row["doc_id"] for row in clean_rows}
    assert all(
        (row["spans"], row["sanitised_text"]) == ([], row["text"]) for row in clean_rows
    )


def test_sanitise_documents_preserves_schema(spark, configure, sanitised):
    configure(NO_BROADCAST_SETTINGS)
    # Pad with null texts to replace the excluded rows, since disclosure depends on corpus size.
    rows = [row for row in ROWS if row[0] in range(10, 500)] + [(9001, None)] * 320
    docs = documents(spark, rows)
    sanitised_df = sanitise_documents(docs)
    assert sanitised_df.dtypes == docs.dtypes
    for row in rows_of(sanitised_df):
        assert row["text"] == sanitised[row["doc_id"]]
        assert row["n_chars"] == (row["text"] and len(row["text"]))


def test_treats_configured_phrases_as_entities(spark):
    texts = [f"case{n} takes zorvex for blue fever (type 2)" for n in range(5)]
    texts += [f"case{n} takes tea for blue feverfew" for n in range(300)]
    policy = PrivacyPolicy(phrases=("blue fever", "blue fever (type 2)"))
    actual = rows_of(find_personal_data(documents(spark, enumerate(texts)), policy))
    changed = sorted(row["sanitised_text"] for row in actual if row["spans"])
    assert changed == [f"case{n} takes [WORD] for [PHRASE]" for n in range(5)]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_personal_data(documents(spark, []))) == []
