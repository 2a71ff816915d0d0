import html
import random
import re
import sys

import pytest

from notesift.functions.text import has_min_words, parse_integer, phrase_tokens, tokens
from notesift.operators import text
from notesift.queries.text import split_fragments_full_rules
from notesift.sources.readers import create_local_df
from tests.support import at, values


def make_text_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id int, text string")


def reference_clean_html(body):
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())


def reference_sentences(cleaned_text, min_words=11):
    fragments = [
        fragment.strip()
        for fragment in re.split("[.!?]", cleaned_text)
        if fragment.strip()
    ]
    groups = []
    remaining_words = len(" ".join(fragments).split())
    for fragment in fragments:
        if (
            not groups
            or min(len(" ".join(groups[-1]).split()), remaining_words) >= min_words
        ):
            groups.append([])
        groups[-1].append(fragment)
        remaining_words -= len(fragment.split())
    return [". ".join(group) for group in groups]


def test_clean_html_strips_tags_and_decodes_entities(spark):
    cases = {
        "<p>Fees&nbsp;&amp; aid</p>": "Fees & aid",
        "&lt;b&gt;hi": "<b>hi",
        "<style>p{margin:0}</style>Hi": "p{margin:0} Hi",
        "a < b and c > d": "a d",
        "a > b <i>and</i> c <d": "a > b and c <d",
        "<a\nhref=x>link": "link",
        "&amp;lt;": "&lt;",
        "&bogus; &copy &#x41;&#66; &fjlig;": "&bogus; © AB fj",
        "&#" + "1" * 5000 + ";&#" + "0" * 5000 + "65;": "\N{REPLACEMENT CHARACTER}A",
        "<br>": "",
        "": "",
        None: None,
    }
    assert values(text.clean_html(make_text_df(spark, cases), "text"), "text") == list(
        cases.values()
    )


def test_clean_plain_text_collapses_all_and_only_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    all_chars_text = "x".join(characters)
    cleaned_df = text.clean_plain_text(make_text_df(spark, [all_chars_text]), "text")
    assert values(cleaned_df, "text") == [" ".join(all_chars_text.split())]


@pytest.mark.parametrize("min_words", [1, 3, 11])
def test_random_markup_segmentation_matches_python_reference(spark, min_words):
    # Synthetic, deliberately malformed markup for fuzzing.
    parts = [
        *"<>&;#.!?  \n\xa0é🙂",
        "&amp",
        "&#46;",
        "&#x20",
        "<b>",
        "word ",
        "two words ",
    ]
    rng = random.Random(min_words)
    bodies = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(500)]
    sentences_df = text.segment_text(
        text.clean_html(make_text_df(spark, bodies), "text"),
        "text",
        min_words=min_words,
    )
    assert [tuple(row) for row in text.with_word_count(sentences_df).collect()] == [
        (doc_id, pos, sentence, len(sentence.split()))
        for doc_id, body in enumerate(bodies)
        for pos, sentence in enumerate(
            reference_sentences(reference_clean_html(body), min_words)
        )
    ]


@pytest.mark.parametrize(
    ("fragment_words", "sentence_words"),
    [
        ([], []),
        ([3], [3]),
        ([11, 11], [11, 11]),
        ([11, 10], [21]),
        ([5, 6, 12], [11, 12]),
        ([10, 10, 10, 10], [20, 20]),
        ([20, 2, 9, 4], [20, 15]),
    ],
)
def test_short_fragments_are_merged(spark, fragment_words, sentence_words):
    body = ". ".join(" ".join(["word"] * count) for count in fragment_words)
    sentences_df = text.with_word_count(
        text.segment_text(make_text_df(spark, [body]), "text")
    )
    assert values(sentences_df, "n_words") == sentence_words


def test_large_texts_are_not_truncated(spark):
    bodies = ["Hi. " * 330_000, "word " * 300_000, "<" * 1_000_000]
    sentences_df = text.with_word_count(
        text.segment_text(text.clean_html(make_text_df(spark, bodies), "text"), "text")
    )
    counts_df = sentences_df.groupBy("id", "n_words").count().orderBy("id")
    assert [tuple(row) for row in counts_df.collect()] == [
        (0, 11, 30_000),
        (1, 300_000, 1),
        (2, 1, 1),
    ]


def test_full_boundary_rules_split_on_each_pattern_type(spark):
    cases = {
        "Steps (a) apply 2. pay": ["Steps", "apply", "pay"],
        "1. Apply: 2. Pay ii) wait 3.) go": ["Apply:", "Pay", "wait", "go"],
        "I am 25. She (who is 30) is 'not'": ["I am 25", "She", "is"],
        "GPA is 3.5 now": ["GPA is 3", "5 now"],
        "Ask J. Doe": ["Ask J", "Doe"],
        "At 5 p.m. or e.g. later": ["At 5", "or", "later"],
        "Really?! Yes": ["Really", "Yes"],
        "At N°. 45": ["At N°", "45"],
        "Well... Maybe": ["Well", "Maybe"],
        'She said "call me" and [left] early': ["She said", "and", "early"],
        "Wow!, he said": ["Wow", ", he said"],
        "See faq?id=1; then call": ["See faq?id=1; then call"],
    }
    fragments_df = text.split_sentences(make_text_df(spark, cases), "text", "full")
    assert values(fragments_df, "text") == list(cases.values())


def test_full_boundary_rules_do_not_truncate_words(spark):
    words = [
        "anna.miller",
        "help.me",
        "items-1.)",
        "a.b@c.d",
        "student(s)",
        "it's.I'd",
        "é.a.mère",
    ]
    fragments_df = text.split_sentences(make_text_df(spark, words), "text", "full")
    assert values(fragments_df, "text") == [word.split(".") for word in words]


@pytest.mark.parametrize("bounds", ["unknown", []])
def test_invalid_boundary_rules_are_rejected(spark, bounds):
    with pytest.raises(ValueError, match="bounds"):
        text.split_sentences(make_text_df(spark, []), "text", bounds)


def test_phrase_and_column_tokenizers_match(spark):
    phrases = ["It's well-known_x 3.5", "RÉSUMÉ ½ 谢谢🙂ok", "ΟΔΟΣ İstanbul", "", "?!"]
    phrases.append("re\N{COMBINING ACUTE ACCENT}sume")
    df = make_text_df(spark, phrases)
    actual = values(df.select(tokens(df.text).alias("tokens")), "tokens")
    assert actual == [phrase_tokens(phrase) for phrase in phrases]
    assert actual[0] == ["it", "s", "well", "known", "x", "3", "5"]


def test_has_min_words_splits_on_any_whitespace(spark):
    df = make_text_df(
        spark, [" a b  c ", "a\xa0b\x1fc\N{IDEOGRAPHIC SPACE}d", "a-b-c-d", ""]
    )
    result_df = df.select(has_min_words(df.text, 4).alias("enough"))
    assert values(result_df, "enough") == [False, True, False, False]


def test_parse_integer_accepts_only_plain_integers(spark):
    cases = {" 007\n": 7, "+7": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    cases |= dict.fromkeys(
        ["9223372036854775808", "7.0", "1e3", "٧", "7\xa0", "- 7", "", None]
    )
    df = make_text_df(spark, cases)
    assert values(df.select(parse_integer(df.text).alias("n")), "n") == list(
        cases.values()
    )
