import json
import random
import re
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from notesift.inputs import InputTables
from notesift.operators.tagging import tag_topics
from notesift.operators.topic_catalog import (
    TopicCatalog,
    find_catalog_candidates,
    tag_catalog,
)
from notesift.rules.book import RuleBook
from notesift.rules.compose import either, every, make_leaf, neither, similar_to
from notesift.rules.terms import extract_pattern_terms, extract_required_terms
from notesift.rules.tree import InvalidRule, parse_rule
from notesift.schemas import SENTENCE_KEY, TAGGED
from notesift.sources.readers import create_local_df
from tests.odd_inputs import WORDS
from tests.support import make_df, get_physical_plan, rows, sentence

REGEX_ATOMS = st.sampled_from(
    ["a", "B", "ab", "é", " ", ".", r"\.", r"\d", "[ab]", "[^a]"]
)
PATTERNS = st.recursive(
    REGEX_ATOMS
    | st.builds(
        "{}{}".format, REGEX_ATOMS, st.sampled_from(["?", "*", "+", "{0,2}", "*?"])
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "{}|{}", "({}){}", "(?:{})?{}"]),
        inner,
        inner,
    ),
    max_leaves=6,
)


def make_rules_df(spark, rules: dict):
    rule_rows = [(name, json.dumps(rule)) for name, rule in rules.items()]
    return create_local_df(spark, rule_rows, "name string, expression string")


def make_random_rule(rng: random.Random, depth: int = 2) -> dict:
    def make_random_leaf() -> dict:
        word, pick = rng.choice(WORDS), rng.choice
        pattern = pick(
            [word, f"(?i){word}", f"(^| ){word}s?( |$)", f"{word}|it's", r"\pL{7}", ""]
        )
        return pick(
            [
                *[make_leaf("Regex", pick(["match", "match", "not_match"]), pattern)]
                * 4,
                *[
                    make_leaf(
                        "Lemma",
                        pick(["in", "in", "not_in"]),
                        pick(["pay, owe", "", "Pay"]),
                    )
                ]
                * 3,
                make_leaf("Source", pick(["in", "not_in"]), ["email", "mentor note"]),
                make_leaf("Sentiment", pick(["in", "not_in"]), ["negative", "neutral"]),
                make_leaf("Intent", pick(["in", "not_in"]), ["statement"]),
                make_leaf(
                    "Date",
                    pick(["after", "before"]),
                    pick(["2022-08-01", "2023-03-03"]),
                ),
                similar_to(word, pick([0, 0.2, 1]), pick(["greater", "less"])),
            ]
        )

    children = [
        (
            make_random_rule(rng, depth - 1)
            if depth and rng.random() < 0.4
            else make_random_leaf()
        )
        for _ in range(rng.randint(1, 3))
    ]
    return rng.choice([every, every, either])(*children) | {"not": rng.random() < 0.25}


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("(?i)(^| )Tuition( |,|$)", {"tuition"}),
        ("by (Mon|Tues)day", {"by "}),
        ("^(No answer|Left a)", {"no answer", "left a"}),
        (r"fees?|\$100|résumé", {"fee", "$100", "sum"}),
        ("loan|[0-9]+", None),
        ("(loan)?", None),
        ("(?!loan)", None),
        ("(?x)l o a n", None),
        (r"\Qa|b\E", None),
        ("[]loan]", None),
        ("[a[b]loan]", None),
        (r"\x41bc", None),
    ],
)
def test_extracts_required_terms_from_pattern(pattern, expected):
    terms = extract_pattern_terms(pattern)
    assert (terms and {term.value for term in terms}) == expected


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(PATTERNS, st.lists(st.text("abB é.1", max_size=8), min_size=20))
def test_every_pattern_match_contains_a_required_term(pattern, texts):
    terms = extract_pattern_terms(pattern)
    for text in filter(re.compile(pattern).search, texts):
        assert terms is None or any(term.value in text.lower() for term in terms)


def test_required_terms_account_for_negation_and_disjunction():
    has_pay = make_leaf("Lemma", "in", "pay")
    no_loan = make_leaf("Regex", "not_match", "loan")
    assert extract_required_terms(parse_rule(every(has_pay, no_loan))) == {
        ("lemma", "pay")
    }
    assert extract_required_terms(parse_rule(neither(has_pay, no_loan))) == {
        ("text", "loan")
    }
    assert extract_required_terms(parse_rule(either(has_pay, no_loan))) is None


def test_catalog_tagging_matches_rule_book_on_random_rules(spark, configure, odd):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    inputs = InputTables(spark, odd)
    rng = random.Random(1)
    deep_rule = make_leaf("Lemma", "in", "pay")
    for _ in range(100):
        deep_rule = neither(neither(deep_rule), make_leaf("Regex", "match", "exam"))
    rules = {f"TOPIC_{n}": make_random_rule(rng) for n in range(200)} | {
        "DEEP": deep_rule
    }
    rule_book = RuleBook.of(spark, rules, inputs.encoder)
    expected = rows(tag_topics(inputs.history(), rule_book), *SENTENCE_KEY, "topics")
    for broadcast_limit in (1 << 20, 0):
        catalog = TopicCatalog.of(
            make_rules_df(spark, rules), inputs.encoder, broadcast_limit
        )
        assert 50 < len(catalog.other_rules[0].names) < 150
        tagged_df = tag_catalog(inputs.history(), catalog)
        assert ("Broadcast" in get_physical_plan(tagged_df)) >= bool(broadcast_limit)
        assert rows(tagged_df) == expected


def test_candidate_count_depends_on_matching_terms_not_catalog_size(spark):
    sentences = [sentence("d", n, f"About course C{n:05} and more") for n in range(300)]
    sentences_df = make_df(spark, TAGGED, sentences)
    for num_rules in (300, 6_000):
        rules = {
            f"C{n:05}": every(make_leaf("Regex", "match", rf"\bC{n:05}\b"))
            for n in range(num_rules)
        }
        catalog = TopicCatalog.of(make_rules_df(spark, rules))
        assert find_catalog_candidates(sentences_df, catalog).count() == 300
        assert rows(tag_catalog(sentences_df, catalog), "topics") == [
            ([f"C{n:05}"],) for n in range(300)
        ]


def test_empty_catalog_yields_no_tags_and_invalid_rule_raises(spark):
    sentences_df = make_df(spark, TAGGED, [sentence()])
    assert rows(
        tag_catalog(sentences_df, TopicCatalog.of(make_rules_df(spark, {}))), "topics"
    ) == [([],)]
    with pytest.raises(InvalidRule, match="OPEN"):
        TopicCatalog.of(
            make_rules_df(spark, {"OPEN": every(make_leaf("Regex", "match", "fee)"))})
        )


def test_similarities_are_computed_before_joining_rules(spark, compass):
    vectors = [
        [1.0, 0.0],
        [0.5, 0.5],
        [0.0, -1.0],
        [0.0, 0.0],
        [None, 1.0],
        [1.0],
        None,
    ]
    sentences = [
        sentence("d", n, lemma=["pay"], embedding=vector)
        for n, vector in enumerate(vectors)
    ]
    sentences_df = make_df(spark, TAGGED, sentences)
    has_pay = make_leaf("Lemma", "in", "pay")
    cases = product(
        (every, neither), ("east", "north"), range(-5, 6), ("greater", "less")
    )
    rules = {
        f"TOPIC_{n}": every(
            has_pay, combinator(similar_to(phrase, tenths / 10, operator))
        )
        for n, (combinator, phrase, tenths, operator) in enumerate(cases)
    }
    tagged_df = tag_catalog(
        sentences_df, TopicCatalog.of(make_rules_df(spark, rules), compass)
    )
    eval_nodes = [
        line
        for line in get_physical_plan(tagged_df).splitlines()
        if "aggregate(steps" in line
    ]
    assert eval_nodes and not any(
        "embedding" in line or "Join" in line for line in eval_nodes
    )
    expected_df = tag_topics(sentences_df, RuleBook.of(spark, rules, compass))
    assert rows(tagged_df) == rows(expected_df, *SENTENCE_KEY, "topics")


def test_short_rules_are_evaluated_in_join_condition_with_nulls_and_duplicates(spark):
    has_pay = make_leaf("Lemma", "in", "pay")
    has_loan = make_leaf("Regex", "match", r"(?i)\bloan\b")
    no_pay = make_leaf("Lemma", "not_in", "pay")
    not_neutral = make_leaf("Sentiment", "not_in", ["neutral"])
    rules = {
        "ANY": either(has_pay, every(has_loan, not_neutral)),
        "NOT_BOTH": every(no_pay, make_leaf("Regex", "not_match", "loans"))
        | {"not": True},
        "UNPAID": every(has_loan, no_pay),
    }
    # Synthetic data: every combination of populated, empty and null values, with each row duplicated.
    texts = ["A Loan", "loans", "", None]
    lemmas = [["pay"], [None, "pay"], [None], [], None]
    cases = enumerate(product(texts, lemmas, ["negative", "neutral", None]))
    sentences = [
        sentence("d", n, text, lemma=lemma, sentiment=label)
        for n, (text, lemma, label) in cases
    ]
    unique_df = make_df(spark, TAGGED, sentences).replace("d", None, "source_id")
    catalog = TopicCatalog.of(make_rules_df(spark, rules))
    assert catalog.entries.filter("size(steps) > 0").isEmpty()
    tagged_df = tag_catalog(unique_df.union(unique_df), catalog)
    assert any(
        "Join" in line and "RLIKE" in line
        for line in get_physical_plan(tagged_df).splitlines()
    )
    expected_df = tag_topics(unique_df, RuleBook.of(spark, rules))
    assert rows(tagged_df) == rows(expected_df, *SENTENCE_KEY, "topics")
