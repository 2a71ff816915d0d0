"""Extract the terms a sentence must contain to match a rule, for use in an inverted index.

Extraction is conservative. An unsupported rule or pattern has no required terms and is evaluated
against every sentence.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

from notesift.rules.tree import Group, Leaf

LEMMA, TEXT = "lemma", "text"

# Supported Java regex tokens, each followed by an optional quantifier.
_REGEX_TOKEN_RE = re.compile(
    r"""(?: (?P<opens> \( (?:\?:)? (?!\?) ) | (?P<closes> \) ) | (?P<bar> \| )
          | \\ (?P<escaped> [ -/:-@\[-`{-~] ) | (?P<plain> [^\\()\[\]{}|?*+.^$] )
          | \\[bBdDsSwW] | \[ \^?+ [^\\\[\]]+ \] | [.^$] )
        (?P<repeat> (?: [?*+] | \{\d+(?:,\d*)?\} ) [?+]? )?""",
    re.VERBOSE,
)


class Term(NamedTuple):
    """An element of `lemma`, or a lowercase ASCII substring of the lowercased text."""

    kind: str
    value: str


# Every match contains at least one of these terms. None means there is no such guarantee.
RequiredTerms = frozenset[Term] | None


def extract_required_terms(rule: Group) -> RequiredTerms:
    """Return a rule's required terms, using the most selective member for AND and the union for OR."""
    terms_by_group: dict[Group, RequiredTerms] = {}
    for group, negated in reversed(rule.signed_groups()):
        member_terms = [
            (
                terms_by_group.pop(member)
                if isinstance(member, Group)
                else _extract_leaf_terms(member, negated)
            )
            for member in group.members
        ]
        terms_by_group[group] = (
            _pick_most_selective(member_terms)
            if group.needs_all(negated)
            else _union_requirements(member_terms)
        )
    return terms_by_group[rule]


def extract_pattern_terms(pattern: str) -> RequiredTerms:
    """Extract literal substrings such that every match of a valid Java regex contains at least one."""
    pos = len("(?i)") * pattern.startswith("(?i)")
    # Each open group holds its alternatives, and each alternative the required terms of its parts.
    group_stack: list[list[list[RequiredTerms]]] = [[[]]]
    literal = ""
    while pos < len(pattern):
        if not (token := _REGEX_TOKEN_RE.match(pattern, pos)):
            return None
        pos = token.end()
        char = token["plain"] or token["escaped"]
        if char and char.isascii() and not token["repeat"]:
            literal += char.lower()
            continue
        group_stack[-1][-1].append(_require_substring(literal))
        literal = ""
        if token["opens"]:
            group_stack.append([[]])
        elif token["bar"]:
            group_stack[-1].append([])
        elif token["closes"]:
            group_terms = _union_requirements(
                map(_pick_most_selective, group_stack.pop())
            )
            group_stack[-1][-1].append(None if token["repeat"] else group_terms)
    group_stack[-1][-1].append(_require_substring(literal))
    return _union_requirements(map(_pick_most_selective, group_stack.pop()))


def _extract_leaf_terms(leaf: Leaf, negated: bool) -> RequiredTerms:
    if leaf.operator.startswith("not_") != negated:
        return None
    if leaf.kind == "Lemma":
        return frozenset(Term(LEMMA, lemma) for lemma in leaf.value)
    return extract_pattern_terms(leaf.value) if leaf.kind == "Regex" else None


def _require_substring(substring: str) -> RequiredTerms:
    return frozenset([Term(TEXT, substring)]) if substring else None


def _union_requirements(requirements: Iterable[RequiredTerms]) -> RequiredTerms:
    term_sets = list(requirements)
    return None if None in term_sets else frozenset().union(*term_sets)


def _pick_most_selective(requirements: Iterable[RequiredTerms]) -> RequiredTerms:
    """Pick the rarest term set, assuming each character makes a term 4x rarer and a lemma has six."""

    def estimate_frequency(terms: frozenset[Term]) -> float:
        return sum(
            0.25 ** (len(term.value) if term.kind == TEXT else 6) for term in terms
        )

    return min(filter(None, requirements), key=estimate_frequency, default=None)
