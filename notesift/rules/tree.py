"""Parse stored rules into trees and run the validation that needs neither Spark nor an encoder.

A rule is a group, `{"condition": "AND" | "OR", "not": bool, "rules": [...]}`, whose members are
groups and leaves. A leaf is `{"id": kind, "operator": ..., "value": ...}`. Other fields are
ignored. Trees are traversed iteratively, so deep nesting does not hit the recursion limit.
"""

import json
import unicodedata
from collections.abc import Collection, Hashable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from notesift.functions.dates import parse_day
from notesift.schemas import INTENTS, SENTIMENTS, SOURCE_CODES

MIN_NAME_LENGTH = 8

# Supported operators for each leaf kind; the first is the default.
OPERATORS = {
    "Source": ("in", "not_in"),
    "Sentiment": ("in", "not_in"),
    "Intent": ("in", "not_in"),
    "Lemma": ("in", "not_in"),
    "Regex": ("match", "not_match"),
    "Similarity": ("greater", "less"),
    "Date": ("after", "before"),
}
_ALLOWED_VALUES = {"Source": SOURCE_CODES, "Sentiment": SENTIMENTS, "Intent": INTENTS}

RuleSpec = str | Mapping


class InvalidRule(ValueError):
    """Raised when a rule fails validation."""


class SimilarityValue(NamedTuple):
    """The value of a Similarity leaf."""

    phrase: str
    threshold: float


@dataclass(frozen=True)
class Leaf:
    """A single predicate on a sentence."""

    kind: str
    operator: str
    value: Hashable


@dataclass(frozen=True, eq=False)
class Group:
    """An AND or OR of leaves and nested groups, optionally negated."""

    condition: str
    negated: bool
    members: list["Group | Leaf"] = field(default_factory=list, repr=False)

    def leaves(self) -> Iterator[tuple[tuple[int, ...], Leaf]]:
        """Yield `(path, leaf)` depth first, where `path` indexes into the nested member lists."""
        stack: list[tuple[tuple[int, ...], Group | Leaf]] = [((), self)]
        while stack:
            path, node = stack.pop()
            if isinstance(node, Leaf):
                yield path, node
            else:
                children = [
                    ((*path, index), member)
                    for index, member in enumerate(node.members)
                ]
                stack.extend(reversed(children))

    def signed_groups(self) -> list[tuple["Group", bool]]:
        """Return each group with its effective negation flag, parents before children."""
        groups = [(self, self.negated)]
        for group, negated in groups:
            groups.extend(
                (m, m.negated != negated) for m in group.members if isinstance(m, Group)
            )
        return groups

    def needs_all(self, negated: bool) -> bool:
        """Return whether this group is an AND after pushing negation down by De Morgan's laws."""
        return (self.condition == "AND") != negated

    def patterns(self) -> set[str]:
        return {leaf.value for _, leaf in self.leaves() if leaf.kind == "Regex"}

    def phrases(self) -> set[str]:
        return {
            leaf.value.phrase for _, leaf in self.leaves() if leaf.kind == "Similarity"
        }


def parse_rule(spec: RuleSpec) -> Group:
    """Parse a JSON string or equivalent mapping into a rule tree. Raises InvalidRule if invalid."""
    try:
        raw_group = (
            json.loads(spec, parse_constant=_reject_json_constant)
            if isinstance(spec, str)
            else spec
        )
        root = _parse_node(raw_group)
        if not isinstance(root, Group):
            raise ValueError("a rule must be a group")
        stack = [(root, raw_group)]
        while stack:
            group, raw_group = stack.pop()
            for raw_member in raw_group["rules"]:
                member = _parse_node(raw_member)
                group.members.append(member)
                if isinstance(member, Group):
                    stack.append((member, raw_member))
    except (ValueError, OverflowError, RecursionError) as error:
        raise InvalidRule(str(error)) from error
    return root


def is_valid_name(name: str) -> bool:
    """Return whether a topic name is long enough and has only uppercase letters and underscores."""
    return len(name) >= MIN_NAME_LENGTH and all(
        char == "_" or unicodedata.category(char) == "Lu" for char in name
    )


def _parse_node(raw_node: object) -> Group | Leaf:
    if not isinstance(raw_node, Mapping):
        raise ValueError("groups and leaves must be JSON objects")
    kind = _require_one_of(raw_node.get("id", "Group"), ["Group", *OPERATORS], "id")
    if kind == "Group":
        if not isinstance(raw_node.get("not"), bool):
            raise ValueError("a group needs 'not' set to true or false")
        _require_non_empty_list(raw_node.get("rules"), "a group's 'rules'")
        return Group(
            _require_one_of(raw_node.get("condition"), ("AND", "OR"), "condition"),
            raw_node["not"],
        )
    operators = OPERATORS[kind]
    operator = _require_one_of(
        raw_node.get("operator", operators[0]), operators, f"{kind} operator"
    )
    return Leaf(kind, operator, _parse_leaf_value(kind, raw_node))


def _parse_leaf_value(kind: str, raw_leaf: Mapping) -> Hashable:
    if kind in _ALLOWED_VALUES:
        values = _require_non_empty_list(
            raw_leaf.get("value", list(_ALLOWED_VALUES[kind])), f"the {kind} value"
        )
        return tuple(
            sorted(
                {
                    _require_one_of(item, _ALLOWED_VALUES[kind], f"{kind} value")
                    for item in values
                }
            )
        )
    if kind == "Date":
        return parse_day(raw_leaf.get("value"))
    if kind == "Similarity":
        return _parse_similarity_value(raw_leaf)
    text = _require_text(raw_leaf.get("value", ""), f"the {kind} value")
    return tuple(text.split(",")) if kind == "Lemma" else text


def _parse_similarity_value(raw_leaf: Mapping) -> SimilarityValue:
    """Parse the phrase and threshold of a Similarity leaf.

    Rule editors serialize both fields as a JSON string in 'value' and may quote the threshold.
    """
    nested_fields = json.loads(
        _require_text(raw_leaf.get("value", "{}"), "the Similarity value")
    )
    if not isinstance(nested_fields, Mapping):
        raise ValueError("the Similarity value must hold a JSON object")
    fields = {**raw_leaf, **nested_fields}
    threshold = fields.get("threshold")
    if isinstance(threshold, bool) or not isinstance(threshold, int | float | str):
        raise ValueError("a Similarity leaf needs a number as its threshold")
    if not -1 <= float(threshold) <= 1:
        raise ValueError(f"threshold {threshold!r} is outside -1 to 1")
    return SimilarityValue(
        _require_text(fields.get("text"), "the Similarity text"), float(threshold)
    )


def _require_one_of(value: object, allowed: Collection[str], field_name: str) -> str:
    if not isinstance(value, str) or value not in allowed:
        raise ValueError(f"{field_name} {value!r} is not one of: {', '.join(allowed)}")
    return value


def _require_non_empty_list(value: object, field_name: str) -> list:
    if not isinstance(value, list | tuple) or not value:
        raise ValueError(f"{field_name} must be a list with at least one item")
    return list(value)


def _require_text(value: object, field_name: str) -> str:
    if not isinstance(value, str) or any(
        unicodedata.category(char) == "Cs" for char in value
    ):
        raise ValueError(f"{field_name} must be text")
    return value


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
