"""Compile rules into boolean Column expressions over enriched sentences.

Predicates use SQL three-valued logic: a null input makes a leaf null, negating null gives null,
and only true counts as a match.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from notesift.functions.columns import all_of, any_of, is_true, text_literal
from notesift.functions.dates import midnight
from notesift.rules.tree import Group, Leaf
from notesift.schemas import MONTH, SOURCE_CODES

# Nested AND/OR supports predicate pushdown, but very deep nesting overflows the JVM stack.
_MAX_NESTING_DEPTH = 16
_LITERAL_ALTERNATION_RE = re.compile(r"[\w ',-]+(\|[\w ',-]+)*")


def compile_leaf(leaf: Leaf, similarity_scores: Mapping[str, Column]) -> Column:
    """Compile a leaf to a nullable predicate. `similarity_scores` maps phrases to their scores."""
    if leaf.kind == "Date":
        created_at = col("createdatetime")
        cutoff = midnight(leaf.value)
        return created_at > cutoff if leaf.operator == "after" else created_at < cutoff
    if leaf.kind == "Similarity":
        score = similarity_scores[leaf.value.phrase]
        threshold = leaf.value.threshold
        return score > threshold if leaf.operator == "greater" else score < threshold
    predicate = _PREDICATE_BUILDERS[leaf.kind](leaf.value)
    return ~predicate if leaf.operator.startswith("not_") else predicate


def compile_rule(rule: Group, leaf_fn: Callable[[Leaf], Column]) -> Column:
    """Return a predicate that is true where the rule matches, and false or null elsewhere."""
    return combine_leaves(
        rule, lambda leaf, negated: ~leaf_fn(leaf) if negated else leaf_fn(leaf)
    )


def build_time_filter(rule: Group) -> Column:
    """Build a timestamp filter that every match satisfies, treating non-Date leaves as true."""

    def build_predicate(leaf: Leaf, negated: bool) -> Column:
        if leaf.kind != "Date":
            return lit(True)
        return ~compile_leaf(leaf, {}) if negated else compile_leaf(leaf, {})

    return combine_leaves(rule, build_predicate)


def build_month_filter(rule: Group) -> Column:
    """Like `build_time_filter`, but on the history table's month partition column."""

    def build_predicate(leaf: Leaf, negated: bool) -> Column:
        if leaf.kind != "Date":
            return lit(True)
        month = leaf.value.replace(day=1)
        is_lower_bound = (leaf.operator == "after") != negated
        return col(MONTH) >= month if is_lower_bound else col(MONTH) <= month

    return combine_leaves(rule, build_predicate)


def combine_leaves(
    rule: Group, build_predicate: Callable[[Leaf, bool], Column]
) -> Column:
    """Combine `build_predicate(leaf, negated)` for each leaf according to the rule's groups.

    Negations are pushed down to the leaves using De Morgan's laws, so null and false are
    equivalent above the leaf level.
    """
    compiled: dict[Group, _ShortCircuitCondition] = {}
    for group, negated in reversed(rule.signed_groups()):
        members = [
            (
                compiled.pop(m)
                if isinstance(m, Group)
                else _ShortCircuitCondition(build_predicate(m, negated))
            )
            for m in group.members
        ]
        compiled[group] = _combine_conditions(members, group.needs_all(negated))
    return compiled[rule].column()


@dataclass
class _ShortCircuitCondition:
    """A condition preceded by short-circuit CASE branches, stored innermost first in `shortcuts`."""

    rest: Column
    depth: int = 0
    shortcuts: list[tuple[Column, bool]] = field(default_factory=list)

    def column(self) -> Column:
        if not self.shortcuts:
            return self.rest
        outermost, *inner = reversed(self.shortcuts)
        case_expr = when(*outermost)
        for condition, result in inner:
            case_expr = case_expr.when(condition, result)
        return case_expr.otherwise(self.rest)


def _combine_conditions(
    members: list[_ShortCircuitCondition], is_conjunction: bool
) -> _ShortCircuitCondition:
    """Combine with AND or OR. Each level past the nesting limit becomes a branch of a flat CASE."""
    deepest = max(members, key=lambda member: member.depth)
    if len(members) == 1:
        return deepest
    if deepest.depth < _MAX_NESTING_DEPTH:
        columns = [member.column() for member in members]
        return _ShortCircuitCondition(
            all_of(columns) if is_conjunction else any_of(columns), deepest.depth + 1
        )
    siblings = [member.column() for member in members if member is not deepest]
    branch = (
        (~is_true(all_of(siblings)), False)
        if is_conjunction
        else (any_of(siblings), True)
    )
    return _ShortCircuitCondition(
        deepest.rest, deepest.depth + 1, [*deepest.shortcuts, branch]
    )


def _is_one_of(column: str, values: Iterable[str]) -> Column:
    return expr(f"{column} IN ({_format_sql_list(values)})")


def _has_lemma(terms: Iterable[str]) -> Column:
    # Drop null elements so that arrays_overlap returns null only when the array itself is null.
    return expr(
        f"arrays_overlap(array_compact(lemma), array({_format_sql_list(terms)}))"
    )


def _matches_pattern(pattern: str) -> Column:
    # Most patterns are alternations of literals, for which substring search is three times as fast.
    if _LITERAL_ALTERNATION_RE.fullmatch(pattern):
        literals = map(text_literal, pattern.split("|"))
        return any_of(
            [expr(f"contains(sentence_text, {literal})") for literal in literals]
        )
    return expr(f"sentence_text RLIKE {text_literal(pattern)}")


def _format_sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(text_literal, values))


_PREDICATE_BUILDERS = {
    "Source": lambda names: _is_one_of("source", map(SOURCE_CODES.get, names)),
    "Sentiment": lambda labels: _is_one_of("sentiment", labels),
    "Intent": lambda labels: _is_one_of("intent_type", labels),
    "Lemma": _has_lemma,
    "Regex": _matches_pattern,
}
