"""A set of named rules, validated once and then applied together in a single scan."""

import hashlib
import json
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, try_reflect, when

from notesift.functions.columns import any_of
from notesift.functions.vectors import dot_similarities
from notesift.models.encoders import Encoder
from notesift.rules.predicates import compile_leaf, compile_rule
from notesift.rules.tree import (
    Group,
    InvalidRule,
    Leaf,
    RuleSpec,
    is_valid_name,
    parse_rule,
)
from notesift.sources.readers import create_local_df

# Rules are inlined into the query plan, which gets slow to build with many more than this.
RULES_PER_BATCH = 500


@dataclass(frozen=True)
class Topic:
    name: str
    rule: Group


class RuleBook:
    """Parsed rule definitions, with valid rules in `topics` and validation errors in `problems`."""

    def __init__(
        self,
        spark: SparkSession,
        definitions: Iterable[tuple[str, RuleSpec]],
        encoder: Encoder | None = None,
    ):
        self.topics: list[Topic] = []
        self.problems: list[tuple[str, str]] = []
        self.definitions = sorted(definitions, key=lambda definition: definition[0])
        parsed_topics = []
        for name, spec in self.definitions:
            try:
                parsed_topics.append(Topic(name, parse_rule(spec)))
            except InvalidRule as error:
                self.problems.append((name, str(error)))

        invalid_patterns = _find_invalid_patterns(
            spark, {p for topic in parsed_topics for p in topic.rule.patterns()}
        )
        self._vectors = _encode_phrases(
            {p for topic in parsed_topics for p in topic.rule.phrases()}, encoder
        )
        for topic in parsed_topics:
            if patterns := topic.rule.patterns() & invalid_patterns:
                self.problems.append(
                    (topic.name, f"malformed pattern {min(patterns)!r}")
                )
            elif phrases := topic.rule.phrases() - self._vectors.keys():
                self.problems.append(
                    (topic.name, f"the vector of {min(phrases)!r} is zero")
                )
            else:
                self.topics.append(topic)
        self._tests: dict[Leaf, Column] = {}

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        rules: Mapping[str, RuleSpec],
        encoder: Encoder | None = None,
    ) -> "RuleBook":
        """Build a RuleBook from a name-to-rule mapping. Raises InvalidRule if any is invalid."""
        return cls(spark, rules.items(), encoder).require_valid()

    @classmethod
    def stored(cls, rulesets: DataFrame, encoder: Encoder | None = None) -> "RuleBook":
        """Load all rules from a rulesets table, recording invalid ones in `problems`."""
        return cls(
            rulesets.sparkSession,
            rulesets.select("name", "expression").collect(),
            encoder,
        )

    @classmethod
    def slices(
        cls,
        rulesets: DataFrame,
        encoder: Encoder | None = None,
        batch_size: int = RULES_PER_BATCH,
    ) -> Iterator["RuleBook"]:
        """Like `stored`, but for large tables: lazily yield one RuleBook per `batch_size` names."""
        rows = rulesets.select("name", "expression").orderBy("name").toLocalIterator()
        rules_by_name = (
            list(rules) for _, rules in groupby(rows, lambda row: row.name)
        )
        while batch := list(islice(rules_by_name, batch_size)):
            yield cls(
                rulesets.sparkSession,
                [rule for rules in batch for rule in rules],
                encoder,
            )

    @classmethod
    def active(cls, rulesets: DataFrame, encoder: Encoder | None = None) -> "RuleBook":
        """Load the active topics from a rulesets table. Raises InvalidRule if any is invalid."""
        return cls.stored(rulesets.filter("is_active"), encoder).require_valid()

    def require_valid(self) -> "RuleBook":
        if self.problems:
            raise InvalidRule(
                "; ".join(f"{name}: {problem}" for name, problem in self.problems)
            )
        return self

    def require_valid_names(self) -> "RuleBook":
        if invalid_names := [name for name in self.names if not is_valid_name(name)]:
            raise InvalidRule(f"badly formed topic names: {', '.join(invalid_names)}")
        return self

    @cached_property
    def names(self) -> list[str]:
        """The topic names in code point order."""
        return sorted({topic.name for topic in self.topics})

    @cached_property
    def phrases(self) -> list[str]:
        """The distinct texts of all Similarity leaves."""
        return sorted(
            {phrase for topic in self.topics for phrase in topic.rule.phrases()}
        )

    @cached_property
    def fingerprint(self) -> str:
        """A SHA-256 digest of the definitions, which changes whenever a name or rule changes."""
        return hashlib.sha256(
            json.dumps(self.definitions, default=str).encode()
        ).hexdigest()

    @cached_property
    def phrase_vectors(self) -> np.ndarray:
        """The embedding matrix, with one row per entry in `phrases`."""
        return np.array([self._vectors[phrase] for phrase in self.phrases])

    @cached_property
    def scores(self) -> Column:
        """An array column with a sentence's similarity to each entry in `phrases`."""
        return dot_similarities(col("embedding"), self.phrase_vectors)

    def vector(self, phrase: str) -> np.ndarray:
        """Return the embedding of an entry in `phrases`."""
        return self._vectors[phrase]

    def test(self, leaf: Leaf) -> Column:
        """Return the cached predicate for a rule leaf: true, false or null (unknown)."""
        if leaf not in self._tests:
            self._tests[leaf] = compile_leaf(leaf, self._similarity)
        return self._tests[leaf]

    def matches(self, name: str) -> Column:
        """Return the topic's match predicate. Rules that share a name are combined with OR."""
        return any_of(
            [compile_rule(rule, self.test) for rule in self._rules.get(name, [])]
        )

    def matches_any(self) -> Column:
        """Return a predicate that is true where any topic matches, and false or null otherwise."""
        return any_of([self.matches(name) for name in self.names])

    @cached_property
    def tags(self) -> Column:
        """An array column of the matching topic names in code point order; never null."""
        # array_compact keeps the rules out of whole-stage code generation. This is faster, because
        # the combined rules would generate a single method too large for the JVM to compile.
        matched_names = array(*(when(self.matches(name), name) for name in self.names))
        return array_compact(matched_names.cast("array<string>"))

    @cached_property
    def _rules(self) -> dict[str, list[Group]]:
        topics_by_name = groupby(self.topics, lambda topic: topic.name)
        return {
            name: [topic.rule for topic in topics] for name, topics in topics_by_name
        }

    @cached_property
    def _similarity(self) -> dict[str, Column]:
        return {phrase: self.scores[index] for index, phrase in enumerate(self.phrases)}


def is_java_pattern(pattern: Column) -> Column:
    """Check whether the pattern compiles as a Java regex, since it will run on the JVM."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def _find_invalid_patterns(spark: SparkSession, patterns: Collection[str]) -> set[str]:
    if not patterns:
        return set()
    patterns_df = create_local_df(
        spark, [(pattern,) for pattern in patterns], "pattern string"
    )
    return {
        row.pattern
        for row in patterns_df.filter(~is_java_pattern(col("pattern"))).collect()
    }


def _encode_phrases(
    phrases: Collection[str], encoder: Encoder | None
) -> dict[str, np.ndarray]:
    """Map each phrase to its embedding, omitting phrases that encode to the zero vector."""
    if not phrases:
        return {}
    if encoder is None:
        raise ValueError("rules with Similarity leaves need an encoder")
    sorted_phrases = sorted(phrases)
    vectors = zip(sorted_phrases, encoder.encode(sorted_phrases), strict=True)
    return {phrase: vector for phrase, vector in vectors if vector.any()}
