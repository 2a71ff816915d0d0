"""Tag with thousands of topics, at a cost that scales with candidate matches, not topic count.

`tagging.tag_topics` inlines every rule into the query plan and evaluates it on every sentence.
However, most rules can only match if a specific lemma or substring is present. Those rules are
stored in an inverted index, each sentence's terms are joined to it, and a rule is evaluated only on
the candidate sentences from that join. The remaining rules are inlined as usual, so results are
exact for any valid rule. Only the Similarity phrases are all scored against every sentence, using a
single matrix multiplication.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_set,
    contains,
    explode_outer,
    flatten,
    greatest,
    lit,
    lower,
    sequence,
    sort_array,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notesift.functions.columns import let, with_materialized_column
from notesift.models.encoders import Encoder
from notesift.rules.book import RULES_PER_BATCH, RuleBook
from notesift.rules.steps import (
    GUARD_COLUMNS,
    STEP_TYPE,
    SimilarityEvaluator,
    evaluate_steps,
    evaluate_guards,
    compile_steps,
    split_guards,
)
from notesift.rules.terms import LEMMA, TEXT, Term, extract_required_terms
from notesift.rules.tree import Group
from notesift.schemas import SENTENCE_KEY
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20

_RULE_BATCH_SIZE = 5_000
# A required substring is indexed by one of its n-grams, using the longest length that fits.
_NGRAM_LENGTHS = (1, 2, 4)
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("kind", "gram", "needle", "topic"), pa.string())
    | dict.fromkeys(GUARD_COLUMNS, STEP_TYPE)
    | {"steps": pa.list_(STEP_TYPE)}
)


@dataclass(frozen=True)
class TopicCatalog:
    """An inverted index of rules (`entries`) and rule books for the unindexed `other_rules`.

    `entries` is None if no rule is indexed. `similarity_bits` evaluates the Similarity leaves of
    the indexed rules for a sentence.
    """

    entries: DataFrame | None
    gram_lengths: frozenset[int]
    other_rules: list[RuleBook]
    similarity_bits: Column

    @classmethod
    def of(
        cls,
        rules: DataFrame,
        encoder: Encoder | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "TopicCatalog":
        """Build a catalog from a table of `name` and `expression`.

        Rules are validated and materialized in batches of a few thousand. The index is broadcast if
        its size is at most `max_broadcast_bytes`, and is shuffle-joined on term otherwise. Raises
        InvalidRule if any rule is invalid.
        """
        spark, index_dfs, index_bytes, gram_lengths, other_rules = (
            rules.sparkSession,
            [],
            0,
            set(),
            [],
        )
        evaluator = SimilarityEvaluator()
        for book in RuleBook.slices(rules, encoder, _RULE_BATCH_SIZE):
            entries, unindexed_names = _index_rules(book.require_valid(), evaluator)
            other_rules += [
                definition
                for definition in book.definitions
                if definition[0] in unindexed_names
            ]
            gram_lengths |= {
                len(entry["gram"]) for entry in entries if entry["kind"] == TEXT
            }
            if entries:
                table = pa.Table.from_pylist(entries, _INDEX_ENTRY_SCHEMA)
                schema = from_arrow_schema(
                    _INDEX_ENTRY_SCHEMA, prefer_timestamp_ntz=True
                )
                index_dfs.append(materialize(spark.createDataFrame(table, schema)))
                index_bytes += table.nbytes
        index_df = reduce(DataFrame.union, index_dfs) if index_dfs else None
        if index_dfs:
            index_df = index_df.withColumn("term", xxhash64("kind", "gram")).drop(
                "kind", "gram"
            )
            index_df = (
                broadcast(index_df) if index_bytes <= max_broadcast_bytes else index_df
            )
        offsets = range(0, len(other_rules) or 1, RULES_PER_BATCH)
        books = [
            RuleBook(spark, other_rules[i : i + RULES_PER_BATCH], encoder)
            for i in offsets
        ]
        return cls(index_df, frozenset(gram_lengths), books, evaluator.passed(spark))


def find_catalog_candidates(sentences: DataFrame, catalog: TopicCatalog) -> DataFrame:
    """Join each sentence to the `topic`, guards and `steps` of indexed rules whose term it has."""
    lemmas = transform(
        array_compact("lemma"), lambda lemma: xxhash64(lit(LEMMA), lemma)
    )
    ngrams = (
        _hash_ngrams(col("lowered"), length) for length in sorted(catalog.gram_lengths)
    )
    terms = array_distinct(flatten(array_compact(array(lemmas, *ngrams))))
    scored_df = sentences.withColumn("similarity_bits", catalog.similarity_bits)
    lowercased_df = with_materialized_column(
        scored_df, "lowered", lower("sentence_text")
    )
    # Separating the explode from the lambdas lets it share whole-stage codegen with the join, which
    # avoids copying the row for each term. A non-outer explode would make Spark infer a size filter
    # that recomputes the terms.
    terms_df = lowercased_df.withColumn("term", terms).withColumn(
        "term", explode_outer("term")
    )
    joined_df = lookup_join(terms_df, catalog.entries, ["term"], spread_by=SENTENCE_KEY)
    return joined_df.where(col("needle").isNull() | contains("lowered", "needle"))


def tag_catalog(sentences: DataFrame, catalog: TopicCatalog) -> DataFrame:
    """Return each sentence key with its matching `topics`, sorted by code point.

    Sentence keys must be unique. If the index is broadcast, only keys and matching topic names are
    shuffled.
    """
    match_dfs = [
        sentences.select(*SENTENCE_KEY, explode_outer(book.tags).alias("topic"))
        for book in catalog.other_rules
    ]
    if catalog.entries is not None:
        bits = col("similarity_bits")
        candidates_df = find_catalog_candidates(sentences, catalog).where(
            evaluate_guards(bits)
        )
        # If pushed into the join condition, the lambdas would disable codegen for the join.
        evaluated_df = with_materialized_column(
            candidates_df, "matches", evaluate_steps(col("steps"), bits)
        )
        match_dfs.append(evaluated_df.where("matches").select(*SENTENCE_KEY, "topic"))
    by_sentence = reduce(DataFrame.union, match_dfs).groupBy(*SENTENCE_KEY)
    return by_sentence.agg(sort_array(collect_set("topic")).alias("topics"))


def _index_rules(
    book: RuleBook, evaluator: SimilarityEvaluator
) -> tuple[list[dict], set[str]]:
    """Return the index entries and the names of topics left unindexed for lack of required terms."""
    disjuncts = [
        replace(t, rule=rule) for t in book.topics for rule in _split_disjuncts(t.rule)
    ]
    required_terms = [
        (topic, extract_required_terms(topic.rule)) for topic in disjuncts
    ]
    unindexed_names = {topic.name for topic, terms in required_terms if terms is None}
    indexable = [
        (topic, terms)
        for topic, terms in required_terms
        if topic.name not in unindexed_names
    ]
    ngram_counts = Counter(
        gram
        for _, terms in indexable
        for term in terms
        for gram in _extract_ngrams(term)
    )
    return [
        {
            "kind": term.kind,
            "gram": min(_extract_ngrams(term), key=ngram_counts.get),
            "needle": term.value if term.kind == TEXT else None,
            "topic": topic.name,
            **split_guards(
                compile_steps(
                    topic.rule, partial(evaluator.place, vector_of=book.vector)
                )
            ),
        }
        for topic, terms in indexable
        for term in terms
    ], unindexed_names


def _split_disjuncts(rule: Group) -> list[Group]:
    """Split a top-level OR into one rule per member: an OR has no guards, but its members may."""
    if rule.needs_all(rule.negated):
        return [rule]
    return [replace(rule, members=[member]) for member in rule.members]


def _extract_ngrams(term: Term) -> Iterable[str]:
    if term.kind == LEMMA:
        return [term.value]
    length = max(length for length in _NGRAM_LENGTHS if length <= len(term.value))
    return (
        term.value[start : start + length]
        for start in range(len(term.value) - length + 1)
    )


def _hash_ngrams(text: Column, length: int) -> Column:
    """Hash each byte n-gram. Unlike characters, bytes can be sliced without scanning the prefix."""

    def hash_byte_ngrams(text_bytes: Column) -> Column:
        return transform(
            sequence(lit(1), greatest(F.length(text_bytes) - length + 1, lit(1))),
            lambda start: xxhash64(
                lit(TEXT), substring(text_bytes, start, lit(length))
            ),
        )

    return let(text.cast("binary"), hash_byte_ngrams)
