"""Encode rules as rows, so one small expression can evaluate any joined sentence-rule pair.

A rule becomes a list of steps, one per leaf, each with a jump target for success and for failure.
With negations pushed down to the leaves, null and false take the same branch, so the matches agree
with three-valued logic. Evaluation short-circuits, except that all Similarity leaves are
precomputed together for each sentence.

The leading steps that every match must pass are the rule's *guards*. They are stored as top-level
columns, which Spark evaluates in generated code; only the later steps need an interpreted lambda.
"""

import math
from collections.abc import Callable
from datetime import datetime, time
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    get,
    getbit,
    lit,
    rlike,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from notesift.functions.columns import all_of, is_true
from notesift.functions.matrices import dot_products, row_blocks, to_lists
from notesift.rules.tree import Group, Leaf
from notesift.schemas import SOURCE_CODES

STEP_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "wanted": pa.bool_(),
        "values": pa.list_(pa.string()),
        "sign": pa.int32(),
        "midnight": pa.timestamp("us"),
        **dict.fromkeys(("word", "bit", "number", "if_true", "if_not"), pa.int32()),
    }
)
# Codegen puts all guards in one method, and a third guard makes it too large for the JVM to compile.
GUARD_COLUMNS = ("guard_1", "guard_2")

_MATCH, _NO_MATCH = -1, -2
# Members are evaluated cheapest first. Nested groups have the same cost as a Regex leaf.
_LEAF_COSTS = {
    "Source": 0,
    "Sentiment": 0,
    "Intent": 0,
    "Date": 0,
    "Similarity": 0,
    "Lemma": 1,
}
_BITS_PER_WORD = 64
_SCORES_PER_BLOCK = 1 << 19


class SimilarityEvaluator:
    """Evaluate the distinct Similarity leaves of many rules into one bitmask per sentence.

    One matrix product scores a sentence against hundreds of phrases in the time an array lambda
    takes for one. Only the bitmask, not the embedding, is then carried into the join with the
    rules. The phrase vectors are broadcast, at 8 bytes per value.
    """

    def __init__(self):
        self._vectors: dict[str, np.ndarray] = {}
        self._places: dict[tuple[str, int, float, bool], int] = {}

    def place(
        self, leaf: Leaf, negated: bool, vector_of: Callable[[str], np.ndarray]
    ) -> int:
        """Register a leaf and return the index of the bit set when it is true (false if `negated`)."""
        phrase, threshold = leaf.value
        self._vectors.setdefault(phrase, vector_of(phrase))
        return self._places.setdefault(
            (phrase, _comparison_sign(leaf), threshold, negated), len(self._places)
        )

    def passed(self, spark: SparkSession) -> Column:
        """Return the bitmask for `embedding` as 64-bit words. Unknown results leave their bit unset."""
        if not self._places:
            return array().cast("array<long>")
        phrases, *comparison_params = zip(*self._places, strict=True)
        phrase_to_index = {phrase: index for index, phrase in enumerate(self._vectors)}
        leaf_data = (
            [*self._vectors.values()],
            [phrase_to_index[phrase] for phrase in phrases],
            *comparison_params,
        )
        broadcast_data = spark.sparkContext.broadcast(
            [np.array(values) for values in leaf_data]
        )

        def compute_bitmasks(embeddings: pa.Array) -> pa.Array:
            vectors, phrase_indices, signs, thresholds, negated = broadcast_data.value
            bitmasks = np.zeros(
                (len(embeddings), math.ceil(len(phrase_indices) / _BITS_PER_WORD)),
                "<i8",
            )
            for block in row_blocks(
                len(embeddings), len(phrase_indices), _SCORES_PER_BLOCK
            ):
                scores = dot_products(embeddings[block], vectors).take(
                    phrase_indices, axis=1
                )
                is_match = (
                    (signs * scores > signs * thresholds) != negated
                ) & ~np.isnan(scores)
                packed = np.packbits(is_match, axis=1, bitorder="little")
                bitmasks.view(np.uint8)[block, : packed.shape[1]] = packed
            return to_lists(bitmasks)

        return arrow_udf(compute_bitmasks, ArrayType(LongType()))("embedding")


def compile_steps(
    rule: Group, get_bit_index: Callable[[Leaf, bool], int]
) -> list[dict]:
    """Compile a rule into `STEP_TYPE` records, in evaluation order.

    `get_bit_index` maps a Similarity leaf and its negation flag to a `SimilarityEvaluator` bit.
    """
    leaf_counts: dict[Group | Leaf, int] = {}
    for group, _ in reversed(rule.signed_groups()):
        leaf_counts[group] = sum(leaf_counts.get(member, 1) for member in group.members)
    steps = []
    stack = [(rule, False, 0, (_MATCH, _NO_MATCH))]
    while stack:
        node, negated, index, (on_success, on_failure) = stack.pop()
        if isinstance(node, Leaf):
            control_flow = {
                "number": index,
                "if_true": on_success,
                "if_not": on_failure,
            }
            steps.append(_encode_leaf(node, negated, get_bit_index) | control_flow)
            continue
        negated = negated != node.negated
        end = index + leaf_counts[node]
        for member in sorted(
            node.members, key=lambda m: _LEAF_COSTS.get(getattr(m, "kind", ""), 2)
        ):
            next_index = index + leaf_counts.get(member, 1)
            targets = (
                (next_index, on_failure)
                if node.needs_all(negated)
                else (on_success, next_index)
            )
            stack.append(
                (
                    member,
                    negated,
                    index,
                    targets if next_index < end else (on_success, on_failure),
                )
            )
            index = next_index
    return sorted(steps, key=lambda step: step["number"])


def split_guards(steps: list[dict]) -> dict:
    """Move a rule's leading mandatory steps into `GUARD_COLUMNS`, leaving the rest in `steps`."""
    guards = dict(
        zip(GUARD_COLUMNS, takewhile(lambda step: step["if_not"] == _NO_MATCH, steps))
    )
    return guards | {"steps": steps[len(guards) :]}


def evaluate_guards(similarity_bits: Column) -> Column:
    """Return true where an enriched sentence passes all of a rule's guards, else false or null."""
    guards = map(col, GUARD_COLUMNS)
    return all_of(
        [
            step.isNull() | (_evaluate_step(step, similarity_bits) == step["wanted"])
            for step in guards
        ]
    )


def evaluate_steps(steps: Column, similarity_bits: Column) -> Column:
    """Return whether an enriched sentence matches `steps`. Never null, and true if `steps` is empty.

    `similarity_bits` is the sentence's bitmask from `SimilarityEvaluator`.
    """

    def advance(current_index: Column, step: Column) -> Column:
        is_satisfied = _evaluate_step(step, similarity_bits) == step["wanted"]
        next_index = when(is_satisfied, step["if_true"]).otherwise(step["if_not"])
        return when(current_index == step["number"], next_index).otherwise(
            current_index
        )

    start_index = coalesce(get(steps, 0)["number"], lit(_MATCH))
    return aggregate(steps, start_index, advance) == _MATCH


def _comparison_sign(leaf: Leaf) -> int:
    return -1 if leaf.operator in ("before", "less") else 1


def _encode_leaf(
    leaf: Leaf, negated: bool, get_bit_index: Callable[[Leaf, bool], int]
) -> dict:
    step = {"kind": leaf.kind, "wanted": leaf.operator.startswith("not_") == negated}
    if leaf.kind == "Date":
        return step | {
            "sign": _comparison_sign(leaf),
            "midnight": datetime.combine(leaf.value, time()),
        }
    if leaf.kind == "Similarity":
        word_index, bit_offset = divmod(get_bit_index(leaf, negated), _BITS_PER_WORD)
        return step | {"wanted": True, "word": word_index, "bit": bit_offset}
    if leaf.kind == "Source":
        return step | {"values": [SOURCE_CODES[name] for name in leaf.value]}
    return step | {"values": [leaf.value] if leaf.kind == "Regex" else leaf.value}


def _evaluate_step(step: Column, similarity_bits: Column) -> Column:
    """Evaluate the step's leaf to true, false or null. Only Similarity results include negation."""
    values, sign = step["values"], step["sign"]
    created_at = col("createdatetime")
    cutoff = step["midnight"]
    predicates = {
        # Null elements can make arrays_overlap return null, but only a null array should give null.
        "Lemma": when(
            col("lemma").isNotNull(), is_true(arrays_overlap("lemma", values))
        ),
        "Regex": rlike("sentence_text", values[0]),
        "Similarity": getbit(get(similarity_bits, step["word"]), step["bit"]) == 1,
        "Source": array_contains(values, col("source")),
        "Sentiment": array_contains(values, col("sentiment")),
        "Intent": array_contains(values, col("intent_type")),
        "Date": when(sign > 0, created_at > cutoff).otherwise(created_at < cutoff),
    }
    return coalesce(
        *(
            when(step["kind"] == kind, predicate)
            for kind, predicate in predicates.items()
        )
    )
