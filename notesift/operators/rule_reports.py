"""Reports for rule authors: validation, predicates that never match, and dry runs."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from notesift.functions.columns import is_true
from notesift.functions.vectors import is_zero_vector
from notesift.models.encoders import Encoder
from notesift.operators.tagging import find_topic_hits
from notesift.rules.book import RuleBook, is_java_pattern
from notesift.rules.tree import InvalidRule, is_valid_name, parse_rule
from notesift.schemas import DOCUMENT_KEY
from notesift.sources.readers import create_local_df
from notesift.sources.workspace import materialize

_RULE_SUMMARY_TYPE = pa.struct(
    {
        "name_ok": pa.bool_(),
        "problem": pa.string(),
        "n_leaves": pa.int32(),
        "depth": pa.int32(),
        "patterns": pa.list_(pa.string()),
        "phrases": pa.list_(pa.string()),
    }
)


def validate_rulesets(rulesets: DataFrame, encoder: Encoder) -> DataFrame:
    """Validate each ruleset's name and rule. Errors are reported in the result, never raised."""
    summary = arrow_udf(_summarize_rules, from_arrow_type(_RULE_SUMMARY_TYPE))(
        "name", "expression"
    )
    summarized = rulesets.select("id", "name", "is_active", inline(array(summary)))
    # Validate patterns with the JVM and phrases with the encoder, since those evaluate them.
    items = summarized.withColumn(
        "item", explode_outer(arrays_zip("patterns", "phrases"))
    )
    pattern = col("item.patterns")
    phrase = col("item.phrases")
    error_message = coalesce(
        "problem",
        when(~is_java_pattern(pattern), concat(lit("malformed pattern: "), pattern)),
        when(
            is_zero_vector(col("embedding")),
            concat(lit("zero vector for text: "), phrase),
        ),
    )
    rule_ok = col("problem").isNull()
    return (
        encoder.embed(items, phrase)
        .withColumn("problem", error_message)
        .groupBy("id", "name", "is_active", "name_ok", "n_leaves", "depth")
        .agg(F.min("problem").alias("problem"))
        .select(
            "name",
            "is_active",
            "name_ok",
            rule_ok.alias("rule_ok"),
            when(rule_ok, col("n_leaves")).alias("n_leaves"),
            when(rule_ok, col("depth")).alias("depth"),
            "problem",
        )
    )


def count_leaf_outcomes(sentences: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Count the sentences for which each leaf predicate evaluates to true, false and null.

    Identical leaves are deduplicated, and all leaves are evaluated in a single scan.
    """
    topic_leaves = [
        (t.name, path, leaf) for t in rule_book.topics for path, leaf in t.rule.leaves()
    ]
    leaf_ids = {
        leaf: i
        for i, leaf in enumerate(dict.fromkeys(leaf for *_, leaf in topic_leaves))
    }
    outcomes = array(*(rule_book.test(leaf) for leaf in leaf_ids)).cast(
        "array<boolean>"
    )
    outcome = col("verdict")
    counts = (
        sentences.select(posexplode(outcomes).alias("slot", "verdict"))
        .groupBy("slot")
        .agg(
            count_if(outcome).alias("n_true"),
            count_if(~outcome).alias("n_false"),
            count_if(outcome.isNull()).alias("n_unknown"),
        )
    )
    leaves = create_local_df(
        sentences.sparkSession,
        [
            (name, ".".join(map(str, path)), leaf.kind, leaf_ids[leaf])
            for name, path, leaf in topic_leaves
        ],
        "topic string, leaf_path string, kind string, slot int",
    )
    return leaves.join(counts, "slot", "left").drop("slot").fillna(0)


def dry_run(
    sentences: DataFrame, drafts: RuleBook, active_rules: RuleBook
) -> DataFrame:
    """Count the sentences each draft rule would tag, and how many no active topic covers yet.

    Invalid drafts get null counts.
    """
    counts = (
        find_topic_hits(sentences, drafts, covered=is_true(active_rules.matches_any()))
        .groupBy(col("topic").alias("name"))
        .agg(
            count("*").alias("n_sentences"),
            count_distinct(*DOCUMENT_KEY).alias("n_documents"),
            count_distinct("pidm").alias("n_students"),
            count_if(~col("covered")).alias("n_uncovered"),
        )
    )
    spark = sentences.sparkSession
    schema = "name string, rule_ok boolean"
    valid = create_local_df(spark, [(name, True) for name in drafts.names], schema)
    invalid = create_local_df(
        spark, [(name, False) for name, _ in drafts.problems], schema
    )
    valid_counts = valid.join(counts, "name", "left").fillna(0)
    return valid_counts.unionByName(invalid, allowMissingColumns=True)


def dry_run_stored(
    sentences: DataFrame,
    drafts: DataFrame,
    active_rules: RuleBook,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Apply `dry_run` to a rulesets table of any size, with one scan per batch of rules."""
    rule_books = RuleBook.slices(drafts, encoder)
    report = dry_run(
        sentences, next(rule_books, RuleBook(sentences.sparkSession, [])), active_rules
    )
    for rule_book in rule_books:
        report = report.union(materialize(dry_run(sentences, rule_book, active_rules)))
    return report


def _summarize_rules(names: pa.Array, expressions: pa.Array) -> pa.Array:
    rulesets = zip(names.to_pylist(), expressions.to_pylist(), strict=True)
    rows = [
        {"name_ok": is_valid_name(name), **_summarize_rule(rule)}
        for name, rule in rulesets
    ]
    return pa.array(rows, _RULE_SUMMARY_TYPE)


def _summarize_rule(expression: str) -> dict:
    try:
        rule = parse_rule(expression)
    except InvalidRule as error:
        return {"problem": str(error)}
    depths = [len(path) for path, _ in rule.leaves()]
    return {
        "n_leaves": len(depths),
        "depth": max(depths),
        "patterns": sorted(rule.patterns()),
        "phrases": sorted(rule.phrases()),
    }
