"""Queries that help write and maintain rules."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import rule_reports
from notesift.queries.rule_sql import WITH_TAGGED_HISTORY


def validate_rulesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored topic's name and rule, and report the reason for any failure."""
    inputs = InputTables(spark, data_dir)
    return rule_reports.validate_rulesets(inputs.table("rulesets"), inputs.encoder)


def rule_leaf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences by outcome (true, false, unknown) for each leaf of each active topic."""
    inputs = InputTables(spark, data_dir)
    return rule_reports.count_leaf_outcomes(inputs.history(), inputs.active_topics())


RULE_LEAF_COUNTS_SQL = f"""
{WITH_TAGGED_HISTORY}
SELECT topic, array_to_string(path, '.') AS leaf_path, kind, count(*) FILTER (truth = 2) AS n_true,
       count(*) FILTER (truth = 0) AS n_false, count(*) FILTER (truth = 1) AS n_unknown
FROM leaves LEFT JOIN leaf_truths USING (topic, path, kind) GROUP BY topic, path, kind"""


def draft_rule_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches that activating each inactive topic would add."""
    inputs = InputTables(spark, data_dir)
    drafts = inputs.table("rulesets").filter("NOT is_active")
    active_topics = inputs.active_topics()
    return rule_reports.dry_run_stored(
        inputs.history(), drafts, active_topics, inputs.encoder
    )
