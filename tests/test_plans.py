"""Tests for predicate pushdown and shuffles in the physical plans of jobs and built-in queries."""

import re
from dataclasses import replace

import pytest

from notesift.inputs import InputTables
from notesift.operators.feeds import build_unified_records
from notesift.queries import documents, filters
from notesift.rules.compose import make_leaf
from notesift.sources.tables import Table
from tests.support import get_physical_plan, rows, find_shuffled_scans

LATE = make_leaf("Date", "after", "2023-03-15")
EARLY = make_leaf("Date", "before", "2022-09-01")


@pytest.fixture(autouse=True)
def whole_plans_without_broadcasts(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 5_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (filters.filter_source, "In(source,"),
        (filters.filter_sentiment, "In(sentiment,"),
        (filters.filter_intent, "In(intent_type,"),
        (filters.filter_date, "GreaterThan(createdatetime,"),
        (documents.preview_topic, "In(source_id,"),
        (documents.preview_all_topics, "In(source_id,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small, query, pushed):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", get_physical_plan(query(spark, small))
    )
    assert pushed in pushed_filters


def test_html_is_never_shuffled(spark, small):
    feeds = InputTables(spark, small).feeds()
    broadcast_join_df = build_unified_records(feeds)
    assert not any(
        "emails" in scan
        for scan in find_shuffled_scans(get_physical_plan(broadcast_join_df))
    )
    no_broadcast_registry = replace(feeds.register, max_broadcast_bytes=0)
    shuffle_join_df = build_unified_records(
        replace(feeds, register=no_broadcast_registry)
    )
    plan_above_scan = get_physical_plan(shuffle_join_df).split("emails.parquet")[0]
    assert (
        "_decode_batch"
        in plan_above_scan.rpartition("Exchange hashpartitioning(address")[2]
    )
    assert "Exchange hashpartitioning(address" in plan_above_scan and rows(
        shuffle_join_df
    ) == rows(broadcast_join_df)
