"""Tests that run every built-in query on sample, edge-case and empty tables."""

import pytest

from notesift.queries.catalog import discover_queries, get_query_sql
from tests.odd_inputs import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    run_concurrently,
    write_inputs,
)

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def without_topics(spark, tmp_path_factory) -> str:
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("bare"),
        **make_edge_case_tables() | {"rulesets": []}
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, small, odd, empty, without_topics, name):
    query = QUERIES[name]
    sql = get_query_sql(QUERIES[name])

    def check_query(input_dir: str) -> None:
        result_df = query(spark, input_dir)
        assert_matches_sql(result_df, sql, input_dir)
        assert "Cartesian" not in get_physical_plan(result_df)
        assert "NestedLoop" not in get_physical_plan(result_df)

    run_concurrently(
        check_query, small, odd, empty, *([without_topics] if "rulesets" in sql else [])
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITH_SQL))
def test_query_without_sql_handles_edge_case_and_empty_tables(spark, odd, empty, name):
    edge_case_result, empty_result = run_concurrently(
        lambda input_dir: QUERIES[name](spark, input_dir), odd, empty
    )
    assert edge_case_result.dtypes == empty_result.dtypes
    assert len(edge_case_result.collect()) >= max(1, len(empty_result.collect()))
