"""Tests for publishing stored tables to the catalog: naming, partitioning and bucketing."""

import re
import uuid

import pytest
from pyspark.errors import PySparkException

from notesift.inputs import InputTables
from notesift.queries.scratch import clone_history_to_catalog
from notesift.schemas import TAGGED
from notesift.sources.catalog import CatalogAlias
from notesift.sources.tables import Table
from tests.support import (
    make_df,
    rows,
    sentence,
)


@pytest.fixture(autouse=True)
def whole_plans_without_broadcasts(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 5_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def numbers(spark, tmp_path, name):
    table = Table(spark, str(tmp_path / "it's 100% mine"), spark.range(1).schema)
    table.publish(name)
    table.replace(spark.range(3))
    return table


def test_failed_write_leaves_published_table_unchanged(spark, numbers, name):
    with pytest.raises(PySparkException, match="stop"):
        numbers.rewrite(lambda df: df.filter("assert_true(id < 2, 'stop') IS NULL"))
    assert spark.table(name).count() == 3
    numbers.rewrite(lambda df: df.filter("id < 2"))
    assert spark.table(name).count() == 2


def test_failed_swap_rolls_back_and_recovers_on_republish(
    spark, monkeypatch, numbers, name
):
    original_rename = CatalogAlias._rename

    def failing_rename(alias, old_name, new_name):
        if "__next" in old_name:
            raise ConnectionError
        original_rename(alias, old_name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CatalogAlias, "_rename", failing_rename)
        numbers.replace(spark.range(5))
    assert spark.table(name).count() == 3
    numbers.publish(name)
    assert spark.table(name).count() == 5


def test_unrelated_catalog_table_is_not_overwritten(spark, numbers, name):
    spark.range(7).write.saveAsTable(f"{name}_theirs")
    with pytest.raises(ValueError, match="already has"):
        numbers.publish(f"{name}_theirs")
    spark.sql(f"ALTER TABLE {name}_theirs RENAME TO {name}__next")
    with pytest.raises(ValueError, match="someone else"):
        numbers.replace(spark.range(1))
    assert spark.table(f"{name}__next").count() == 7


def test_long_document_is_distributed_across_all_buckets(spark):
    long_doc_df = make_df(
        spark, TAGGED, [sentence("long", pos) for pos in range(2_000)]
    )
    history, _ = clone_history_to_catalog(
        InputTables(spark, "/nowhere", {"sentence_history": long_doc_df}), buckets=4
    )
    bucket_sizes = rows(history.read().groupBy("_metadata.file_name").count(), "count")
    assert len(bucket_sizes) == 4 and max(bucket_sizes) < (600,)
