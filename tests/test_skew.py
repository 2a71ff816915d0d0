"""Tests for data skew: one hot key holds a third of the rows and auto-broadcast is disabled."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, sha2, spark_partition_id, struct, when

from notesift.operators.addresses import StudentRegistry, attribute_emails
from notesift.operators.documents import get_matches_with_context
from notesift.operators.feeds import Feeds
from notesift.operators.sampling import balance_classes
from notesift.rules.compose import every, make_leaf
from notesift.schemas import EMAILS, ENROLLMENT_NOTES, MENTOR_NOTES
from notesift.skew import keys_fit_broadcast, lookup_join, top_per_group
from notesift.sources.readers import read_parquet_stream
from notesift.sources.tables import Table
from notesift.streaming.feeds import start_ingest
from notesift.streaming.schedule import StreamConfig
from tests.support import get_physical_plan, rows, values

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame skewed on `key`, with Spark's size thresholds scaled down to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.files.minPartitionNum": 24,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    payload = sha2(col("id").cast("string"), 512)
    return spark.range(NUM_ROWS, numPartitions=12).select(
        "id", key.alias("key"), payload.alias("text")
    )


def measure_max_task_share(df) -> float:
    """Return the largest partition's share of rows, asserting none are dropped or duplicated."""
    assignments = values(
        df.withColumn("task", struct(spark_partition_id(), "text")), "task"
    )
    assert len({text for _, text in assignments}) == len(assignments) == NUM_ROWS
    return (
        max(Counter(partition_id for partition_id, _ in assignments).values())
        / NUM_ROWS
    )


def mail(df, message_id_expr: str, sender_expr: str):
    columns = ["text", "0 AS created", "1 AS incoming", "'' AS recipient"]
    return df.selectExpr(
        f"{message_id_expr} AS id", f"{sender_expr} AS sender", *columns
    )


@pytest.mark.parametrize("sender", ["key", "nullif(key, '0')"])
def test_email_join_salts_hot_or_null_address(skewed, configure, sender):
    configure({"spark.sql.adaptive.enabled": False})
    registry = StudentRegistry(skewed, "id", ["key"])
    attributed_df = attribute_emails(
        mail(skewed, "id", sender), registry, keep_unknown=True
    )
    assert measure_max_task_share(attributed_df) < 0.05


def test_duplicate_message_ids_are_distributed_across_tasks(skewed):
    attributed_df = attribute_emails(
        mail(skewed, "key", "key"), StudentRegistry(skewed, "id", ["key"])
    )
    assert measure_max_task_share(attributed_df) < 0.05


def test_streaming_ingest_distributes_hot_address_across_tasks(spark, skewed, tmp_path):
    created = lit("2023-01-01").cast("timestamp_ntz")
    emails_df = mail(skewed, "string(id)", "key").withColumnRenamed("text", "html")
    emails_df.withColumn("created", created).write.parquet(str(tmp_path / "emails"))
    (tmp_path / "notes").mkdir()
    streaming_feeds = Feeds(
        StudentRegistry(skewed, "id", ["key"], max_broadcast_bytes=0),
        read_parquet_stream(spark, str(tmp_path / "emails"), EMAILS),
        read_parquet_stream(spark, str(tmp_path / "notes"), MENTOR_NOTES),
        read_parquet_stream(spark, str(tmp_path / "notes"), ENROLLMENT_NOTES),
    )
    target = Table(spark, str(tmp_path / "sentences"))
    start_ingest(
        streaming_feeds, target, StreamConfig(str(tmp_path / "progress"))
    ).awaitTermination()
    rows_per_task = values(
        target.read().groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_task) == NUM_ROWS
    assert max(rows_per_task) < 0.1 * NUM_ROWS


def test_context_join_salts_hot_document(skewed, configure):
    configure({"spark.sql.adaptive.enabled": False})
    sentences_df = skewed.selectExpr(
        "'EMAIL' AS source",
        "key AS source_id",
        "id AS sentence_pos",
        "text AS sentence_text",
    )
    context_df = get_matches_with_context(
        sentences_df, every(make_leaf("Regex", "match", "."))
    )
    assert (
        measure_max_task_share(context_df.withColumnRenamed("sentence_text", "text"))
        < 0.05
    )


def test_balance_classes_distributes_hot_label_across_tasks(skewed, configure):
    configure({"spark.sql.adaptive.enabled": False})
    examples_df = skewed.selectExpr(
        "text", "text AS sentence_text", "string(key = '0') AS label"
    )
    assert measure_max_task_share(balance_classes(examples_df)) < 0.05


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [desc("id")], 2)
    pre_shuffle_plan = get_physical_plan(top_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert rows(top_df.filter("key = '0'"), "rank", "id") == [
        (1, NUM_ROWS - 3),
        (2, NUM_ROWS - 6),
    ]


def test_broadcast_check_uses_byte_size_not_row_count(skewed):
    assert keys_fit_broadcast(skewed.select("key"), limit=3 << 20)
    assert not keys_fit_broadcast(skewed.select("text"), limit=3 << 20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df = skewed.selectExpr("if(id % 10 = 1, NULL, id % 4) AS key", "id")
    lookup_df = skewed.filter("id < 4").selectExpr(
        "nullif(id % 3, 2) AS key", "id AS found"
    )
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    unsalted_df = facts_df.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        lookup_join(spark.range(NUM_ROWS), spark.range(5), ["id"], spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
