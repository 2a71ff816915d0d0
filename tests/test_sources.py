import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from notesift.inputs import InputTables
from notesift.operators.feeds import build_unified_records
from notesift.plans.ingest import run_ingest
from notesift.sources.pruning import split_by_matching_files
from notesift.sources.readers import create_local_df, scan_table
from notesift.sources.tables import ORIGIN, Table
from notesift.sources.upserts import upsert_by_key
from notesift.sources.workspace import make_temp_path, get_checkpoint_dir
from tests.support import at, get_physical_plan, rows, write_small_files


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"))


def test_reading_missing_table_requires_schema(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table(spark, table.path, spark.range(1).schema).read().collect() == []


def test_rewrite_changes_schema_without_affecting_earlier_snapshots(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.rewrite(lambda df: df.select((df.id + 5).cast("string").alias("name")))
    assert rows(Table(spark, table.path).read(), "name") == [("5",), ("6",)]
    assert rows(snapshot_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stop"):
        table.rewrite(lambda df: df.filter("assert_true(id < 2, 'stop') IS NULL"))
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_rewrite_fails_on_concurrent_commit_without_losing_rows(spark, table):
    table.replace(spark.range(1))

    def append_concurrently(df):
        Table(spark, table.path).append(spark.range(7, 8), "other writer")
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(append_concurrently)
    assert rows(table.read()) == [(0,), (7,)]


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in [*range(6), 2, 5]:
        table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
    assert rows(table.read()) == [(n,) for n in range(6)]
    assert table.partitions() == [{"batch_id": str(n)} for n in range(6)]
    with pytest.raises(ValueError, match="cannot append"):
        table.append(spark.range(1).toDF("other"), "9")


def test_read_requires_only_latest_commit(spark, table, tmp_path):
    for num_rows in (1, 2, 3):
        table.replace(spark.range(num_rows))
    latest_commit = max((tmp_path / "my table" / "_commits").glob("*.json"))
    (tmp_path / "pruned" / "_commits").mkdir(parents=True)
    shutil.copy(latest_commit, tmp_path / "pruned" / "_commits")
    assert Table(spark, str(tmp_path / "pruned")).read().count() == 3


def test_append_does_not_modify_adopted_external_files(spark, table, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    files_before = sorted((tmp_path / "theirs").iterdir())
    table.adopt(str(tmp_path / "theirs"), spark.range(2).schema)
    table.append(spark.range(5, 6), "more")
    assert rows(table.read()) == [(0,), (1,), (5,)]
    assert sorted((tmp_path / "theirs").iterdir()) == files_before


def make_monthly_df(spark, *key_month_pairs):
    """Build a DataFrame for a month-partitioned table from (key, month) pairs."""
    records = [
        (key, month and at(f"2024-{month:02}-09"), "test")
        for key, month in key_month_pairs
    ]
    return create_local_df(
        spark, records, f"key int, createdatetime timestamp_ntz, {ORIGIN} string"
    )


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    table.replace_by_month(make_monthly_df(spark, (1, 1), (2, 1), (3, 2), (4, None)))
    table.publish("keyed")
    files_before = dict(table.read().select("key", "_metadata.file_path").collect())
    updates_df = make_monthly_df(spark, (2, 5), (9, 1))
    upsert_by_key(
        table,
        updates_df.select("key"),
        lambda existing_df: updates_df,
        "first delivery",
    )
    head = table.head()
    upsert_by_key(
        table,
        updates_df.select("key"),
        lambda existing_df: updates_df,
        "first delivery",
    )
    assert table.head() == head
    expected = rows(
        make_monthly_df(spark, (1, 1), (2, 5), (3, 2), (4, None), (9, 1)).drop(ORIGIN)
    )
    assert (
        rows(table.read())
        == rows(spark.table("keyed"), "key", "createdatetime")
        == expected
    )
    files_after = dict(table.read().select("key", "_metadata.file_path").collect())
    assert [
        key for key in sorted(files_before) if files_after[key] == files_before[key]
    ] == [3, 4]


@pytest.mark.parametrize("keys_fit", [True, False])
@pytest.mark.parametrize("items", [[(2, 5), (2, 5), (None, 1), (9, None)], []])
def test_upsert_reads_batch_keys_once(spark, monkeypatch, table, items, keys_fit):
    monkeypatch.setattr(
        "notesift.sources.upserts.keys_fit_broadcast", lambda _: keys_fit
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table.replace_by_month(make_monthly_df(spark, (1, 1), (1, 1), (2, 1), (None, 1)))
    updates_df = make_monthly_df(spark, *items)
    keys_df = updates_df.select("key").mapInArrow(count_rows, "key int")
    upsert_by_key(table, keys_df, lambda existing_df: updates_df, "first delivery")
    assert rows_read.value == len(items) and not keys_df.storageLevel.useMemory
    expected_df = make_monthly_df(
        spark, (1, 1), (1, 1), (None, 1), *(items or [(2, 1)])
    )
    assert rows(table.read()) == rows(expected_df.drop(ORIGIN))


def test_upsert_clears_partition_when_its_last_row_moves(spark, table):
    table.replace_by_month(make_monthly_df(spark, (1, 1), (2, None), (3, 2)))
    updates_df = make_monthly_df(spark, (1, 3), (2, 3))
    upsert_by_key(
        table,
        updates_df.select("key"),
        lambda existing_df: updates_df,
        "first delivery",
    )
    assert rows(table.read()) == rows(
        make_monthly_df(spark, (1, 3), (2, 3), (3, 2)).drop(ORIGIN)
    )


def test_upsert_recovers_from_failure_between_partition_writes(
    spark, monkeypatch, table
):
    table.replace_by_month(make_monthly_df(spark, (1, 1), (2, 1), (3, 2)))
    updates_df = make_monthly_df(spark, (2, 2))
    original_overwrite = Table._overwrite

    def fail_after_partial_overwrite(self, head, df, partitions):
        original_overwrite(
            self, head, df.filter("month(createdatetime) = 1"), partitions
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_overwrite", fail_after_partial_overwrite)
        upsert_by_key(
            table,
            updates_df.select("key"),
            lambda existing_df: updates_df,
            "first delivery",
        )
    expected = rows(make_monthly_df(spark, (1, 1), (2, 2), (3, 2)).drop(ORIGIN))
    assert rows(table.read()) == expected
    upsert_by_key(table, updates_df.select("key"), pytest.fail, "first delivery")
    assert rows(table.read()) == expected
    assert all("/data/write=" in file for file in table.read().inputFiles())


def test_published_catalog_table_reflects_every_commit(spark, table):
    table.truncate(spark.range(1).schema)
    table.publish("default.numbers")
    assert spark.table("numbers").collect() == []
    for batch_id in "abb":
        Table(spark, table.path).append(spark.range(1), batch_id)
        assert rows(spark.table("numbers"))[-1] == (0, batch_id)
    assert rows(scan_table(spark, "numbers")) == [(0, "a"), (0, "b")]
    table.replace(spark.range(7, 8))
    assert rows(scan_table(spark, "numbers")) == [(7,)]


def test_feeds_support_custom_column_names_and_types(spark, small, tmp_path):
    default_inputs = InputTables(spark, small)
    custom_df = default_inputs.table("emails").selectExpr(
        "id",
        "string(created) AS SENT",
        "html AS BODY",
        "bigint(incoming)",
        "sender",
        "recipient",
    )
    custom_df.write.parquet(str(tmp_path / "mail"))
    column_mapping = {"emails": {"created": "SENT", "html": "BODY"}}
    mapped_inputs = InputTables(
        spark, small, {"emails": str(tmp_path / "mail")}, columns=column_mapping
    )
    assert rows(build_unified_records(mapped_inputs.feeds())) == rows(
        build_unified_records(default_inputs.feeds())
    )
    with pytest.raises(ValueError, match="unknown columns of emails: body"):
        InputTables(spark, small, columns={"emails": {"body": "BODY"}})


def test_mapped_column_names_are_matched_literally(spark):
    source_df = create_local_df(
        spark, [("x", "Hi", 1, "y")], "a string, b string, c int, d string"
    )

    def read_mapped(column_names, **column_mapping):
        tables = {"documents": source_df.toDF(*column_names)}
        inputs = InputTables(
            spark, "/nowhere", tables, columns={"documents": column_mapping}
        )
        return rows(inputs.table("documents"))

    assert read_mapped(["text", "a.b `c`", "DOC_ID", "A.B `C`"], text="a.b `c`") == [
        (1, "Hi")
    ]
    assert read_mapped(["x", "doc_id", "text", "x"], text="doc_id", doc_id="text") == [
        (1, "Hi")
    ]
    with pytest.raises(ValueError, match="more than one column 'x'"):
        read_mapped(["x", "text", "doc_id", "x"], text="x")


def test_mapping_to_missing_column_fails_before_writing(spark, small, table, tmp_path):
    inputs = InputTables(
        spark, small, columns={"enrollment_notes": {"modified": "EditedAt"}}
    )
    with pytest.raises(ValueError, match="no column 'EditedAt'"):
        run_ingest(inputs, table, "2023-01-01", "2023-01-31", backfill=True)
    assert table.head().version == 0 and not any(tmp_path.iterdir())


def test_column_mapping_preserves_file_pruning(spark, small, tmp_path):
    notes_df = InputTables(spark, small).table("mentor_notes").limit(40)
    notes_path = write_small_files(
        notes_df.withColumnRenamed("created", "Logged At"), tmp_path / "notes", 2
    )
    column_mapping = {"mentor_notes": {"created": "Logged At"}}
    mapped_df = InputTables(
        spark, small, {"mentor_notes": notes_path}, columns=column_mapping
    ).table("mentor_notes")
    first_id = notes_df.first().id
    matched_df, pruned_df = split_by_matching_files(
        mapped_df, lambda df: df.filter(df.id == first_id)
    )
    assert 0 < matched_df.count() < pruned_df.count()


def test_input_can_be_catalog_table(spark):
    notes_df = create_local_df(
        spark, [("extra", "Hi", 1)], "x string, text string, doc_id int"
    )
    notes_df.createTempView("notes")
    documents_df = InputTables(spark, "/nowhere", {"documents": "notes"}).table(
        "documents", spread=True
    )
    assert documents_df.schema == StructType.fromDDL("doc_id bigint, text string")
    assert rows(documents_df) == [(1, "Hi")]
    assert scan_table(spark, "notes").columns == ["x", "text", "doc_id"]
    with pytest.raises(ValueError, match="unknown input"):
        InputTables(spark, "/nowhere", {"document": "notes"})


def test_only_single_file_inputs_are_repartitioned(spark, medium, tmp_path):
    single_file_df = InputTables(spark, medium).table("documents", spread=True)
    assert ("Exchange" in get_physical_plan(single_file_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    single_file_df.write.parquet(str(tmp_path / "documents.parquet"))
    directory_df = InputTables(spark, str(tmp_path)).table("documents", spread=True)
    assert "Exchange" not in get_physical_plan(directory_df)


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert make_temp_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
