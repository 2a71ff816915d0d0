import re
from bisect import bisect_right
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from notesift.llm import sharding
from notesift.llm.flow import min_cost_flow
from notesift.llm.sharding import Shards, reshard
from tests.llm.samples import (
    assert_preserves_input_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    rows_of,
)


def assert_contiguous_slots(rows: list[dict]) -> None:
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2), max_size=5),
    st.lists(st.integers(0, 2), min_size=5, max_size=6),
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_min_cost_flow_matches_brute_force(sources, sinks, flat_costs):
    costs = np.reshape(flat_costs, (3, 3))
    supplies, capacities = (
        [nodes.count(n) for n in range(3)] for nodes in (sources, sinks)
    )
    flow = min_cost_flow(supplies, capacities, costs)
    min_cost = min(
        sum(costs[pair] for pair in zip(sources, order))
        for order in set(permutations(sinks))
    )
    assert flow.min() >= 0 and flow.sum(axis=1).tolist() == supplies
    assert all(flow.sum(axis=0) <= capacities) and (flow * costs).sum() == min_cost


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        min_cost_flow([3], [1, 1], np.zeros((1, 2)))


def test_scale_out_moves_data_only_to_new_shard_and_reuses_files(spark, tmp_path):
    # Every document has size 10 and the same text, and each of the 12 files holds 20 of them.
    df = spark.range(240, numPartitions=12).selectExpr(
        "id AS doc_id", "'nine byte' AS text"
    )
    df.write.parquet(str(tmp_path / "old"))
    old = Shards.from_table(spark, str(tmp_path / "old"), 3)
    new = reshard(old, old.equal_capacities(4), str(tmp_path / "new"))

    before, after = (
        {r["doc_id"]: r["shard"] for r in rows_of(s.read())} for s in (old, new)
    )
    assert new.sizes() == dict.fromkeys(range(4), 600)
    assert {shard for doc_id, shard in after.items() if shard != before[doc_id]} == {3}
    assert new.manifest.join(old.manifest, ["path", "shard"]).count() == 9

    reloaded = Shards.load(spark, str(tmp_path / "new"))
    costs = {(2, 1): 1, (3, 0): 1, (0, 0): 0, (1, 1): 0}
    shrunk = reshard(
        reloaded, [1200, 1200], str(tmp_path / "next"), lambda *move: costs.get(move, 5)
    )
    moves = {(after[row["doc_id"]], row["shard"]) for row in rows_of(shrunk.read())}
    assert moves == costs.keys()


def test_reshard_preserves_edge_case_rows_and_balances_shards(spark, tmp_path):
    rows = [*make_edge_case_rows(), *((n, generate_text(n, 2000)) for n in range(300))]
    source_path = str(tmp_path / "a table 100%")
    documents(spark, rows).withColumn("Shard", lit("mine")).write.parquet(source_path)
    old = Shards.from_table(spark, source_path, 2)
    capacities = old.equal_capacities(5)
    new = reshard(old, capacities, str(tmp_path / "new"))

    result = rows_of(new.read())
    assert_preserves_input_rows(result, rows)
    assert_contiguous_slots(result)
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in result)
    max_row_size = max(row["size"] for row in result)
    assert all(
        abs(size - capacities[shard]) < max_row_size
        for shard, size in new.sizes().items()
    )


def test_splits_large_file_exactly_without_full_sort(spark, tmp_path, monkeypatch):
    plans, original_blocks = [], sharding._blocks

    def capture_plan(rows, files):
        blocks_df = original_blocks(rows, files)
        plans.append(blocks_df._jdf.queryExecution().optimizedPlan().toString())
        return blocks_df

    monkeypatch.setattr(sharding, "_blocks", capture_plan)
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', id % 37) AS text"
    )
    df.write.parquet(str(tmp_path / "old"))
    old = Shards.from_table(spark, str(tmp_path / "old"), 1)
    capacities = old.equal_capacities(7)
    result = rows_of(reshard(old, capacities, str(tmp_path / "new")).read())

    sizes = [n % 37 + 1 for n in range(5000)]
    boundaries = list(accumulate(capacities))
    midpoints = [end - (size + 1) // 2 for end, size in zip(accumulate(sizes), sizes)]
    expected = {
        n: bisect_right(boundaries, midpoint) for n, midpoint in enumerate(midpoints)
    }
    assert {row["doc_id"]: row["shard"] for row in result} == expected
    (partition_spec,) = re.findall(
        r"windowspecdefinition\(([^()]*), row_index#\w+ ASC", plans[0]
    )
    assert re.findall(r"(\w+)#", partition_spec) == ["part", "range"]


def test_preserves_all_columns_of_partitioned_table(spark, tmp_path):
    df = spark.range(600, numPartitions=4).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "array('en', 'a=b', NULL)[id % 3] AS lang",
        "1 AS part",
    )
    df.write.partitionBy("lang", "part").parquet(str(tmp_path / "old"))
    shards = Shards.from_table(spark, str(tmp_path / "old"), 3)
    for n_shards in (4, 5):
        reshard(
            shards, shards.equal_capacities(n_shards), str(tmp_path / str(n_shards))
        )
        shards = Shards.load(spark, str(tmp_path / str(n_shards)))
        assert sorted(shards.read().select(*df.columns).collect()) == df.collect()
        assert {"/old/" in row.path for row in shards.manifest.collect()} == {
            True,
            False,
        }


def test_distributes_single_file_across_initial_shards(spark, tmp_path):
    df = spark.range(0, 240, 1, 1).selectExpr("id AS doc_id", "'nine byte' AS text")
    df.write.parquet(str(tmp_path / "old" / "nested"))
    old = Shards.from_table(spark, str(tmp_path / "old"), 3)
    new = reshard(old, old.equal_capacities(4), str(tmp_path / "new"))
    before, after = (rows_of(shards.read().orderBy("doc_id")) for shards in (old, new))
    assert_contiguous_slots(before)
    assert [[*shards.sizes().values()] for shards in (old, new)] == [
        [800] * 3,
        [600] * 4,
    ]
    assert [b["shard"] for a, b in zip(before, after) if a["shard"] != b["shard"]] == [
        3
    ] * 60


@pytest.mark.parametrize("rows", [[], [(1, "fits already")]])
def test_skips_rewrite_when_no_rows_move(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "old"))
    old = Shards.from_table(spark, str(tmp_path / "old"), 1)
    new = reshard(old, [100, 100], str(tmp_path / "new"))
    assert_preserves_input_rows(rows_of(new.read()), rows)
    assert not list((tmp_path / "new" / "data").rglob("*.parquet"))
