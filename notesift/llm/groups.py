"""Skew-tolerant joins and grouping, for data where one key may hold a large share of the rows.

Sampling is used only to detect hot keys. It affects the query plan but never the result.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from notesift.skew import keys_fit_broadcast, lookup_join
from notesift.sources.workspace import materialize

BROADCAST_LIMIT_KEY = "spark.notesift.llm.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_MAX_HOT_KEYS = 100_000
_SAMPLE_FRACTION = 0.01
_SAMPLES_PER_PART = 16


def broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join `df` to a `lookup` table with one row per key.

    The lookup is materialized and, if it fits the broadcast limit, broadcast to avoid shuffling
    `df`. Otherwise both sides are shuffled, and hot keys are salted by `spread_by`.
    """
    lookup = materialize(lookup)
    serialized = lookup.select(to_json(struct("*")).alias("json"))
    if keys_fit_broadcast(serialized, broadcast_limit(df)):
        return df.join(broadcast(lookup), key, how)
    if spread_by:
        return lookup_join(df, lookup, [key], how, spread_by=spread_by)
    return df.join(lookup.hint("shuffle_hash"), key, how)


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once. Scans `df` three times, shuffles it once.

    Keys that repeat within a sample are known duplicates, so their rows skip the shuffle.
    """
    hot_keys = materialize(
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter("count > 1")
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(key)
    )
    counted = df.join(broadcast(hot_keys), key, "left_anti").withColumn(
        "_rows", count("*").over(Window.partitionBy(key))
    )
    hot_rows = df.join(broadcast(hot_keys), key, "left_semi")
    return counted.filter("_rows > 1").drop("_rows").unionByName(hot_rows)


def split_buckets(
    members: DataFrame, part_size: int, weight_col: str | None = None
) -> DataFrame:
    """Aggregate distinct (bucket, member) rows into (bucket, part, parts, members).

    Each bucket is split into enough `parts` to keep each sorted array near or below `part_size`.
    If `weight_col` is given, each member counts toward that size by its weight.
    """
    fraction = min(1.0, _SAMPLES_PER_PART / part_size)
    sampled = members.sample(fraction, seed=0)
    load = count("*")
    if weight_col:
        # Include every heavy member: a few can fill a part, and sampling would miss them.
        is_heavy = col(weight_col) > 1
        sampled = sampled.filter(~is_heavy).union(members.filter(is_heavy))
        load = F.sum(when(is_heavy, fraction * col(weight_col)).otherwise(1))
    hot_buckets = (
        sampled.groupBy("bucket")
        .agg(ceil(load / (fraction * part_size)).alias("parts"))
        .filter("parts > 1")
    )
    return (
        join_lookup(members, hot_buckets, "bucket", "left", spread_by=["member"])
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("bucket", "member"), col("parts")))
        .repartition("bucket", "part")
        .groupBy("bucket", "part", "parts")
        .agg(sort_array(collect_list("member")).alias("members"))
    )


def bucket_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Return (bucket, left, right) tiles of bounded arrays that cover every pair in a bucket.

    A tile where `left` equals `right` represents the pairs within that part.
    """
    part = col("part")
    other_part = col("other")
    part_members = col("members")
    return (
        split_buckets(members, part_size)
        .filter("parts > 1 OR size(members) > 1")
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy("bucket", least(part, other_part), greatest(part, other_part))
        .agg(
            F.max(when(part <= other_part, part_members)).alias("left"),
            F.max(when(part >= other_part, part_members)).alias("right"),
        )
        .select("bucket", "left", "right")
        .dropna()
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply `func` to batches of about `batch_size` rows, sorted by `key`, never splitting a group.

    The key must be a non-null integer, and the caller is responsible for bounding group sizes.
    """

    def rebatch_and_apply(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            keys = buffer[key].to_numpy()
            while len(keys) > batch_size and keys[batch_size - 1] != keys[-1]:
                split_idx = int(np.searchsorted(keys, keys[batch_size - 1], "right"))
                yield from func(buffer.slice(0, split_idx))
                buffer = buffer.slice(split_idx)
                keys = keys[split_idx:]
            pending = [buffer]
        for buffer in pending:
            yield from func(buffer)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(rebatch_and_apply, schema)
    )
