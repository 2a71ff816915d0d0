"""Join and ranking helpers that handle data skew."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from notesift.functions.columns import all_of, literal_dataframe

MAX_BROADCAST_KEY_BYTES = 64 << 20

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 8


def keys_fit_broadcast(keys: DataFrame, limit: int = MAX_BROADCAST_KEY_BYTES) -> bool:
    """Return whether the measured size of `keys` is at most `limit` bytes.

    Spark's own size estimate is inaccurate for a narrow projection of a wide table.
    """
    row_bytes = octet_length(concat_ws("", *keys.columns)) + 16 * len(keys.columns)
    return keys.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= limit


def can_broadcast(keys: DataFrame, limit: int = MAX_BROADCAST_KEY_BYTES) -> bool:
    """Return whether `keys` can be broadcast, measuring its size only if Spark's own check fails."""
    return _should_broadcast(keys) or keys_fit_broadcast(keys, limit)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    min_hot_rows: int = 0,
) -> DataFrame:
    """Inner- or left-join a possibly skewed `df` to a `lookup_df` with few rows per join key.

    A lookup table within Spark's broadcast threshold is broadcast. Otherwise hot keys are salted:
    their rows are distributed across tasks by a hash of `spread_by`, and only their lookup rows
    are replicated. Unlike a random salt, a hash is deterministic across task retries. Exact
    duplicates share a salt; adaptive query execution splits their partition if needed.
    Keys with fewer than about `min_hot_rows` rows are not salted, regardless of their share.
    """
    skip_salting = df.isStreaming or _should_broadcast(lookup_df)
    hot_keys_df = (
        None if skip_salting else _find_hot_keys(df.select(*keys), min_hot_rows)
    )
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(broadcast(hot_keys_df), list(keys), "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*spread_by)
    # Rows with a null join key never match, so they can go to any partition.
    has_key = all_of([col(key).isNotNull() for key in keys])
    salted_df = add_salt(
        df, when(has_key, pmod(row_hash, num_salts)).otherwise(row_hash)
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with a 1-based `rank` column.

    For counts up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the
    limit in every task before the shuffle, so a skewed group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def get_max_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum row per key, comparing non-key columns in order with nulls lowest.

    Partial aggregation deduplicates within each task before the shuffle, which avoids skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_rows_df = df.groupBy(*keys).agg(F.max(struct(*value_columns)).alias("_row"))
    return max_rows_df.select(*keys, "_row.*").select(*df.columns)


def _should_broadcast(df: DataFrame) -> bool:
    """Return whether `df` has a broadcast hint or is within Spark's auto-broadcast threshold."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString():
        return True
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(keys: DataFrame, min_rows: int) -> DataFrame | None:
    """Return the keys that need multiple salts, with the count in `_salts`, or None if none do.

    Salts are allocated in proportion to each key's share of a sample. The salt budget per shuffle
    partition is fixed, which bounds the number of hot keys regardless of the data.
    """
    spark = keys.sparkSession
    total_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = keys.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys.columns).count()
    num_salts = ceil(
        col("count") * total_salts / counts_df.agg(F.sum("count")).scalar()
    )
    frequent_keys_df = counts_df.filter(col("count") >= min_rows * _SAMPLE_FRACTION)
    hot_keys_df = frequent_keys_df.select(
        *keys.columns, num_salts.alias("_salts")
    ).filter("_salts > 1")
    records = [
        json.loads(row[0]) for row in hot_keys_df.select(to_json(struct("*"))).collect()
    ]
    return (
        literal_dataframe(spark, records, hot_keys_df.schema.simpleString())
        if records
        else None
    )
