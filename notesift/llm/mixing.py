"""Mix sources to target weights using only built-in Spark functions.

Each document gets a pseudorandom hash key, and the key space is split into equal ranges. Word
counts are summed per (source, range) and accumulated within each source, and a sort within each
range completes the prefix sum. A source is included in full once per complete epoch of its budget,
and the remainder is sampled in key order up to the exact word count. A large source is distributed
across all ranges, which avoids skew.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    explode,
    format_string,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from notesift.functions.columns import array_literal
from notesift.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    keyed,
    with_result_columns,
)
from notesift.sources.workspace import materialize

_RANGES_PER_PARTITION = 8


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the values of `weight_cycle` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = materialize(docs.select("source").distinct().withColumn("place", lit(1)))
    numbered, _ = _running_totals(sources, [asc_nulls_last("source")], "place")
    cycle_index = ((col("place_so_far") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source",
        get(array_literal(weight_cycle, "double"), cycle_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, the source's `target`, and `taken` (words sampled).

    The total budget is `share` of all words, split across sources by `weights`, a table of
    (source, weight). Each target is capped at `max_epochs` times its source's size, and the excess
    is redistributed to the other sources by weight. A source's `taken`, including repeats, sums to
    its target rounded to a whole word.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. Null or empty texts have size 0, and long texts are counted in full. Keys depend only
    on `seed`, id and text, so reruns are deterministic. Ids may be null. Duplicate rows share a
    key, sort next to each other and are counted separately. The added columns replace existing
    columns of the same name. Empty input returns an empty DataFrame.
    """
    plan = _build_mix_plan(docs, weights, share, max_epochs, seed)
    return with_result_columns(
        plan, **{name: col(name) for name in ("size", "source_size", "target", "taken")}
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by `plan_mix`, with one copy of a row for each time it is sampled.

    The copy that exhausts a source's budget is truncated after its last sampled word, and its
    `n_chars` is updated if that column exists. Rows without words are dropped.
    """
    size, taken = col("size"), col("taken")
    copies = (
        _build_mix_plan(docs, weights, share, max_epochs, seed)
        .filter(taken > 0)
        .withColumn("left", explode(sequence(taken, lit(1), -size)))
    )
    text_prefix = regexp_substr(
        "row.text",
        format_string(
            f"^(?:[{WHITESPACE_CHARS}]*+{WORD_PATTERN}+){{%d}}+", col("left")
        ),
    )
    truncated_row = col("row").withField("text", text_prefix)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(text_prefix).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("left") < size, truncated_row).otherwise(col("row"))
    return copies.select(inline(array(row)))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * num_partitions).bit_length()
    sample_key = xxhash64(lit(seed), "key")
    rows = keyed(docs).select(
        "row",
        "key",
        _source_key(col("row.source")),
        sample_key.alias("draw"),
        shiftright(sample_key, 64 - range_bits).alias("range"),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size"),
    )

    range_totals = materialize(
        rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    source_sizes = range_totals.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    range_starts = range_totals.select(
        "source",
        "range",
        _exclusive_running_sum("size", ["source"], ["range"]).alias("range_start"),
    ).join(_allocate_targets(source_sizes, weights, share, max_epochs), "source")

    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, source_size)
    remainder = budget % source_size
    word_offset = col("range_start") + _exclusive_running_sum(
        "size", ["source", "range"], ["draw", "key"]
    )
    partial_epoch_words = least("size", greatest(remainder - word_offset, lit(0)))
    return rows.join(range_starts.hint("shuffle_hash"), ["source", "range"]).withColumn(
        "taken", full_epochs * col("size") + partial_epoch_words
    )


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add `target` to a table with one row per source, allocating the budget by water-filling.

    Sources reach their caps in ascending order of cap / weight. Assuming that only the first k are
    capped gives a candidate level (words per unit of weight) for the rest. The true level is the
    maximum over all k.
    """
    source_weights = weights.groupBy(_source_key(col("source"))).agg(
        F.sum("weight").alias("weight")
    )
    weight = col("weight")
    cap = max_epochs * col("source_size")
    weighted = source_sizes.join(source_weights, "source", "left").withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    # Sort descending so that the sources assumed to be capped are those after the current row.
    sort_order = [try_divide(cap, weight).desc_nulls_first(), "source"]
    cumulative, totals = _running_totals(
        materialize(weighted), sort_order, "source_size", "weight"
    )
    capped_words = max_epochs * (totals["source_size"] - col("source_size_so_far"))
    candidate_levels = try_divide(
        share * totals["source_size"] - capped_words, col("weight_so_far")
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    return cumulative.select(
        "source", "source_size", least(cap, weight * level).alias("target")
    )


def _running_totals(
    df: DataFrame, order_by: Sequence[Column | str], *value_cols: str
) -> tuple[DataFrame, dict[str, float]]:
    """Return `df` with an inclusive running sum `<col>_so_far` per column, and the grand totals.

    Each range partition is summed in its own task, and only one row per partition is collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    partition_sums = {
        row.part: row[1:]
        for row in partitioned.groupBy("part").sum(*value_cols).collect()
    }
    zeros, totals = [0] * len(value_cols), {}
    ordered_sums = [
        partition_sums.get(part, zeros)
        for part in range(max(partition_sums, default=0) + 1)
    ]
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for value_col, sums in zip(value_cols, zip(*ordered_sums), strict=True):
        *offsets, totals[value_col] = accumulate(sums, initial=0)
        offsets_array = array_literal(
            offsets, "double" if isinstance(totals[value_col], float) else "long"
        )
        running_sum = get(offsets_array, col("part")) + F.sum(value_col).over(window)
        partitioned = partitioned.withColumn(f"{value_col}_so_far", running_sum)
    return partitioned, totals


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("name")).alias("source")


def _exclusive_running_sum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)
