"""Deterministic sampling that does not depend on row order or partitioning.

Rows are selected by a seeded hash of their key. Each use case has its own salt, so samples taken
for different purposes are independent.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from notesift.functions.columns import any_of
from notesift.schemas import DOCUMENT_KEY

DEFAULT_SEED = 42
_BUCKET_BITS = 12


def is_sampled(
    keys: Sequence[str], fraction: float, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects each distinct key with probability `fraction`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a chance must be between 0 and 1, not {fraction}")
    return shiftrightunsigned(_sampling_hash(keys, salt, seed), 11) < int(
        fraction * (1 << 53)
    )


def is_sampled_document(fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that selects all sentences of about `fraction` of the documents."""
    return is_sampled(DOCUMENT_KEY, fraction, "serving", seed)


def random_split(
    examples: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split`: 'train' with probability `train_fraction`, otherwise 'validation'."""
    is_train = is_sampled(["sentence_text"], train_fraction, "validation", seed)
    return examples.withColumn("split", when(is_train, "train").otherwise("validation"))


def balance_classes(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Undersample each label to exactly the minority class size, flagging selected rows as `kept`.

    Also adds `class_size` and `target_size`. Texts must be distinct and labels non-null.
    """

    def min_class_size(bucket_counts: DataFrame) -> Column:
        return bucket_counts.agg(F.min("class_size")).scalar()

    sampled_df = _sample_per_label(examples, min_class_size, "balance", seed)
    return sampled_df.withColumnsRenamed({"quota": "target_size", "drawn": "kept"})


def stratified_split(
    examples: DataFrame, test_fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set `split` to 'test' for exactly `test_fraction` of each label and 'train' for the rest.

    Also adds `test_size`, which is rounded half up. Texts must be distinct and labels non-null.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"the test share must be between 0 and 1, not {test_fraction}")
    quota = F.round(col("class_size") * lit(Decimal(str(test_fraction)))).cast("bigint")
    return (
        _sample_per_label(examples, lambda _: quota, "test", seed)
        .withColumn("split", when(col("drawn"), "test").otherwise("train"))
        .withColumnRenamed("quota", "test_size")
        .drop("drawn", "class_size")
    )


def three_way_split(
    examples: DataFrame,
    train_fraction: float = 0.8,
    test_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set `split` to 'train', 'test', 'validation' or 'unused'.

    Intended for materialized examples with few labels. Selects the same rows as `balance_classes`,
    `random_split` and then `stratified_split` on 'train', but collects each label's cutoff hash
    up front, so the result is a plain projection.
    """
    is_kept = _is_within_quota(
        examples, lambda _, class_sizes: min(class_sizes.values()), "balance", seed
    )
    is_train = is_kept & is_sampled(
        ["sentence_text"], train_fraction, "validation", seed
    )

    def get_test_size(label: str, class_sizes: Counter) -> int:
        return int(
            (class_sizes[label] * Decimal(str(test_fraction))).to_integral_value(
                ROUND_HALF_UP
            )
        )

    is_test = _is_within_quota(examples.filter(is_train), get_test_size, "test", seed)
    split = when(~is_kept, "unused").when(~is_train, "validation").when(is_test, "test")
    return examples.withColumn("split", split.otherwise("train"))


def _is_within_quota(
    examples: DataFrame, quota_fn: Callable[[str, Counter], int], salt: str, seed: int
) -> Column:
    """Return a predicate equivalent to the `drawn` column of `_sample_per_label`.

    Collects up to 4,096 bucket counts per label to the driver.
    """
    label = col("label")
    text = col("sentence_text")
    row_hash = _sampling_hash(["sentence_text"], salt, seed)
    bucket = shiftright(row_hash, 64 - _BUCKET_BITS)
    bucket_counts = sorted(examples.groupBy(label, bucket).count().collect())
    class_sizes = Counter()
    for name, _, count in bucket_counts:
        class_sizes[name] += count
    remaining = {name: quota_fn(name, class_sizes) for name in class_sizes}
    boundaries = []
    for name, bucket_id, count in bucket_counts:
        if 0 < remaining[name] <= count:
            boundaries.append(
                ((label == name) & (bucket == bucket_id), remaining[name])
            )
        remaining[name] -= count

    rank = row_number().over(Window.partitionBy(label).orderBy(row_hash, text))
    ranked_df = examples.filter(
        any_of([in_bucket for in_bucket, _ in boundaries])
    ).withColumn("_rank", rank)
    cutoffs_df = ranked_df.filter(
        any_of([in_bucket & (col("_rank") == n) for in_bucket, n in boundaries])
    )
    return any_of(
        [
            (label == name)
            & (
                (row_hash < cutoff_hash)
                | ((row_hash == cutoff_hash) & (text <= cutoff_text))
            )
            for name, cutoff_hash, cutoff_text in cutoffs_df.select(
                label, row_hash, text
            ).collect()
        ]
    )


def _sampling_hash(keys: Sequence[str], salt: str, seed: int) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def _sample_per_label(
    examples: DataFrame, quota_fn: Callable[[DataFrame], Column], salt: str, seed: int
) -> DataFrame:
    """Add `class_size`, `quota` and `drawn`, which flags the `quota` lowest hashes of each label.

    Ranking a whole label would send all its rows to one task. Instead, rows are bucketed by the
    leading bits of their hash and counted. Buckets before the one where the quota is reached are
    selected in full and later ones are skipped, so only that boundary bucket, about 1/4096 of the
    label, is ranked.
    """
    row_hash = _sampling_hash(["sentence_text"], salt, seed)
    bucketed_df = examples.withColumn(
        "_bucket", shiftright(row_hash, 64 - _BUCKET_BITS)
    )
    label_window = Window.partitionBy("label")
    bucket_counts = (
        bucketed_df.groupBy("label", "_bucket")
        .count()
        .withColumn("class_size", F.sum("count").over(label_window))
        .withColumn(
            "before",
            F.sum("count").over(label_window.orderBy("_bucket")) - col("count"),
        )
    )
    joined_df = bucketed_df.join(
        bucket_counts.withColumn("quota", quota_fn(bucket_counts)), ["label", "_bucket"]
    )
    remaining = col("quota") - col("before")
    is_boundary = remaining.between(1, col("count") - 1)
    bucket_window = Window.partitionBy("label", "_bucket").orderBy(
        row_hash, "sentence_text"
    )
    unranked_df = joined_df.filter(~is_boundary).withColumn("drawn", remaining > 0)
    ranked_df = joined_df.filter(is_boundary).withColumn(
        "drawn", row_number().over(bucket_window) <= remaining
    )
    return unranked_df.unionByName(ranked_df).select(
        *examples.columns, "class_size", "quota", "drawn"
    )
