"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

Each term's hash adds a weighted vote for or against each of 64 bits (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Near-duplicates are found through permuted
block tables (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007): two fingerprints
within Hamming distance r agree on at least b - r of b blocks, so each combination of b - r blocks
is the key of one table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from notesift.functions.columns import array_literal
from notesift.llm.bits import (
    FINGERPRINT_BITS,
    choose_num_blocks,
    hamming_distance,
    table_masks,
)
from notesift.llm.corpus import (
    WORD_PATTERN,
    ascii_lower,
    keyed,
    extract_matches,
    text_or_empty,
    with_result_columns,
    word_windows,
)
from notesift.llm.groups import bucket_tiles
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize


def fingerprint_texts(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",), ngram_size: int = 2
) -> DataFrame:
    """Return each row's `keep_cols` and the SimHash `fingerprint` of its text as a long.

    Terms are overlapping n-grams of `ngram_size` words, with A-Z lowercased. Each occurrence is
    weighted by the square root of its byte length, in steps of 1/4. Length is a proxy for rarity
    that, unlike corpus frequency, keeps fingerprints comparable across corpora and runs.

    Tied bits are 0, and null, empty or blank text has fingerprint 0. Texts are not truncated,
    identical texts get identical fingerprints, and duplicate rows are preserved. `keep_cols` may
    contain nulls, and an existing `fingerprint` column is replaced. Empty input gives empty output.
    """
    text = text_or_empty()
    terms = docs.select(
        struct(*keep_cols).alias("row"),
        xxhash64(text).alias("text_hash"),
        extract_matches(ascii_lower(text), WORD_PATTERN).alias("words"),
    ).select(
        "row",
        "text_hash",
        posexplode_outer(word_windows(col("words"), ngram_size)).alias("place", "term"),
    )
    lengths = [
        zeroifnull(octet_length(f"term.w{offset}")) for offset in range(ngram_size)
    ]
    weight = floor(4 * sqrt(sum(lengths)))
    weighted = terms.withColumns({"hash": xxhash64("term"), "weight": weight})
    # Partial aggregation means only one row per document is shuffled. Keep the per-bit sums inside
    # one expression: a filter on 64 separate columns makes Spark's constraint inference blow up.
    bit_exprs = ", ".join(
        f"if(2 * sum(weight * ((hash >> {bit}) & 1)) > sum(weight), '1', '0')"
        for bit in reversed(range(FINGERPRINT_BITS))
    )
    aggregated = weighted.groupBy("row", "text_hash").agg(
        count_if(zeroifnull("place") == 0).alias("copies"),
        expr(f"bigint(conv(concat({bit_exprs}), 2, -10))").alias("fingerprint"),
    )
    exploded = aggregated.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_result_columns(exploded, fingerprint=col("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 if identical, about 0.5 if unrelated."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_near_fingerprint_pairs(
    df: DataFrame, radius: int = 3, num_blocks: int | None = None, part_size: int = 512
) -> DataFrame:
    """Return (low, high, distance) once per pair of `fingerprint`s at most `radius` bits apart.

    Fingerprints are deduplicated first, so identical ones form no pairs; nulls are ignored. A
    higher `num_blocks` gives more tables with longer keys. By default it is chosen from the
    fingerprint count to limit false-positive key collisions. Large buckets are compared in tiles
    of `part_size` by `part_size` across many tasks. Neither setting affects the result.
    """
    members = materialize(
        df.select(col("fingerprint").alias("member")).dropna().distinct()
    )
    num_blocks = num_blocks or choose_num_blocks(members.count(), radius)
    if not 0 <= radius < num_blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    masks = array_literal(table_masks(num_blocks, radius), "long")
    bucketed = members.select("member", explode(masks).alias("mask")).selectExpr(
        "struct(mask, member & mask AS bits) AS bucket", "member"
    )
    left_fp = col("one")

    def is_canonical_match(right_fp: Column) -> Column:
        matching = F.filter(
            masks, lambda mask: left_fp.bitwiseXOR(right_fp).bitwiseAND(mask) == 0
        )
        return (
            (hamming_distance(left_fp, right_fp) <= radius)
            & (col("across") | (left_fp < right_fp))
            & (matching[0] == col("mask"))
        )

    return (
        bucket_tiles(bucketed, part_size)
        .selectExpr(
            "bucket.mask",
            "left[0] != right[0] AS across",
            "right",
            "explode(left) AS one",
        )
        .select(left_fp, explode(F.filter("right", is_canonical_match)).alias("other"))
        .select(
            least(left_fp, "other").alias("low"),
            greatest(left_fp, "other").alias("high"),
            hamming_distance(left_fp, col("other")).alias("distance"),
        )
    )


def count_neighbours(pairs: DataFrame) -> DataFrame:
    """Return (fingerprint, n_near) for each fingerprint in `find_near_fingerprint_pairs` output."""
    endpoints = pairs.select(explode(array("low", "high")).alias("fingerprint"))
    return endpoints.groupBy("fingerprint").agg(count("*").alias("n_near"))


def compare_revisions(
    docs: DataFrame, revisions: DataFrame, radius: int = 3
) -> DataFrame:
    """Compute each document's fingerprint similarity to its revision and to a baseline document.

    Each revision has a `text`, the `key` of the original document, and the `other_key` of the
    baseline document; both keys come from `corpus.row_key`. The output drops `text` and adds the
    original's `fingerprint`, the `revised_fingerprint`, their similarity `near_revised`, the
    original's similarity to the baseline `near_other`, and `n_near`, the number of other
    fingerprints in `docs` within `radius` bits of the original's.

    Texts are handled as in `fingerprint_texts`. Documents are deduplicated, duplicate revisions
    are preserved, and revisions with an unmatched key are dropped.
    """
    originals = materialize(fingerprint_texts(keyed(docs), ["key"]).distinct())
    baselines = originals.selectExpr(
        "key AS other_key", "fingerprint AS other_fingerprint"
    )
    neighbours = count_neighbours(find_near_fingerprint_pairs(originals, radius))
    with_counts = lookup_join(
        originals, neighbours, ["fingerprint"], "left", spread_by=["key"]
    )
    wrapped = revisions.select(struct("*").dropFields("text").alias("revision"), "text")
    revised = fingerprint_texts(wrapped, ["revision"]).selectExpr(
        "revision AS row",
        "revision.key",
        "revision.other_key",
        "fingerprint AS revised",
    )
    fingerprint = col("fingerprint")
    return with_result_columns(
        revised.join(with_counts, "key").join(baselines, "other_key"),
        fingerprint=fingerprint,
        revised_fingerprint=col("revised"),
        near_revised=fingerprint_similarity(fingerprint, col("revised")),
        near_other=fingerprint_similarity(fingerprint, col("other_fingerprint")),
        n_near=zeroifnull("n_near"),
    )
