"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Every word n-gram of a document is hashed and joined to the template n-grams. Each match votes for
a diagonal: its position in the document minus its position in the template. An inserted or deleted
word shifts the rest of a notice to an adjacent diagonal, so nearby diagonals are merged into
bands. Each band is then verified by counting the template words it matches in order. Only matches
are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from notesift.functions.columns import literal_dataframe
from notesift.llm.corpus import (
    ascii_lower,
    keyed,
    extract_matches,
    with_result_columns,
    word_windows,
)
from notesift.llm.groups import join_lookup
from notesift.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NAME_GRAM, _NOTICE_GRAM = 2, 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    max_shift: int = 8,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (start, end, label, is_base, score) in text order.

    Positions are zero-based word offsets with an exclusive end. Matching ignores ASCII case and
    punctuation. `score` is the number of words matched in order, divided by the length of the
    template or the span, whichever is longer. Names must score 1 and notices at least `min_score`.
    A notice's diagonals are merged if they are at most `max_shift` apart. Name templates need at
    least two words, and notice templates at least four.

    Overlapping and tied matches are all returned. Null or empty text gives zero words and an empty
    array. Texts are not truncated, ids may be null, and duplicate rows get identical results. The
    added columns replace any of the same name. Empty input gives empty output.
    """
    tokenized = keyed(docs).withColumn("words", _words(col("text")))
    diagonals = _match_diagonals(
        tokenized, _template_ngrams(docs.sparkSession, templates)
    )
    spans = _verify_bands(_merge_diagonals(diagonals, max_shift), min_score)
    span = struct("start", "end", "template.label", "template.is_base", "score")
    doc_licenses = spans.groupBy("key").agg(
        sort_array(collect_list(span)).alias("licenses")
    )
    word_counts = tokenized.select(
        "key", "row", F.size("words").cast("long").alias("n_words")
    )
    return with_result_columns(
        join_lookup(word_counts, doc_licenses, "key", "left"),
        n_words=col("n_words"),
        licenses=coalesce("licenses", array()),
    )


def _words(text: Column) -> Column:
    return extract_matches(ascii_lower(text), _WORD_PATTERN)


def _extract_ngrams(tokenized: DataFrame, id_col: str) -> DataFrame:
    """Return (`id_col`, place, width, hash, gram) for both n-gram sizes at every word position."""
    windows = posexplode(word_windows(col("words"), _NOTICE_GRAM)).alias(
        "place", "window"
    )
    words = [col("window")[f"w{offset}"] for offset in range(_NOTICE_GRAM)]
    hashes = [
        struct(lit(n).alias("width"), xxhash64(lit(n), *words[:n]).alias("hash"))
        for n in (_NAME_GRAM, _NOTICE_GRAM)
    ]
    return (
        tokenized.select(id_col, windows)
        .select(id_col, "place", "window", inline(array(*hashes)))
        .withColumn("gram", F.slice(array(*words), 1, col("width")))
        .drop("window")
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return (hash, template, template_place, template_gram), bounded in size by `templates`."""
    templates_df = literal_dataframe(
        spark,
        [{"number": i, **template._asdict()} for i, template in enumerate(templates)],
        "struct<number: int, label: string, text: string, is_name: boolean, is_base: boolean>",
    ).withColumn("words", _words(col("text")))
    width = when(col("is_name"), _NAME_GRAM).otherwise(_NOTICE_GRAM).alias("width")
    size = F.size("words").alias("size")
    template = struct("number", "label", "is_name", "is_base", width, size)
    return (
        _extract_ngrams(
            templates_df.select(template.alias("template"), "words"), "template"
        )
        .filter("width = template.width AND place + width <= template.size")
        .selectExpr(
            "hash", "template", "place AS template_place", "gram AS template_gram"
        )
    )


def _match_diagonals(tokenized: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Group n-gram matches by diagonal, comparing the words to rule out hash collisions."""
    return (
        _extract_ngrams(tokenized, "key")
        .join(broadcast(template_ngrams), "hash")
        # Avoid a plain equality, which Spark would add to the join key of every n-gram.
        .filter(array_contains(array("template_gram"), col("gram")))
        .groupBy(
            "key", "template", (col("place") - col("template_place")).alias("diagonal")
        )
        .agg(collect_set(struct("place", "template_place")).alias("matches"))
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    is_new_band = col("template.is_name") | (shift > max_shift)
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(window))
        .groupBy("key", "template", "band")
        .agg(sort_array(flatten(collect_list("matches"))).alias("matches"))
    )


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Score and filter bands by the words matched in order in both document and template."""
    width = col("template.width")
    first_match = col("matches")[0]

    def extend_alignment(acc: Column, match: Column) -> Column:
        gain = least(
            width,
            match["place"] - acc["place"],
            match["template_place"] - acc["template_place"],
        )
        return when(gain > 0, match.withField("words", acc["words"] + gain)).otherwise(
            acc
        )

    alignment = aggregate(
        "matches", first_match.withField("words", width), extend_alignment
    )
    aligned = bands.withColumn("walk", alignment)
    start = first_match["place"].cast("long")
    end = (col("walk.place") + width).cast("long")
    score = col("walk.words") / greatest(col("template.size"), end - start)
    return aligned.select(
        "key", "template", start.alias("start"), end.alias("end"), score.alias("score")
    ).filter(col("score") >= when(col("template.is_name"), 1.0).otherwise(min_score))
