"""Sanitising personal data and the terms that would give it away, with built-in functions only.

The protected entities are e-mail and IP addresses, card and phone numbers, and any listed phrases.
Hiding one is futile if a name or street that the corpus ties to it stays. Following Sánchez and
Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term's
disclosure is its pointwise mutual information with an entity over the entity's information
content: 0 if the term says nothing about the entity, and 1 if it implies it. Any rare word seems to
imply whatever it happens to stand beside, so disclosure is taken at its lower confidence bound.
"""

import codecs
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    decode,
    desc,
    encode,
    explode,
    expr,
    forall,
    format_string,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    reverse,
    rlike,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from notesift.functions.columns import any_of, is_true, let
from notesift.llm.corpus import keyed, extract_matches, with_result_columns
from notesift.llm.groups import join_lookup
from notesift.skew import lookup_join
from notesift.sources.workspace import materialize

_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR}+"
_WHOLE_TERM_TEMPLATE = f"(?<!{_TERM_CHAR})(?:%s)(?!{_TERM_CHAR})"


@dataclass(frozen=True)
class PrivacyPolicy:
    """What is protected besides the patterns, when a term reveals it, and what becomes of the term.

    `phrases`, such as names or diagnoses, are entities of kind `phrase` where they stand exactly.

    A term goes with an entity in every document that holds both, however far apart. The share of
    its documents in which it does is taken at the lower end of its Wilson interval, `z_score`
    deviations wide. Only distinct texts narrow that interval, and fewer than `min_texts` are no
    evidence in a corpus of any size. From a disclosure of `generalise_at` the term is replaced by
    its class, and from `remove_at` it is removed.
    """

    phrases: tuple[str, ...] = ()
    z_score: float = 1.96
    min_texts: int = 4
    generalise_at: float = 0.85
    remove_at: float = 0.97

    def disclosure(
        self, n_both: Column, n_texts: Column, n_term: Column, information: Column
    ) -> Column:
        """Null without enough evidence, or for an entity that every document has."""
        share, z = n_both / n_term, self.z_score
        margin = z * sqrt(n_texts * (1 - share) + z * z / 4)
        lowest = (n_texts + z * z / 2 - margin) / (n_texts / share + z * z)
        return when(n_texts >= self.min_texts, 1 + try_divide(log(lowest), information))


class _Detector(NamedTuple):
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."), lambda part: is_true(part.try_cast("int") <= 255)
    )


def _is_card_number(value: Column) -> Column:
    def luhn(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    addends = transform(extract_matches(reverse(value), "[0-9]"), luhn)
    checksum = aggregate(addends, lit(0), lambda total, addend: (total + addend) % 10)
    return length(_extract_digits(value)).between(13, 19) & (checksum == 0)


# The look-behinds and possessive repeats change no match. They keep Java's matcher linear, and
# off the call stack, on very long runs of letters or digits.
_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": _Detector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": _Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
_ENTITY_PREFILTER_PATTERN = "[0-9@]"

ENTITY_KINDS = tuple(_DETECTORS)
SPAN_KINDS = (*ENTITY_KINDS, "phrase", "term")


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add `spans`, an array of (kind, start, end) in text order, and `sanitised_text`.

    Places are code points from 0, with the end exclusive. Each kind of entity is matched leftmost
    and without overlap, and a match that fails its check (parts up to 255, Luhn, number of digits)
    is dropped. Entities become `[EMAIL]` and the like. Kind `term` marks every occurrence of a
    term that reveals an entity of the same document, so a document without entities never changes.

    Spans of different kinds may overlap; on a tie in start the longer one is replaced first. A
    null text stays null and, like an empty one, has no spans. Texts are read whole. Repeated rows
    count as often as they occur, add no evidence and get equal results, and ids may be null. The
    added columns replace any of the same name, and no rows give no rows.
    """
    fields = ("kind", "start", "end")
    spans = transform("edits", lambda edit: struct(*(edit[f].alias(f) for f in fields)))
    return with_result_columns(
        _with_edits(docs, policy),
        spans=coalesce(spans, array()),
        sanitised_text=_apply_edits(),
    )


def sanitise_documents(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Every row with its text sanitised as by `find_personal_data`; `n_chars`, if any, follows."""
    rows = _with_edits(docs, policy).withColumn("text", _apply_edits())
    edited = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        edited = edited.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("edits").isNotNull(), edited).otherwise(col("row"))
    return rows.select(inline(array(row)))


def _with_edits(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """The keyed rows with `edits`: spans with a replacement and the `reach` of those before."""
    rows = keyed(docs)
    mentions = materialize(_find_entity_mentions(rows, policy))
    entities = mentions.select(
        "key",
        "kind",
        "start",
        "end",
        format_string("[%s]", upper("kind")).alias("replacement"),
    )
    holders = materialize(_cohort_documents(mentions, rows.count(), policy))
    exposed = materialize(
        join_lookup(rows.drop("row"), holders.select("key").distinct(), "key")
    )
    revealing = materialize(_revealing_terms(rows, exposed, holders, policy))
    terms = _term_spans(exposed, revealing, policy)

    earlier = (
        Window.partitionBy("key")
        .orderBy(
            "start", desc("end"), array_position(lit(list(SPAN_KINDS)), col("kind"))
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = struct("start", "reach", "end", "kind", "replacement")
    edits = (
        entities.unionByName(terms)
        .withColumn("reach", zeroifnull(F.max("end").over(earlier)))
        .filter("kind != 'term' OR end > reach")
        .groupBy("key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )
    return join_lookup(rows, edits, "key", "left")


def _find_entity_mentions(rows: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """(key, kind, start, end, entity, copies). An entity is stored only as a hash."""
    text = col("text")
    detectors = dict(_DETECTORS)
    telltale = _ENTITY_PREFILTER_PATTERN
    if phrases := sorted(filter(None, policy.phrases), key=len, reverse=True):
        pattern = _WHOLE_TERM_TEMPLATE % "|".join(map(re.escape, phrases))
        detectors["phrase"], telltale = _Detector(pattern), f"{telltale}|{pattern}"
    searches = [
        struct(
            lit(kind).alias("kind"), _search(text, lit(detector.pattern)).alias("found")
        )
        for kind, detector in detectors.items()
    ]
    found = rows.filter(text.rlike(telltale)).select("key", inline(array(*searches)))
    accepted = [
        when(col("kind") == kind, detector.accepts(col("value")))
        for kind, detector in detectors.items()
    ]
    return (
        _explode_match_spans(found)
        .filter(any_of(accepted))
        .withColumn("entity", xxhash64("kind", "value"))
        .drop("value")
    )


def _search(text: Column, pattern: Column) -> Column:
    """Each match as its `value` with the text `before` it, back to the previous match."""
    zipped = arrays_zip(extract_matches(text, pattern), split(text, pattern)).cast(
        "array<struct<value: string, before: string>>"
    )
    return when(rlike(text, pattern), zipped)


def _explode_match_spans(found: DataFrame) -> DataFrame:
    """One row per match in `found`, with its `start` and `end` and the `copies` of its row."""
    so_far = Window.partitionBy("key", "kind").orderBy("number")
    return (
        found.select("*", posexplode_outer("found").alias("number", "match"))
        .filter("match.value IS NOT NULL")
        .withColumn("gap", length("match.before"))
        .groupBy("key", "kind", "number", "match.value", "gap")
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum(col("gap") + length("value")).over(so_far))
        .withColumn("start", col("end") - length("value"))
        .drop("number", "gap")
    )


def _cohort_documents(
    mentions: DataFrame, n_documents: int, policy: PrivacyPolicy
) -> DataFrame:
    """(key, cohort, n_entity, information, octave) for the entities that some term could reveal.

    A cohort stands for all entities that occur in just the same documents. They have the same
    counts with every term, so a long list of addresses meets its terms once, not once per address.
    Only a term about as frequent as an entity can reveal it, so a cohort is listed with each
    `octave` of term counts in which that is possible.
    """
    held = mentions.select("entity", "key", "copies").distinct()
    n_entity = col("n_entity")
    closest = expr("least(greatest(n_entity, 1L << octave), (2L << octave) - 1)")
    cohorts = (
        held.groupBy("entity")
        .agg(
            bit_xor(xxhash64("key")).alias("cohort"), F.sum("copies").alias("n_entity")
        )
        .filter(n_entity >= policy.min_texts)
    )
    return (
        join_lookup(held, cohorts, "entity", spread_by=["key"])
        .select("key", "cohort", "n_entity")
        .distinct()
        .withColumn("information", log(n_documents / n_entity))
        .withColumn("octave", explode(sequence(lit(0), lit(n_documents.bit_length()))))
        .filter(_may_reveal(closest, policy))
    )


def _may_reveal(n_term: Column, policy: PrivacyPolicy) -> Column:
    """No pair meets more often than its rarer side occurs; this asks if that would be enough."""
    at_most = least(n_term, "n_entity")
    return (
        policy.disclosure(at_most, at_most, n_term, col("information"))
        >= policy.generalise_at
    )


def _revealing_terms(
    rows: DataFrame, exposed: DataFrame, holders: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """(key, term, disclosure) for the terms that reveal an entity of their own document.

    All terms of the `exposed` documents are scored, by counts over all documents.
    """
    # A 64-bit count has at most 64 octaves, which bounds this broadcast.
    candidates = (
        _explode_distinct_terms(rows)
        .groupBy("term")
        .agg(count("*").alias("n_term"))
        .filter(col("n_term") >= policy.min_texts)
        .withColumn("octave", length(F.bin("n_term")) - 1)
        .join(broadcast(holders.select("octave").distinct()), "octave", "left_semi")
    )
    meetings = materialize(
        lookup_join(
            _explode_distinct_terms(exposed), candidates, ["term"], spread_by=["key"]
        )
        .join(holders, ["key", "octave"])
        .filter(_may_reveal(col("n_term"), policy))
    )
    disclosure = policy.disclosure(
        count("*"), count_distinct("key.text_hash"), col("n_term"), col("information")
    )
    revealing = materialize(
        meetings.groupBy("cohort", "term", "n_term", "information")
        .agg(disclosure.alias("disclosure"))
        .filter(col("disclosure") >= policy.generalise_at)
        .select("cohort", "term", "disclosure")
    )
    return (
        lookup_join(meetings, revealing, ["cohort", "term"], spread_by=["key"])
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _explode_distinct_terms(rows: DataFrame) -> DataFrame:
    terms = array_distinct(extract_matches(col("text"), _TERM_PATTERN))
    return rows.select("key", explode(terms).alias("term"))


def _term_spans(
    exposed: DataFrame, revealing: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Where revealing terms stand in the documents of their entities, and what replaces them."""
    found = join_lookup(exposed, revealing.select("key").distinct(), "key").select(
        "key",
        lit("term").alias("kind"),
        _search(col("text"), lit(_TERM_PATTERN)).alias("found"),
    )
    term = col("term")
    replacement = (
        when(col("disclosure") >= policy.remove_at, "")
        .when(term.rlike(r"\p{N}"), "[NUMBER]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    return (
        _explode_match_spans(found)
        .withColumnRenamed("value", "term")
        .join(revealing, ["key", "term"])
        .select("key", "kind", "start", "end", replacement.alias("replacement"))
    )


def _apply_edits() -> Column:
    """The row's text with its `edits` made.

    It is cut as UTF-32, in which a code point is found without counting from the start.
    """

    def rebuilt(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def up_to_end_of(edit: Column) -> Column:
            replacement = when(edit["end"] > edit["reach"], edit["replacement"])
            return concat(between(edit["reach"], edit["start"]), replacement)

        rest = between(array_max("edits.end"), length("text"))
        return concat(array_join(transform("edits", up_to_end_of), ""), rest)

    edited = let(encode(make_valid_utf8("text"), "UTF-32"), rebuilt)
    return when(col("edits").isNotNull(), edited).otherwise(col("row.text"))
