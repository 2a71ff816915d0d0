"""Predefined reports that run each corpus operator over its full table with production settings."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from notesift.llm import recipe, warc
from notesift.llm.bits import to_hex
from notesift.llm.corpus import read_documents, read_table, table_path, text_or_empty
from notesift.llm.groups import join_lookup
from notesift.llm.licenses import scan_licenses
from notesift.llm.mixing import plan_mix
from notesift.llm.near_duplicates import near_duplicate_groups
from notesift.llm.paragraphs import remove_repeated_paragraphs
from notesift.llm.privacy import ENTITY_KINDS, SPAN_KINDS, find_personal_data
from notesift.llm.quality import score_quality
from notesift.llm.repeats import remove_repeated_substrings
from notesift.llm.sharding import Shards, reshard
from notesift.llm.slices import total_span_length
from notesift.llm.spelling import group_spellings, word_occurrences
from notesift.llm.vector_codes import encode_vectors, fit_codebooks
from notesift.sources.workspace import make_temp_path, materialize


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, log ratio to the trusted set, and filter result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, recipe.fit_quality_model(docs, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and positions of the four base names."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    base_spans = F.filter("licenses", lambda span: span["is_base"])
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        zeroifnull(array_max("licenses.score")).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    pieces = recipe.tokenize_documents(read_documents(spark, data_dir))
    return recipe.pack(pieces.drop("token_ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID among its near duplicates."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    groups = near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, recipe.source_weights(docs), max_epochs=recipe.MAX_EPOCHS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table from six shards into eight of equal byte size and read the result back."""
    old_shards = Shards.from_table(spark, table_path(data_dir, "documents"), 6)
    new_shards = reshard(
        old_shards, old_shards.equal_capacities(8), make_temp_path(spark, "shards")
    )
    return new_shards.read().select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_paragraphs(docs).select(
        "doc_id",
        col("kept_text").alias("text"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "has_repeats",
        "has_repeated_lines",
        size("short_repeats").cast("long").alias("n_short_repeats"),
        "kept_in",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes.

    A passage of short words may be under 400 bytes, so 50-word duplicates are counted as well.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_substrings(docs, window=400, passage_words=50).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length("passages").alias("n_passage_words"),
        (size("removed") + size("passages") > 0).alias("has_repeats"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII counts per document, with the spans of PII and of the terms that indicate it."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(ENTITY_KINDS), 256).alias("base_sha256"),
        format_spans(SPAN_KINDS).alias("spans"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte code, quantization error, and label's total error."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(vectors, parts=16, size=64, rounds=2, scale=256)
    # Wrap the label in a struct to make the join null-safe.
    label_key = struct("label").alias("label")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, codebooks.entries.flat))
    return join_lookup(encoded, label_errors, "label", spread_by=["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _nearest_entries_sql(codebooks: str) -> str:
    return f"""
    SELECT vec_id, part, min({{'error': error, 'entry': entry}}) AS best FROM (
        SELECT vec_id, part, entry, sum((value - mean) * (value - mean))::BIGINT AS error
        FROM cells JOIN {codebooks} USING (part, place) GROUP BY ALL)
    GROUP BY ALL"""


def _lloyd_iteration_sql(codebooks: str) -> str:
    return f"""
    SELECT part, entry, place, coalesce(moved, mean) AS mean FROM {codebooks} LEFT JOIN (
        SELECT part, best.entry AS entry, place, floor(sum(value) / count(*))::BIGINT AS moved
        FROM cells JOIN ({_nearest_entries_sql(codebooks)}) USING (vec_id, part) GROUP BY ALL)
    USING (part, entry, place)"""


VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
cells AS MATERIALIZED (
    SELECT vec_id, rank, (place - 1) // width AS part, place,
           floor(256 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT vec_id, rank, len(embedding) // 16 AS width, unnest(embedding) AS x,
                 generate_subscripts(embedding, 1) AS place FROM kept)),
seeded AS (SELECT part, rank AS entry, place, value AS mean FROM cells WHERE rank < 64),
moved_once AS MATERIALIZED ({_lloyd_iteration_sql("seeded")}),
moved_twice AS MATERIALIZED ({_lloyd_iteration_sql("moved_once")}),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', best.entry), '' ORDER BY part) AS code,
           sum(best.error)::BIGINT AS error
    FROM ({_nearest_entries_sql("moved_twice")}) GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(mean, ',' ORDER BY part, entry, place)) FROM moved_twice)
           AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)"""


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of five or more letters to a similar, more frequent spelling."""
    return group_spellings(
        word_occurrences(read_documents(spark, data_dir), min_length=5)
    )


def spelling_groups_sql(occurrences_sql: str) -> str:
    """Build SQL that groups a query's `word` column by spelling, joining on one-letter deletes."""
    return f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 5
    GROUP BY word HAVING n >= 3),
shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN (
        SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
               max(n) AS best_n
        FROM near JOIN words ON words.word = other WHERE near.word <> other GROUP BY ALL)
    USING (word)),
chains(word, root) AS (
    SELECT word, word FROM forms
    UNION ALL
    SELECT chains.word, form FROM chains JOIN forms ON forms.word = root WHERE form IS NOT NULL)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word)
WHERE root IN (SELECT word FROM forms WHERE form IS NULL)"""


WORD_OCCURRENCES_SQL = """
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
)) AS word FROM documents"""
SPELLING_GROUPS_SQL = spelling_groups_sql(WORD_OCCURRENCES_SQL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the records back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = make_temp_path(spark, "archives")
    warc.write_archives(
        warc.chunk_records(warc.build_page_records(pages, min_revisit_bytes=0)),
        archive_dir,
    )
    return warc.list_records(warc.read_chunks(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}'),
           lambda bits: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits)::INT + 1]), '')
           AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original FROM pages)"""
