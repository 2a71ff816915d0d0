"""Queries that clean text and split it into fragments and sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notesift.inputs import InputTables
from notesift.operators import text
from notesift.operators.feeds import union_sources
from notesift.schemas import EMAIL, ENROLLMENT, MENTOR

# Match every period, but runs of '!' and '?' only at the end of a word, so that URLs are not
# split at their query string.
NOTE_BOUNDARY_PATTERNS = (r"\.", r"(?<![!?])[!?]++(?= |\z)")

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"

# Converts `body` to plain text. SQL has no HTML entity table, so only common named entities
# are decoded.
PLAIN_BODY_EXPR = rf"""
trim(regexp_replace(array_to_string(list_transform(
    regexp_extract_all(regexp_replace(body, '<[^>]*>', ' ', 'g'), '&#?\w+;|[^&]+|&'),
    lambda piece: CASE
        WHEN piece SIMILAR TO '&#x[0-9a-fA-F]+;' THEN chr(('0' || piece[3:-2])::INT)
        WHEN piece SIMILAR TO '&#[0-9]+;' THEN chr(piece[3:-2]::INT)
        ELSE coalesce(MAP {{
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': ' ', '&copy;': '©',
            '&middot;': '·', '&eacute;': 'é', '&mdash;': '—', '&hellip;': '…', '&rsquo;': '’'
        }}[piece], piece) END), ''), '{_WHITESPACE_PATTERN}', ' ', 'g'), ' ')"""

# Defines `sentences` from `texts`, which must have cleaned text in `data` and a unique `row_id`.
SENTENCE_CTES = """
pieces AS (
    SELECT row_id, list_filter(
        list_transform(regexp_split_to_array(data, '[.!?]'), lambda piece: trim(piece, ' ')),
        lambda piece: piece <> '') AS pieces
    FROM texts),
fragments AS MATERIALIZED (
    SELECT *, len(string_split(fragment, ' ')) AS words,
           sum(words) OVER (PARTITION BY row_id ORDER BY place DESC) AS words_left
    FROM (SELECT row_id, unnest(pieces) AS fragment, generate_subscripts(pieces, 1) AS place
          FROM pieces)),
filling(row_id, place, sentence_pos, filled) AS (
    SELECT row_id, place, 0, words FROM fragments WHERE place = 1
    UNION ALL
    SELECT f.row_id, f.place, sentence_pos + (filled >= 11 AND words_left >= 11)::INT,
           words + if(filled >= 11 AND words_left >= 11, 0, filled)
    FROM filling JOIN fragments f ON f.row_id = filling.row_id AND f.place = filling.place + 1),
sentences AS (
    SELECT * FROM texts JOIN (
        SELECT row_id, sentence_pos, string_agg(fragment, '. ' ORDER BY place) AS sentence_text,
               sum(words)::INT AS n_words
        FROM filling JOIN fragments USING (row_id, place) GROUP BY ALL) USING (row_id))"""


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each e-mail body without decoding entities."""
    return text.strip_tags(
        InputTables(spark, data_dir).table("emails").select("id", "html"), "html"
    )


STRIP_TAGS_SQL = f"""
SELECT id, trim(regexp_replace(html, '(<[^>]*>|{_WHITESPACE_PATTERN})+', ' ', 'g'), ' ') AS html
FROM emails"""


def clean_email_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each e-mail body to a single line of plain text."""
    bodies = (
        InputTables(spark, data_dir)
        .table("emails")
        .select("id", col("html").alias("text"))
    )
    return text.clean_html(bodies, "text")


CLEAN_EMAIL_HTML_SQL = (
    f"SELECT id, {PLAIN_BODY_EXPR} AS text FROM (SELECT id, html AS body FROM emails)"
)


def split_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split enrollment notes on `NOTE_BOUNDARY_PATTERNS`, as an example of custom boundaries."""
    notes = (
        InputTables(spark, data_dir)
        .table("enrollment_notes")
        .select("id", "modified", "text")
    )
    split_df = text.split_sentences(
        text.clean_html(notes, "text"), "text", NOTE_BOUNDARY_PATTERNS
    )
    return text.explode_sentences(split_df, "text", "fragment_pos", "fragment")


SPLIT_FRAGMENTS_SQL = rf"""
SELECT id, modified, generate_subscripts(pieces, 1)::INT - 1 AS fragment_pos,
       unnest(pieces) AS fragment
FROM (SELECT id, modified, list_filter(
          list_transform(regexp_split_to_array(data, '\.|[!?]+( |$)'), lambda p: trim(p, ' ')),
          lambda p: p <> '') AS pieces
      FROM (SELECT *, {PLAIN_BODY_EXPR} AS data FROM (SELECT *, text AS body FROM enrollment_notes)))"""


def split_fragments_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every note and e-mail into fragments using the full set of boundary rules."""
    feeds = InputTables(spark, data_dir).feeds(spread=True)
    feeds_by_source = {
        EMAIL: feeds.emails.withColumnRenamed("html", "text"),
        MENTOR: feeds.mentor_notes,
        ENROLLMENT: feeds.enrollment_notes,
    }
    bodies = union_sources(
        *(
            feed.select(
                lit(source).alias("source"), col("id").alias("source_id"), "text"
            )
            for source, feed in feeds_by_source.items()
        )
    )
    split_df = text.split_sentences(text.clean_html(bodies, "text"), "text", "full")
    return text.explode_sentences(split_df, "text", "fragment_pos", "fragment")


def segment_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment mentor notes into sentences of at least 11 words, with their positions."""
    notes = (
        InputTables(spark, data_dir)
        .table("mentor_notes", spread=True)
        .select("id", "text")
    )
    return text.with_word_count(
        text.segment_text(text.clean_html(notes, "text"), "text")
    )


SEGMENT_NOTES_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, id, {PLAIN_BODY_EXPR} AS data
    FROM (SELECT id, text AS body FROM mentor_notes)),
{SENTENCE_CTES}
SELECT id, sentence_pos, sentence_text, n_words FROM sentences"""


def segment_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment plain text of any length into sentences of at least 11 words, with their positions."""
    documents = InputTables(spark, data_dir).table("documents", spread=True)
    return text.with_word_count(
        text.segment_text(text.clean_plain_text(documents, "text"), "text")
    )


SEGMENT_LONG_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id AS row_id, regexp_replace(text, '{_WHITESPACE_PATTERN}', ' ', 'g') AS data
    FROM documents),
{SENTENCE_CTES}
SELECT row_id AS doc_id, sentence_pos, sentence_text, n_words FROM sentences"""
