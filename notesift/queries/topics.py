"""Reports on the history, retagged with the currently active topics. Stored tags are ignored."""

from pyspark.sql import DataFrame, SparkSession

from notesift.inputs import InputTables
from notesift.operators import follow_ups, tagging, topic_reports
from notesift.queries.rule_sql import WITH_TAGGED_HISTORY
from notesift.schemas import ROLES, SENTENCE_KEY


def _load_tagged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return tagging.tag_topics(inputs.history(), inputs.active_topics())


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active topics that match each stored sentence, without modifying the history."""
    return _load_tagged_history(spark, data_dir).select(*SENTENCE_KEY, "topics")


TAG_TOPICS_SQL = (
    f"{WITH_TAGGED_HISTORY} SELECT source, source_id, sentence_pos, topics FROM tagged"
)


def topic_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's sentence, document and student counts and share by month and source."""
    return topic_reports.compute_monthly_trend(_load_tagged_history(spark, data_dir))


TOPIC_MONTHLY_TREND_SQL = f"""
{WITH_TAGGED_HISTORY},
months AS (
    SELECT line, date_trunc('month', createdatetime)::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start, source) AS n_all
    FROM tested)
SELECT topic, month_start, source, count(*) AS n_sentences,
       count(DISTINCT source_id) AS n_documents,
       count(DISTINCT pidm) AS n_students, count(*) / max(n_all) AS share
FROM hits JOIN months USING (line) GROUP BY ALL"""


def topic_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and negative sentences per topic and day: the batch form of the running counts."""
    return topic_reports.compute_daily_counts(_load_tagged_history(spark, data_dir))


TOPIC_DAILY_COUNTS_SQL = f"""
{WITH_TAGGED_HISTORY}
SELECT topic, createdatetime::DATE AS created_day, count(*) AS n_sentences,
       count(*) FILTER (sentiment IN ('negative', 'very negative')) AS n_negative
FROM hits GROUP BY ALL"""


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard overlap of topic pairs to find redundant rules and related concerns."""
    return topic_reports.compute_topic_overlap(_load_tagged_history(spark, data_dir))


TOPIC_OVERLAP_SQL = f"""
{WITH_TAGGED_HISTORY},
sized AS (SELECT line, topic, count(*) OVER (PARTITION BY topic) AS n FROM hits)
SELECT a.topic AS topic_a, b.topic AS topic_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b USING (line) WHERE a.topic < b.topic GROUP BY 1, 2, 3, 4"""


def student_topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, first and last occurrence, and latest sentiment per student and topic."""
    return topic_reports.build_student_profiles(_load_tagged_history(spark, data_dir))


STUDENT_TOPIC_PROFILE_SQL = f"""
{WITH_TAGGED_HISTORY}
SELECT pidm, topic, count(*) AS n_sentences, count(DISTINCT (source, source_id)) AS n_documents,
       count(*) FILTER (sentiment IN ('negative', 'very negative')) AS n_negative,
       min(createdatetime) AS first_seen, max(createdatetime) AS last_seen,
       last(sentiment ORDER BY createdatetime, source, source_id, sentence_pos) AS last_sentiment
FROM hits WHERE pidm IS NOT NULL GROUP BY ALL"""


def topic_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topics that occur for a student in the 30 days before another topic first does."""
    return topic_reports.find_precursor_topics(_load_tagged_history(spark, data_dir))


TOPIC_PRECURSORS_SQL = f"""
{WITH_TAGGED_HISTORY},
onsets AS (
    SELECT pidm, topic, min(createdatetime) AS onset,
           count(*) OVER (PARTITION BY topic) AS n_topic_students
    FROM hits WHERE pidm IS NOT NULL GROUP BY pidm, topic),
leads AS (
    SELECT pidm, o.topic, h.topic AS earlier_topic, n_topic_students,
           min(epoch_us(onset) - epoch_us(createdatetime)) / 86400e6 AS lead_days
    FROM onsets o JOIN hits h USING (pidm)
    WHERE h.topic <> o.topic
      AND createdatetime < onset AND createdatetime >= onset - INTERVAL 720 HOURS
    GROUP BY ALL)
SELECT topic, earlier_topic, count(*) AS n_students, n_topic_students,
       count(*) / n_topic_students AS share, avg(lead_days) AS mean_lead_days
FROM leads GROUP BY topic, earlier_topic, n_topic_students"""


def topic_sentiment_intent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's sentiment and intent distribution, with lift over the full history."""
    return topic_reports.compute_sentiment_intent_mix(
        _load_tagged_history(spark, data_dir)
    )


TOPIC_SENTIMENT_INTENT_MIX_SQL = f"""
{WITH_TAGGED_HISTORY},
overall AS (
    SELECT sentiment, intent_type, count(*) / sum(count(*)) OVER () AS usual
    FROM tested GROUP BY 1, 2),
mix AS (
    SELECT topic, sentiment, intent_type, count(*) AS n_sentences,
           count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
    FROM hits GROUP BY 1, 2, 3)
SELECT mix.*, share / usual AS lift FROM mix JOIN overall USING (sentiment, intent_type)"""


def topic_top_role_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per topic and role, to help refine the topic's rule."""
    return topic_reports.get_top_role_words(_load_tagged_history(spark, data_dir))


TOPIC_TOP_ROLE_WORDS_SQL = f"""
{WITH_TAGGED_HISTORY},
counts AS (
    SELECT topic, role, word, count(*) AS n_sentences
    FROM (SELECT topic, role, unnest(list_distinct(words)) AS word FROM (
          SELECT topic, unnest({list(ROLES)}) AS role, unnest([{", ".join(ROLES)}]) AS words
          FROM hits))
    GROUP BY ALL)
SELECT topic, role,
       row_number() OVER (PARTITION BY topic, role ORDER BY n_sentences DESC, word)::INT AS rank,
       word, n_sentences
FROM counts QUALIFY rank <= 10"""


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topics per note or e-mail and select the most frequent as its main topic."""
    return topic_reports.aggregate_document_topics(
        _load_tagged_history(spark, data_dir)
    )


DOCUMENT_TOPICS_SQL = f"""
{WITH_TAGGED_HISTORY},
leaders AS (
    SELECT source, source_id, first(topic ORDER BY n DESC, topic) AS main_topic
    FROM (SELECT source, source_id, topic, count(*) AS n FROM hits GROUP BY ALL) GROUP BY ALL)
SELECT source, source_id, count(*) AS n_sentences, count(*) FILTER (len(topics) > 0) AS n_tagged,
       list_sort(list_distinct(flatten(list(topics)))) AS topics, min(main_topic) AS main_topic
FROM tagged LEFT JOIN leaders USING (source, source_id) GROUP BY source, source_id"""


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and document counts per topic, by month and overall."""
    return topic_reports.estimate_reach(_load_tagged_history(spark, data_dir))


def request_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each student request e-mail to the next staff contact and compute the wait time."""
    inputs = InputTables(spark, data_dir)
    return follow_ups.match_request_follow_ups(inputs.history(), inputs.active_topics())


REQUEST_FOLLOW_UPS_SQL = f"""
{WITH_TAGGED_HISTORY},
requests AS (
    SELECT source_id, pidm, min(createdatetime) AS asked_at, count(*) AS n_asking,
           list_sort(list_distinct(flatten(list(topics)))) AS topics
    FROM tagged WHERE source = 'EMAIL' AND type = 'Email from Student' AND pidm IS NOT NULL
        AND intent_type IN {follow_ups.REQUEST_INTENTS}
    GROUP BY source_id, pidm)
SELECT r.*, c.source AS follow_up_source, c.source_id AS follow_up_id,
       c.createdatetime AS follow_up_at,
       date_diff('microsecond', asked_at, c.createdatetime) / 3.6e9 AS wait_hours
FROM requests r LEFT JOIN sentence_history c ON c.pidm = r.pidm AND c.createdatetime > asked_at
    AND (c.source IN ('MENTOR', 'ENROLLMENT') OR c.type = 'Email to Student')
QUALIFY row_number() OVER (
    PARTITION BY r.source_id, r.pidm ORDER BY c.createdatetime, c.source, c.source_id) = 1"""
