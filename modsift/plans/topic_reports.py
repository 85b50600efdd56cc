"""Batch reports over the scored topic, the result topic and the relay log.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import reports as R
from modsift.session import scratch_path
from modsift.sources import messages as M
from modsift.sources.tables import read_table
from modsift.functions.timeparse import parse_event_time


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.scored_records(read_table(spark, base_dir, "scored_messages"))


def results(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.result_records(read_table(spark, base_dir, "result_messages"))


def decode_scored_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    records = M.scored_records(read_table(spark, base_dir, "scored_messages"), decode_first=False)
    return records.select(
        "partition", "offset", "author", "datetime", "raw_comment", "clean_comment",
        "label", "malformed",
    )


def audit_scored_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.audit_topic(read_table(spark, base_dir, "scored_messages"))


def parse_record_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.well_formed(scored(spark, base_dir)).select(
        "partition", "offset", "datetime", parse_event_time(F.col("datetime")).alias("timestamp")
    )


def label_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.label_sentiment(scored(spark, base_dir))


def sentiment_counts(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Records per sentiment. Records without a class label are written to
    ``rejects_path``, by default a new folder in the work folder."""
    counts, rejects = R.sentiment_counts(scored(spark, base_dir))
    rejects.write.parquet(rejects_path or scratch_path(spark, "sentiment-rejects"))
    return counts


def sentiment_count_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejects = R.sentiment_counts(scored(spark, base_dir))
    return rejects


def dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.dashboard_totals(scored(spark, base_dir))


def sentiment_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sentiment_shares(scored(spark, base_dir))


def top_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_offenders(scored(spark, base_dir), k=10)


def user_sentiment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.user_sentiment_profile(scored(spark, base_dir))


def flagged_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.flagged_comments(scored(spark, base_dir))


def encode_scored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.encode_feed_value(M.feed_rows(scored(spark, base_dir))).select(
        "partition", "offset", "value"
    )


def split_result_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    records = M.result_records(read_table(spark, base_dir, "result_messages"), decode_first=False)
    return records.select(
        "partition", "offset", "kind", "user", "time_text", "raw_comment", "clean_comment",
        "label", "sentiment", "count",
    )


def format_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_feed_times(results(spark, base_dir))


def dashboard_totals_from_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.dashboard_totals_from_results(results(spark, base_dir))


def recent_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.recent_feed(results(spark, base_dir), k=50)


def relay_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.relay_feed_records(results(spark, base_dir))


def arrival_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.arrival_throughput(read_table(spark, base_dir, "arrival_log"))


# Reference SQL (DuckDB) stating the exact result of some reports above, over
# views named like the input tables. Records are distinct record keys whose
# value is UTF-8 text holding a JSON object; the label must be a JSON integer.
_RECORDS_SQL = """
WITH raw AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM scored_messages
), txt AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS t FROM raw
), rec AS (
    SELECT topic, "partition", "offset", t AS o FROM txt
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
), dec AS (
    SELECT topic, "partition", "offset",
        CASE WHEN json_type(o::JSON, '$.author') = 'VARCHAR' THEN json_extract_string(o, '$.author') END AS author,
        CASE WHEN json_type(o::JSON, '$.clean_comment') = 'VARCHAR' THEN json_extract_string(o, '$.clean_comment') END AS clean_comment,
        CASE WHEN json_type(o::JSON, '$.label') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(o, '$.label')::VARCHAR AS INTEGER) END AS label
    FROM rec
)
"""

SENTIMENT_COUNTS_SQL = _RECORDS_SQL + """
SELECT CASE label WHEN 0 THEN 'CLEAN' WHEN 1 THEN 'OFFENSIVE' ELSE 'HATE' END AS sentiment,
       count(*) AS count
FROM dec WHERE label IN (0, 1, 2) GROUP BY label
"""

DASHBOARD_TOTALS_SQL = _RECORDS_SQL + """
SELECT count(*) FILTER (WHERE label IN (0, 1, 2)) AS total,
       count(*) FILTER (WHERE label = 0) AS clean,
       count(*) FILTER (WHERE label = 1) AS offensive,
       count(*) FILTER (WHERE label = 2) AS hate
FROM dec
"""

TOP_OFFENDERS_SQL = _RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
       author AS "user", n AS most_hate_speech
FROM (SELECT author, count(*) AS n FROM dec WHERE label IN (1, 2) GROUP BY author)
QUALIFY rank <= 10
"""

FLAGGED_COMMENTS_SQL = _RECORDS_SQL + """
SELECT "partition", "offset", author AS "user", clean_comment, label
FROM dec WHERE label IN (1, 2)
"""

LABEL_SENTIMENT_SQL = _RECORDS_SQL + """
SELECT "partition", "offset", label,
       CASE label WHEN 0 THEN 'CLEAN' WHEN 1 THEN 'OFFENSIVE' WHEN 2 THEN 'HATE' END AS sentiment
FROM dec
"""

# Arrivals per relay run and second; the two log files of a run count once.
ARRIVAL_THROUGHPUT_SQL = """
SELECT session_id, make_timestamp(CAST(floor(time) AS BIGINT) * 1000000) AS second,
       count(*) AS arrivals
FROM (SELECT DISTINCT session_id, row_index, time FROM arrival_log)
GROUP BY ALL
"""

SENTIMENT_SHARES_SQL = _RECORDS_SQL + """
, c AS (
    SELECT count(*) FILTER (WHERE label = 0) AS clean, count(*) FILTER (WHERE label = 1) AS offensive,
           count(*) FILTER (WHERE label = 2) AS hate
    FROM dec
), t AS (SELECT *, clean + offensive + hate AS total FROM c)
SELECT 'CLEAN' AS sentiment, clean AS count, CASE WHEN total > 0 THEN clean / total END AS share FROM t
UNION ALL
SELECT 'OFFENSIVE', offensive, CASE WHEN total > 0 THEN offensive / total END FROM t
UNION ALL
SELECT 'HATE', hate, CASE WHEN total > 0 THEN hate / total END FROM t
"""

# Result-topic records that are UTF-8 JSON objects.
_RESULTS_SQL = """
WITH raw AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM result_messages
), rec AS (
    SELECT topic, "partition", "offset", t AS o
    FROM (SELECT *, try(decode(value)) AS t FROM raw)
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'
)
"""

FORMAT_EVENT_TIME_SQL = _RESULTS_SQL + """
SELECT "partition", "offset", substring(json_extract_string(o, '$.timestamp'), 1, 19) AS time_text
FROM rec WHERE json_type(o::JSON, '$.timestamp') = 'VARCHAR'
"""

DASHBOARD_TOTALS_FROM_RESULTS_SQL = _RESULTS_SQL + """
, cnt AS (
    SELECT "partition", "offset", json_extract_string(o, '$.sentiment') AS s,
           TRY_CAST(json_extract(o, '$.count')::VARCHAR AS BIGINT) AS c
    FROM rec
    WHERE len(json_keys(o::JSON)) = 2 AND json_type(o::JSON, '$.sentiment') = 'VARCHAR'
      AND json_type(o::JSON, '$.count') IN ('BIGINT', 'UBIGINT')
), latest AS (
    SELECT "partition",
           coalesce(arg_max(c, "offset") FILTER (WHERE s = 'CLEAN' AND c IS NOT NULL), 0) AS clean,
           coalesce(arg_max(c, "offset") FILTER (WHERE s = 'OFFENSIVE' AND c IS NOT NULL), 0) AS offensive,
           coalesce(arg_max(c, "offset") FILTER (WHERE s = 'HATE' AND c IS NOT NULL), 0) AS hate
    FROM cnt GROUP BY "partition"
), parts AS (SELECT DISTINCT "partition" FROM raw)
SELECT p."partition", coalesce(clean, 0) + coalesce(offensive, 0) + coalesce(hate, 0) AS total,
       coalesce(clean, 0) AS clean, coalesce(offensive, 0) AS offensive, coalesce(hate, 0) AS hate
FROM parts p LEFT JOIN latest l USING ("partition")
"""

# Every distinct result-topic record with its routing kind and fields.
_ROUTED_SQL = """
WITH raw AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
    FROM result_messages
), obj AS (
    SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t END AS o
    FROM (SELECT *, try(decode(value)) AS t FROM raw)
), kinds AS (
    SELECT *, CASE WHEN o IS NULL THEN 'unknown'
                   WHEN len(json_keys(o::JSON)) > 3 THEN 'feed'
                   WHEN len(json_keys(o::JSON)) = 2 THEN 'count'
                   ELSE 'unknown' END AS kind
    FROM obj
), routed AS (
    SELECT "partition", "offset", "timestamp", kind,
        CASE WHEN kind = 'feed' AND json_type(o::JSON, '$.user') = 'VARCHAR' THEN json_extract_string(o, '$.user') END AS "user",
        CASE WHEN kind = 'feed' AND json_type(o::JSON, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS time_text,
        CASE WHEN kind = 'feed' AND json_type(o::JSON, '$.raw_comment') = 'VARCHAR' THEN json_extract_string(o, '$.raw_comment') END AS raw_comment,
        CASE WHEN kind = 'feed' AND json_type(o::JSON, '$.clean_comment') = 'VARCHAR' THEN json_extract_string(o, '$.clean_comment') END AS clean_comment,
        CASE WHEN kind = 'feed' AND json_type(o::JSON, '$.label') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(o, '$.label')::VARCHAR AS INTEGER) END AS label,
        CASE WHEN kind = 'count' AND json_type(o::JSON, '$.sentiment') = 'VARCHAR' THEN json_extract_string(o, '$.sentiment') END AS sentiment,
        CASE WHEN kind = 'count' AND json_type(o::JSON, '$.count') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(o, '$.count')::VARCHAR AS BIGINT) END AS count
    FROM kinds
)
"""

SPLIT_RESULT_MESSAGES_SQL = _ROUTED_SQL + """
SELECT "partition", "offset", kind, "user", time_text, raw_comment, clean_comment, label, sentiment, count
FROM routed
"""

RECENT_FEED_SQL = _ROUTED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, "partition" ASC, "offset" DESC) AS INTEGER) AS rank,
       "partition", "offset", "user", time_text, raw_comment,
       CASE label WHEN 0 THEN 'CLEAN' WHEN 1 THEN 'OFFENSIVE' WHEN 2 THEN 'HATE' END AS sentiment
FROM routed WHERE kind = 'feed'
QUALIFY rank <= 50
"""

RELAY_FEED_RECORDS_SQL = _ROUTED_SQL + """
SELECT "partition", "offset", "user", substring(time_text, 1, 19) AS time_text, raw_comment, clean_comment,
       label, "timestamp" AS arrival
FROM routed WHERE kind = 'feed'
"""
