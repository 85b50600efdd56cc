"""Schemas of the landed inputs and readers that apply them.

Every reader takes the folder that holds the tables and reads one Parquet
table with an explicit schema, so a drifting file fails loudly instead of
silently changing types, and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A landed copy of a message-broker topic (key, value, topic, partition,
# offset, broker timestamp, timestamp type).
TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)

COMMENT_PAGES_SCHEMA = (
    "page_id BIGINT, video_url STRING, page_token STRING, fetched_at TIMESTAMP, "
    "next_page_token STRING, items ARRAY<STRUCT<id: STRING, snippet: STRUCT<"
    "videoId: STRING, totalReplyCount: BIGINT, topLevelComment: STRUCT<id: STRING, "
    "snippet: STRUCT<authorDisplayName: STRING, authorChannelUrl: STRING, "
    "textDisplay: STRING, publishedAt: STRING, updatedAt: STRING, likeCount: BIGINT>>>>>"
)

LABELLED_CORPUS_SCHEMA = "sample_id BIGINT, split STRING, free_text STRING, label_id INT"

EVAL_SCORES_SCHEMA = "sample_id BIGINT, epoch INT, scores ARRAY<FLOAT>"

REWRITE_RULES_SCHEMA = (
    "dictionary STRING, priority INT, source_text STRING, target_text STRING"
)

AMBIGUOUS_TERMS_SCHEMA = "abb STRING"

SENSE_EXAMPLES_SCHEMA = (
    "sheet STRING, abb STRING, start_index INT, end_index INT, cmt STRING, origin STRING"
)

WORD_INDEX_SCHEMA = "word STRING, word_id INT"

ARRIVAL_LOG_SCHEMA = "session_id BIGINT, log_file STRING, row_index BIGINT, time DOUBLE"

SCHEMAS = {
    "comment_pages": COMMENT_PAGES_SCHEMA,
    "scored_messages": TOPIC_SCHEMA,
    "result_messages": TOPIC_SCHEMA,
    "labelled_corpus": LABELLED_CORPUS_SCHEMA,
    "eval_scores": EVAL_SCORES_SCHEMA,
    "rewrite_rules": REWRITE_RULES_SCHEMA,
    "ambiguous_terms": AMBIGUOUS_TERMS_SCHEMA,
    "sense_examples": SENSE_EXAMPLES_SCHEMA,
    "word_index": WORD_INDEX_SCHEMA,
    "arrival_log": ARRIVAL_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
