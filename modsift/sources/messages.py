"""Records of the scored topic and the mixed result topic.

A landed topic copy can hold the same record more than once (landing
replays), so a record is one distinct ``(topic, partition, offset)``. Values
are UTF-8 JSON; decoding is type-strict: a field of the wrong JSON type reads
as null instead of being coerced, and a value that is not valid UTF-8 or not
a JSON object is flagged as malformed rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.timeparse import parse_event_time
from modsift.functions.labels import sentiment_name

RECORD_KEY = ["topic", "partition", "offset"]

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key; exact copies from replays collapse."""
    return df.dropDuplicates(RECORD_KEY)


def json_string(v: Column, key: str) -> Column:
    """The string at a top-level key; null when missing, null or not a string."""
    node = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def json_int(v: Column, key: str, type_name: str = "int") -> Column:
    """The integer at a top-level key; null unless it is a JSON integer in range."""
    node = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(node).isin(_INT_TYPES), F.try_variant_get(v, f"$.{key}", type_name))


def with_json(df: DataFrame) -> DataFrame:
    """Adds ``_text`` (valid UTF-8 or null), ``_keys`` (top-level keys of a
    JSON object, else null) and ``_v`` (the parsed value).

    The parser ignores what follows a complete value. Text that is also valid
    inside a list and inside an object holds one value and nothing else. Of a
    repeated key, the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), "_text", F.lit(after))).isNotNull()
    complete = inside("[", "]") & inside('{"value":', "}")
    return (
        df.withColumn("_text", F.when(F.is_valid_utf8(text), text))
        .withColumn("_keys", F.when(complete, F.json_object_keys("_text")))
        .withColumn("_v", F.when(F.col("_keys").isNotNull(), F.try_parse_json("_text")))
    )


def decode_scored(records: DataFrame) -> DataFrame:
    """Typed fields of scored records.

    Returns the record key and broker ``timestamp`` (as ``broker_time``), then
    ``author, datetime, raw_comment, clean_comment, label`` and ``malformed``.
    """
    v = F.col("_v")
    malformed = F.col("_keys").isNull()
    fields = [
        F.when(~malformed, json_string(v, name)).alias(name)
        for name in ("author", "datetime", "raw_comment", "clean_comment")
    ]
    return with_json(records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        *fields,
        F.when(~malformed, json_int(v, "label")).alias("label"),
        malformed.alias("malformed"),
    )


def scored_records(raw: DataFrame, decode_first: bool = True) -> DataFrame:
    """Distinct, decoded scored records (malformed ones flagged).

    Copies of a record are identical, so by default values are decoded first
    and the copies removed afterwards: a report then shuffles only the decoded
    fields it uses (for counts, one integer label per record, held in a hash
    aggregate) instead of every raw JSON value. A job that keeps every field
    passes ``decode_first=False`` and shuffles the single raw value instead.
    """
    records = raw.select(*RECORD_KEY, "timestamp", "value")
    if decode_first:
        return distinct_records(decode_scored(records))
    return decode_scored(distinct_records(records))


def well_formed(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("malformed"))


def with_sentiment(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("sentiment", sentiment_name(F.col("label")))


def classify_results(records: DataFrame) -> DataFrame:
    """Route result-topic records by their number of JSON keys.

    ``kind`` is ``feed`` for an object with more than 3 keys, ``count`` for
    exactly 2 and ``unknown`` otherwise; each kind fills only its own fields.
    """
    v = F.col("_v")
    n_keys = F.size("_keys")
    kind = (
        F.when(F.col("_keys").isNull(), "unknown")
        .when(n_keys > 3, "feed")
        .when(n_keys == 2, "count")
        .otherwise("unknown")
    )
    is_feed = F.col("kind") == "feed"
    is_count = F.col("kind") == "count"
    return (
        with_json(records)
        .withColumn("kind", kind)
        .select(
            "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "kind",
            F.when(is_feed, json_string(v, "user")).alias("user"),
            F.when(is_feed, json_string(v, "timestamp")).alias("time_text"),
            F.when(is_feed, json_string(v, "raw_comment")).alias("raw_comment"),
            F.when(is_feed, json_string(v, "clean_comment")).alias("clean_comment"),
            F.when(is_feed, json_int(v, "label")).alias("label"),
            F.when(is_count, json_string(v, "sentiment")).alias("sentiment"),
            F.when(is_count, json_int(v, "count", "bigint")).alias("count"),
            json_string(v, "timestamp").alias("any_time_text"),
        )
    )


def result_records(raw: DataFrame, decode_first: bool = True) -> DataFrame:
    """Distinct, routed result-topic records; see :func:`scored_records` for
    the choice of decoding before or after copies are removed."""
    records = raw.select(*RECORD_KEY, "timestamp", "value")
    if decode_first:
        return distinct_records(classify_results(records))
    return classify_results(distinct_records(records))


def feed_rows(decoded: DataFrame) -> DataFrame:
    """Feed rows of well-formed scored records: author renamed to user and
    the edit time parsed to a UTC timestamp."""
    return well_formed(decoded).select(
        "topic", "partition", "offset",
        F.col("author").alias("user"),
        parse_event_time(F.col("datetime")).alias("timestamp"),
        "raw_comment", "clean_comment", "label",
    )


def encode_feed_value(feed: DataFrame) -> DataFrame:
    """Adds ``value``: the feed row as a JSON message with explicit nulls and
    the time written as ``yyyy-MM-ddTHH:mm:ss.000Z``."""
    # date_format renders in the session time zone; shifting the instant by
    # that zone's offset makes the text the UTC wall clock the 'Z' promises.
    utc_wall = F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())
    ts_text = F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    value = F.to_json(
        F.struct(
            F.col("user"), ts_text.alias("timestamp"), F.col("raw_comment"),
            F.col("clean_comment"), F.col("label"),
        ),
        {"ignoreNullFields": "false"},
    )
    return feed.withColumn("value", value)


def audit_topic(raw: DataFrame) -> DataFrame:
    """Lost, replayed, re-sent and unreadable records of each topic partition.

    A well-formed record is re-sent if an earlier one of its topic has the same
    value. Only the first record of each value is looked for, so a value that was
    sent a million times is one row for each map task, not one sorted group.
    """
    digest = F.sha2("value", 256)
    records = with_json(raw.select(*RECORD_KEY, "timestamp", "value")).select(
        *RECORD_KEY, "timestamp", F.when(F.col("_keys").isNotNull(), digest).alias("digest")).groupBy(*RECORD_KEY).agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("timestamp"), F.min("digest").alias("digest"))
    totals = records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), (F.sum("copies") - F.count("*")).alias("replayed_rows"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(F.col("digest").isNull()).alias("malformed"), F.count("digest").alias("readable"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
    firsts = records.where(F.col("digest").isNotNull()).groupBy("topic", "digest").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")).groupBy(
        "topic", F.col("first.partition").alias("partition")).agg(F.count("*").alias("values"))
    return totals.join(firsts, ["topic", "partition"], "left").select(
        "topic", "partition", "records", "replayed_rows", "missing_offsets", "malformed",
        (F.col("readable") - F.coalesce("values", F.lit(0))).alias("resent"), "first_arrival", "last_arrival")
