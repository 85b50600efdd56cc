"""Hand-built cases for decoding, time and URL functions, metrics, ranking,
id sequences, batches, merging and abbreviation handling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from modsift.functions.labels import argmax, pad_ids, sentiment_name
from modsift.functions.timeparse import parse_event_time
from modsift.functions.urls import video_id_from_url
from modsift.operators import reports as R
from modsift.operators import senses as S
from modsift.operators.ranking import global_row_number
from modsift.sources import messages as M
from modsift.sources.rules import RuleSet, flag_rules


def col_values(spark, fn, values, ddl="v STRING"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, {ddl}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_parse_event_time(spark):
    values = ["2022-03-01T10:20:30Z", "2022-03-01T10:20:30+07:00", "2022-03-01 10:20:30.987",
              "2022-03-01", "2022-02-30T10:00:00Z", "x 2022-03-01T10:20:30Z", "", None,
              "2022-03-01T10:20:30-02:30"]
    got = col_values(spark, parse_event_time, values)
    assert got == [
        dt.datetime(2022, 3, 1, 10, 20, 30), dt.datetime(2022, 3, 1, 3, 20, 30),
        dt.datetime(2022, 3, 1, 10, 20, 30), None, None, None, None, None,
        dt.datetime(2022, 3, 1, 12, 50, 30),
    ]


def test_video_id_from_url(spark):
    values = ["https://a.example/watch?v=ab%2Dc&t=1", "https://a.example/watch?v=&v=z",
              "https://a.example/abc", "https://a.example/abc/", "https://a.example/shorts/x1?si=2#t",
              "https://a.example/watch?feature=share&v=q+r", None]
    assert col_values(spark, video_id_from_url, values) == ["ab-c", "z", "abc", "", "x1", "q r", None]


def test_argmax_and_padding(spark):
    scores = col_values(spark, argmax, [[1.0, 3.0, 3.0], [], [None, None], [2.0, None, 5.0]], "v ARRAY<DOUBLE>")
    assert scores == [1, None, None, 2]
    padded = col_values(spark, lambda c: pad_ids(c, 4), [[7, 8], [1, 2, 3, 4, 5], []], "v ARRAY<INT>")
    assert padded == [[0, 0, 7, 8], [2, 3, 4, 5], [0, 0, 0, 0]]


def test_sentiment_names(spark):
    got = col_values(spark, sentiment_name, [0, 1, 2, 7, None], "v INT")
    assert got == ["CLEAN", "OFFENSIVE", "HATE", None, None]


def test_decode_is_type_strict(spark):
    # Made-up topic values: valid, wrong types, truncated, not an object, bad UTF-8.
    values = [b'{"author": "a", "label": 1, "clean_comment": "x"}', b'{"author": 5, "label": "1"}',
              b'{"author": "a", "lab', b'[1, 2]', b'\xff\xfe{}', None, b'{"label": 1.0}']
    raw = spark.createDataFrame(
        [(None, v, "t", 0, i, dt.datetime(2022, 1, 1), 0) for i, v in enumerate(values)],
        "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, timestampType INT",
    )
    rows = {r.offset: r for r in M.scored_records(raw).collect()}
    assert (rows[0].author, rows[0].label, rows[0].malformed) == ("a", 1, False)
    assert (rows[1].author, rows[1].label, rows[1].malformed) == (None, None, False)
    assert all(rows[i].malformed for i in (2, 3, 4, 5))
    assert rows[6].label is None and not rows[6].malformed


def test_sentiment_counts_rejects(spark):
    decoded = spark.createDataFrame(
        [(i, l, False) for i, l in enumerate([1, 2, 7, None, 0, 2])],
        "offset INT, label INT, malformed BOOLEAN",
    ).withColumn("author", F.lit("u"))
    counts, rejects = R.sentiment_counts(decoded)
    assert sorted(tuple(r) for r in counts.collect()) == [("CLEAN", 1), ("HATE", 2), ("OFFENSIVE", 1)]
    assert rejects.count() == 2


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    ranked = global_row_number(df.repartition(7), [F.col("k").desc(), F.col("id")], "rank")
    got = [(r.k, r.id) for r in ranked.orderBy("rank").collect()]
    want = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert got == want
    assert [r.rank for r in ranked.orderBy("rank").collect()] == list(range(1, 2001))


def test_merge_and_span(spark):
    rows = [("train", "a", 0, 1, "a b", "anh"), ("dev", "a", 0, 1, "a b", "anh"),
            ("test", "b", 2, 3, "a b", None), ("test", "b", 2, 3, "a b", None), ("train", "b", 5, 2, "x", "bạn")]
    examples = spark.createDataFrame(rows, "sheet STRING, abb STRING, start_index INT, end_index INT, cmt STRING, origin STRING")
    merged = S.merge_sense_examples(examples)
    assert sorted(r.copies for r in merged.collect()) == [1, 2, 2]
    spans = {(r.abb, r.start_index): (r.positions, r.width) for r in S.span_mask(merged).collect()}
    assert spans == {("a", 0): ([0], 8000), ("b", 2): ([2], 8000), ("b", 5): ([], 8000)}


def test_find_occurrences_and_splice(spark):
    terms = spark.createDataFrame([("a",), ("b",), ("c ",), ("a",)], "abb STRING")
    texts = spark.createDataFrame([(1, "a b a"), (2, "xa c  a"), (3, None)], "id INT, t STRING")
    found = sorted(tuple(r) for r in S.find_ambiguous_terms(texts, "id", "t", terms).collect())
    assert found == [(1, "a", 0, 1), (1, "a", 4, 5), (1, "b", 2, 3), (2, "a", 6, 7), (2, "c ", 3, 5)]
    spans = spark.createDataFrame(
        [("a b", [(0, 1, "anh"), (2, 3, "bạn")])],
        "t STRING, spans ARRAY<STRUCT<start_index:INT,end_index:INT,meaning:STRING>>",
    )
    assert spans.select(S.splice(F.col("t"), F.col("spans")).alias("o")).first().o == "anh bạn"


def test_rule_warnings(spark):
    # Made-up dictionary rows covering each warning.
    rows = [("token", 1, "hok", "ko"), ("token", 2, "ko", "không"), ("token", 3, "X", "y"),
            ("emoticon", 1, ":/", "😕"), ("phrase", 1, "24/7", "cả ngày"), ("phrase", 2, " t/g ", "thời gian"),
            ("emoji_word", 1, "✨", None)]
    df = spark.createDataFrame(rows, "dictionary STRING, priority INT, source_text STRING, target_text STRING")
    rules = RuleSet.from_pairs(token=[("hok", "ko"), ("ko", "không"), ("X", "y")])
    out = {(r.dictionary, r.priority): r for r in flag_rules(df, rules).collect()}
    assert out[("token", 1)].resolved_target == "không"
    assert out[("token", 3)].warning == "upper_case"
    assert out[("emoticon", 1)].warning == "breaks_links"
    assert out[("phrase", 1)].warning == "unmatchable"
    assert out[("phrase", 2)].warning == "edge_space"
    assert out[("emoji_word", 1)].warning == "null_target"


def test_hash_buckets_match_spark(spark):
    from modsift.functions.lookup import HashedLookup, spark_xxhash64

    keys = ["hay", "quá", "học_sinh", "", "😀x", "a b", "x" * 100, "ñ"]
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    assert [r.h for r in df.select(F.xxhash64("k").alias("h")).collect()] == [spark_xxhash64(k) for k in keys]
    lookup = HashedLookup({k: i for i, k in enumerate(keys)}, "int", bucket_size=2)
    got = [r.v for r in df.select(lookup.get(F.col("k")).alias("v")).collect()]
    assert got == list(range(len(keys)))
    missing = spark.createDataFrame([("nope",), (None,)], "k STRING").select(lookup.get(F.col("k")).alias("v"))
    assert [r.v for r in missing.collect()] == [None, None]


def test_feed_time_text_is_utc_in_any_session_zone(spark):
    rows = [("t", 0, 0, "u", "2022-03-01T10:20:30+07:00", "r", "c", 1)]
    decoded = spark.createDataFrame(
        rows, "topic STRING, `partition` INT, `offset` BIGINT, author STRING, datetime STRING, "
              "raw_comment STRING, clean_comment STRING, label INT",
    ).withColumn("malformed", F.lit(False))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Ho_Chi_Minh", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            value = M.encode_feed_value(M.feed_rows(decoded)).first().value
            assert '"timestamp":"2022-03-01T03:20:30.000Z"' in value
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
