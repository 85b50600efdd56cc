"""Streams over landed topic files equal the batch results, across a restart."""

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from modsift.operators import reports as R
from modsift.sources import messages as M
from modsift.sources.tables import read_table
from modsift.streaming import jobs as S


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The scored topic split into two landed files; the second also replays
    some records of the first."""
    raw = read_table(spark, sf001, "scored_messages")
    folder = tempfile.mkdtemp(prefix="landing-")
    first = raw.where(F.col("partition") % 2 == 0)
    second = raw.where(F.col("partition") % 2 == 1).unionByName(first.limit(50))
    return raw, folder, first, second


def land(df, folder, name):
    """Write one Parquet file straight into the landing folder."""
    os.makedirs(folder, exist_ok=True)
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
    part = [f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, "t", part), os.path.join(folder, f"{name}.parquet"))


def run_twice(spark, landing, start):
    raw, folder, first, second = landing
    topic_dir = tempfile.mkdtemp(prefix="topic-")
    paths = S.StreamPaths(output=os.path.join(topic_dir, "out"), checkpoint=os.path.join(topic_dir, "cp"))
    src_dir = os.path.join(topic_dir, "scored_messages.parquet")
    land(first, src_dir, "part1")
    start(S.read_table_stream(spark, topic_dir, "scored_messages"), paths)
    land(second, src_dir, "part2")
    start(S.read_table_stream(spark, topic_dir, "scored_messages"), paths)
    return raw, paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_stream_equals_batch_after_restart(spark, landing):
    raw, paths = run_twice(spark, landing, S.start_labelled_feed)
    got = S.labelled_feed_table(spark, paths)
    want = M.feed_rows(M.scored_records(raw)).drop("topic")
    assert rows(got) == rows(want.select(*got.columns))
    rejects = spark.read.parquet(paths.sink("rejects"))
    assert rejects.count() == M.scored_records(raw).where("malformed").count()


def test_count_stream_equals_batch_after_restart(spark, landing):
    raw, paths = run_twice(spark, landing, S.start_sentiment_counts)
    got = S.latest_snapshot(spark, paths.sink("counts"), S.COUNTS_SCHEMA)
    want, _ = R.sentiment_counts(M.scored_records(raw))
    assert rows(got) == rows(want)


def test_offender_stream_equals_batch_after_restart(spark, landing):
    raw, paths = run_twice(spark, landing, S.start_offender_board)
    got = S.latest_snapshot(spark, paths.sink("offenders"), S.BOARD_SCHEMA)
    counts = R.offender_counts(M.scored_records(raw))
    assert got.count() == counts.count()
    top = R.top_offenders(M.scored_records(raw), k=10)
    got_top = got.where("rank <= 10").select("rank", "user", "most_hate_speech")
    assert rows(got_top) == rows(top)
    ranks = [r.rank for r in got.select("rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_clean_comment_stream_equals_batch(spark, sf001):
    from modsift.sources.rules import read_rules

    rules = read_rules(spark, sf001)
    pages = read_table(spark, sf001, "comment_pages")
    topic_dir = tempfile.mkdtemp(prefix="pages-")
    src = os.path.join(topic_dir, "comment_pages.parquet")
    land(pages.where(F.col("page_id") % 2 == 0), src, "part1")
    paths = S.StreamPaths(os.path.join(topic_dir, "out"), os.path.join(topic_dir, "cp"))
    S.start_clean_comments(S.read_table_stream(spark, topic_dir, "comment_pages"), rules, paths)
    land(pages.where(F.col("page_id") % 2 != 0), src, "part2")
    S.start_clean_comments(S.read_table_stream(spark, topic_dir, "comment_pages"), rules, paths)
    got = S.read_sink(spark, paths.sink("cleaned"), S.CLEAN_SCHEMA)
    want = S.clean_page_comments(pages, rules)
    assert rows(got) == rows(want.select(*got.columns))


def item_count(pages):
    from modsift.sources import pages as P

    return P.page_items(pages).count()


def test_offender_updates_equal_complete_board(spark, landing):
    raw, paths = run_twice(spark, landing, S.start_offender_updates)
    got = S.offender_board_from_updates(spark, paths.sink("offender_updates"))
    _, complete_paths = run_twice(spark, landing, S.start_offender_board)
    want = S.latest_snapshot(spark, complete_paths.sink("offenders"), S.BOARD_SCHEMA)
    assert rows(got.select("user", "most_hate_speech", "rank")) == rows(want.select("user", "most_hate_speech", "rank"))


def test_result_topic_after_restart(spark, landing):
    raw, paths = run_twice(spark, landing, S.start_result_topic)
    published = S.published_results(spark, paths)
    records = M.scored_records(raw)
    columns = ["user", "timestamp", "raw_comment", "clean_comment", "label"]
    assert rows(published.where("kind = 'feed'").select(*columns)) == rows(M.feed_rows(records).select(*columns))
    counts, _ = R.sentiment_counts(records)
    assert rows(published.where("kind = 'count'").select("sentiment", "count")) == rows(counts.select("sentiment", "count"))
    keys = [len(json.loads(r.value)) for r in spark.read.parquet(paths.sink("topic")).select("value").collect()]
    assert set(keys) == {2, 5}
    assert spark.read.parquet(paths.sink("rejects")).count() == records.where("malformed").count()
