"""The moderation service goes on where it stopped."""

import json
import os
import shutil

from pyspark.sql import functions as F

from modsift.plans import service
from modsift.sources import pages as P
from modsift.sources.tables import read_table
from modsift.streaming import jobs as streams


def published(spark, root):
    rows = spark.read.parquet(f"{root}/scored_messages.parquet").select("partition", "offset", "value").collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    return [json.loads(r.value) for r in rows]


def test_comments_are_cleaned_once(spark, sf0001):
    models = service.scoring_models(spark, sf0001)
    comments = P.upsert_comments(read_table(spark, sf0001, "comment_pages"))[0]
    cleaned = service.full_clean(comments, "comment", models)
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert "kiki" not in plan                                  # a part of the cleaning chain
    assert cleaned.count() == comments.count()


def test_service_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "service")
    os.makedirs(f"{base}/comment_pages.parquet")
    for name in ("rewrite_rules", "ambiguous_terms", "sense_examples", "word_index", "labelled_corpus"):
        shutil.copy(f"{sf0001}/{name}.parquet", base)
    pages = read_table(spark, sf0001, "comment_pages")
    second = F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(2)) == 1

    pages.where(~second).coalesce(1).write.mode("append").parquet(f"{base}/comment_pages.parquet")
    service.moderation_service(spark, base, root)
    before = published(spark, root)
    assert len(before) == P.upsert_comments(pages.where(~second))[0].count()

    pages.where(second).coalesce(1).write.mode("append").parquet(f"{base}/comment_pages.parquet")
    counts = {r.sentiment: r["count"] for r in service.moderation_service(spark, base, root).collect()}
    after = published(spark, root)
    text = lambda rows: {(r["author"], r["datetime"], r["raw_comment"]) for r in rows}
    latest = P.upsert_comments(pages.where(~second))[0].union(P.upsert_comments(pages.where(second))[0])
    versions = latest.select("comment_id", "user", "datetime", "comment").distinct()
    assert len(after) == versions.count()
    assert text(after) == {(r.user, r.datetime, r.comment) for r in versions.collect()}
    assert sum(counts.values()) == len(after)
    feed = streams.labelled_feed_table(spark, streams.StreamPaths(f"{root}/feed/out", f"{root}/feed/checkpoint"))
    assert feed.count() == len(after)

    again = service.moderation_service(spark, base, root)
    assert {r.sentiment: r["count"] for r in again.collect()} == counts
    assert len(published(spark, root)) == len(after)
