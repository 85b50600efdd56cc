"""Plan shape: row-wise steps stay in the JVM without shuffles, scans read
only the columns they need, and merging pages is idempotent."""

from pyspark.sql import functions as F
from modsift.operators.normalize import clean_comment_text
from modsift.sources import messages as M
from modsift.sources import pages as P
from modsift.sources.rules import read_rules
from modsift.sources.tables import read_table
from modsift.plans import comment_pages, corpus_text, topic_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_chain_is_jvm_only_and_shuffle_free(spark, sf001):
    rules = read_rules(spark, sf001)
    corpus = read_table(spark, sf001, "labelled_corpus")
    plan = plan_text(corpus.select(clean_comment_text(F.col("free_text"), rules).alias("t")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_counts_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(topic_reports.sentiment_counts(spark, sf001))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_upsert_is_idempotent_and_keeps_latest(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "comment_pages")
    first = comment_pages.merge_pages(pages, str(tmp_path / "store"))
    before = sorted(map(tuple, first.collect()))
    again = comment_pages.merge_pages(pages, str(tmp_path / "store"))
    assert sorted(map(tuple, again.collect())) == before
    assert first.count() == first.select("comment_id").distinct().count()
    elements = P.comment_rows(pages).where(F.col("comment_id").isNotNull())
    assert first.agg(F.sum("fetch_count")).first()[0] == elements.count()


def test_merging_overlapping_pages_equals_merging_all_at_once(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "comment_pages")
    part = F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(3))
    for chosen in ((0, 1), (1, 2), (0,)):
        merged = comment_pages.merge_pages(pages.where(part.isin(*chosen)), str(tmp_path / "store"))
    whole, rejects = P.upsert_comments(pages)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert spark.read.parquet(str(tmp_path / "store" / "rejects")).count() == rejects.count()


def test_rejects_are_written(spark, sf001, tmp_path):
    corpus = read_table(spark, sf001, "labelled_corpus")
    kept = corpus_text.read_labelled_corpus(spark, sf001, str(tmp_path / "corpus"))
    rejects = spark.read.parquet(str(tmp_path / "corpus"))
    assert rejects.count() == corpus.count() - kept.count() > 0
    counts = topic_reports.sentiment_counts(spark, sf001, str(tmp_path / "topic"))
    left = spark.read.parquet(str(tmp_path / "topic"))
    records = M.well_formed(M.scored_records(read_table(spark, sf001, "scored_messages")))
    assert left.where("label IN (0, 1, 2)").count() == 0
    assert left.where("label = 7").count() == records.where("label = 7").count() > 0
    assert counts.agg(F.sum("count")).first()[0] == records.where("label IN (0, 1, 2)").count()
