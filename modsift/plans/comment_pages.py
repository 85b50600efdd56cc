"""Jobs over landed comment pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.sources import pages as P
from modsift.sources.tables import read_table
from modsift.session import scratch_path
from modsift.streaming.jobs import batch_ids


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comment_pages")


def flatten_comment_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.flatten_comment_pages(_pages(spark, base_dir))


def ingest_comment_pages(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Flatten the pages and write the flat comment table (to the work folder
    unless a path is given); returns the written table."""
    path = output_path or scratch_path(spark, "comments")
    return P.ingest_comment_pages(_pages(spark, base_dir), path)


def merge_pages(pages: DataFrame, store: str) -> DataFrame:
    """Merge pages into the comment table kept in the folder ``store``.

    Each merge writes the table anew as the next ``comments/batch=<n>``, the
    elements without an id under ``rejects``, and last the keys of the merged
    pages under ``merged_pages``, which makes the merge count. Pages merged
    before are left out, so a repeated or broken-off run changes nothing.
    """
    spark = pages.sparkSession
    done = batch_ids(spark, f"{store}/merged_pages")
    table = None
    if done:
        table = spark.read.parquet(f"{store}/comments/batch={max(done)}")
        pages = P.unmerged_pages(pages, spark.read.parquet(f"{store}/merged_pages").select(*P.PAGE_KEY))
        if pages.isEmpty():
            return table
    tried = [i for part in ("rejects", "comments", "merged_pages")
             for i in batch_ids(spark, f"{store}/{part}", finished=False)]
    batch = f"batch={max(tried, default=-1) + 1}"
    comments, rejects = P.upsert_comments(pages, table)
    rejects.write.parquet(f"{store}/rejects/{batch}")
    comments.write.parquet(f"{store}/comments/{batch}")
    pages.select(*P.PAGE_KEY).distinct().write.parquet(f"{store}/merged_pages/{batch}")
    return spark.read.parquet(f"{store}/comments/{batch}")


def upsert_comments(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge the landed pages into a stored comment table (a new one in the work
    folder unless ``store`` names one) and return the table."""
    return merge_pages(_pages(spark, base_dir), store or scratch_path(spark, "comment-store"))


def comment_edit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.comment_edit_history(_pages(spark, base_dir))


def load_page_documents(spark: SparkSession, documents: str, store: str) -> DataFrame:
    """Append the comments of landed JSON documents to the table in ``store``.

    Each load writes ``comments/batch=<n>``, unreadable documents with their text
    to ``quarantine``, and last the digests of all documents to ``loaded``, which
    makes the load count. Documents loaded before are left out, so a repeated or
    broken-off load adds nothing twice.
    """
    found, done = P.read_page_documents(spark, documents), batch_ids(spark, f"{store}/loaded")
    if done:
        known = spark.read.parquet(*[f"{store}/loaded/batch={i}" for i in done])
        found = found.join(known, "document", "left_anti")
    tried = [i for part in ("quarantine", "comments", "loaded")
             for i in batch_ids(spark, f"{store}/{part}", finished=False)]
    number = max(tried, default=-1) + 1
    if not done or not found.isEmpty():
        comments, unreadable = P.page_document_comments(found)
        comments.write.parquet(f"{store}/comments/batch={number}")
        unreadable.write.parquet(f"{store}/quarantine/batch={number}")
        found.select("document").write.parquet(f"{store}/loaded/batch={number}")
        done = [*done, number]
    return spark.read.parquet(*[f"{store}/comments/batch={i}" for i in done])


def video_id_from_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.page_video_ids(_pages(spark, base_dir))


def video_comment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.video_comment_summary(_pages(spark, base_dir))


def latest_comments_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_comments_per_video(_pages(spark, base_dir), n=20)


# Reference SQL (DuckDB): the first non-blank v parameter, '+' as space and
# percent-decoded, else the text after the last '/' of the path.
VIDEO_ID_FROM_URL_SQL = r"""
WITH q AS (
    SELECT page_id, video_url,
           regexp_extract(video_url, '^[^?#]*\?([^#]*)', 1) AS query,
           regexp_extract(video_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS path
    FROM comment_pages
)
SELECT page_id, video_url,
       CASE WHEN video_url IS NOT NULL THEN coalesce(
           url_decode(replace(substr(list_filter(string_split(query, '&'),
               lambda p: split_part(p, '=', 1) = 'v' AND contains(p, '=') AND len(p) > 2)[1], 3), '+', ' ')),
           string_split(path, '/')[-1]) END AS video_id
FROM q
"""
