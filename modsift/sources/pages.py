"""Landed comment pages: flatten, ingest and merge into a comment table.

A page is one API response holding an array of top-level comments. Pages are
flattened with ``posexplode`` (a narrow, per-row operation). The merged
comment table keeps each comment id as last fetched, chosen with ``max_by``
over a sortable fetch key, so a hot video never has to be sorted as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modsift.functions.timeparse import parse_event_time
from modsift.functions.urls import video_id_from_url
from modsift.sources.messages import with_json

SNIPPET = "item.snippet.topLevelComment.snippet"


def page_items(pages: DataFrame) -> DataFrame:
    """One row per non-null element of ``items`` with its 0-based position."""
    exploded = pages.select(
        "page_id", "video_url", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    )
    return exploded.where(F.col("item").isNotNull()).withColumn("item_pos", F.col("item_pos").cast("int"))


def flatten_comment_pages(pages: DataFrame) -> DataFrame:
    return page_items(pages).select(
        "page_id", "item_pos",
        F.col(f"{SNIPPET}.updatedAt").alias("datetime"),
        F.col(f"{SNIPPET}.authorDisplayName").alias("author"),
        F.col(f"{SNIPPET}.authorChannelUrl").alias("authorUrl"),
        F.col(f"{SNIPPET}.textDisplay").alias("comment"),
    )


def comment_rows(pages: DataFrame) -> DataFrame:
    """Flat comment rows with video ids and the parsed edit time."""
    return page_items(pages).select(
        "page_id", "item_pos",
        F.col("item.id").alias("comment_id"),
        F.col("item.snippet.videoId").alias("video_id"),
        video_id_from_url(F.col("video_url")).alias("url_video_id"),
        F.col(f"{SNIPPET}.authorDisplayName").alias("user"),
        F.col(f"{SNIPPET}.authorChannelUrl").alias("author_url"),
        F.col(f"{SNIPPET}.textDisplay").alias("comment"),
        F.col(f"{SNIPPET}.updatedAt").alias("datetime"),
        parse_event_time(F.col(f"{SNIPPET}.updatedAt")).alias("timestamp"),
        "fetched_at",
    )


def ingest_comment_pages(pages: DataFrame, output_path: str | None = None) -> DataFrame:
    """Flatten landed pages into the comment table; write it when a new path is given."""
    rows = comment_rows(pages)
    if output_path:
        rows.write.parquet(output_path)
        return rows.sparkSession.read.parquet(output_path)
    return rows


UPSERT_COLUMNS = [
    "comment_id", "video_id", "user", "author_url", "comment", "datetime",
    "timestamp", "fetched_at", "page_id",
]


def _latest_versions(rows: DataFrame) -> DataFrame:
    """One row per comment id: the version from the latest fetch (ties: the
    larger page id, then the last position), plus how many elements carry it."""
    version = F.struct(*[F.col(c) for c in UPSERT_COLUMNS if c != "comment_id"])
    fetch_key = F.struct("fetched_at", "page_id", "item_pos")
    return (
        rows.groupBy("comment_id")
        .agg(F.max_by(version, fetch_key).alias("v"), F.count(F.lit(1)).alias("fetch_count"))
        .select("comment_id", "v.*", "fetch_count")
    )


# What names one fetch of a page.
PAGE_KEY = ["page_id", "fetched_at"]


def unmerged_pages(pages: DataFrame, merged: DataFrame) -> DataFrame:
    """The pages whose fetch is not among the ``merged`` page keys."""
    same = pages["page_id"].eqNullSafe(merged["page_id"]) & pages["fetched_at"].eqNullSafe(merged["fetched_at"])
    return pages.join(merged, same, "left_anti")


def upsert_comments(pages: DataFrame, table: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge pages into a comment table keyed by comment id.

    Returns ``(table, rejects)``: rejects are elements without an id. Rows of an
    existing ``table`` take part as earlier fetches, and fetch counts add up, so
    ``pages`` must hold only fetches that are new to it (``unmerged_pages``).
    """
    rows = comment_rows(pages)
    rejects = rows.where(F.col("comment_id").isNull())
    fresh = _latest_versions(rows.where(F.col("comment_id").isNotNull()))
    if table is None:
        return fresh, rejects
    version = F.struct("fetched_at", "page_id", *[
        c for c in UPSERT_COLUMNS if c not in ("comment_id", "fetched_at", "page_id")])
    merged = table.unionByName(fresh).groupBy("comment_id").agg(
        F.max_by(version, F.struct("fetched_at", "page_id")).alias("v"), F.sum("fetch_count").alias("fetch_count"))
    return merged.select(*[
        "comment_id" if c == "comment_id" else f"v.{c}" for c in UPSERT_COLUMNS], "fetch_count"), rejects


def video_comment_summary(pages: DataFrame) -> DataFrame:
    comments, _ = upsert_comments(pages)
    per_video = comments.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("user").alias("authors"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    fetched = (
        page_items(pages).select(F.col("item.snippet.videoId").alias("video_id"), "page_id")
        .where(F.col("video_id").isNotNull())
        .groupBy("video_id").agg(F.count_distinct("page_id").alias("pages"))
    )
    return per_video.join(fetched, "video_id", "left").select(
        "video_id", "comments", "authors", "first_time", "last_time",
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
    )


def latest_comments_per_video(pages: DataFrame, n: int = 20) -> DataFrame:
    """The newest n comments of each video.

    ``row_number() <= n`` over a per-video window lets Spark insert a
    group-limit before the shuffle, so each map task forwards at most n rows
    per video, even for the hottest video.
    """
    comments, _ = upsert_comments(pages)
    order = Window.partitionBy("video_id").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("comment_id").asc()
    )
    return (
        comments.where(F.col("video_id").isNotNull())
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("video_id", "rank", "comment_id", "user", "timestamp", "comment")
    )


def page_video_ids(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "video_url", video_id_from_url(F.col("video_url")).alias("video_id"))


def comment_edit_history(pages: DataFrame) -> DataFrame:
    """Every wording that a comment had over its fetches, with the time it was seen.

    A version is a run of fetches with the same text, so a text that is changed and
    changed back gives three. Pages given twice count once.
    """
    order = ["fetched_at", "page_id", "item_pos"]
    by_fetch = Window.partitionBy("comment_id").orderBy(*order)
    fetches = (
        comment_rows(pages).where(F.col("comment_id").isNotNull())
        .select("comment_id", "user", "comment", "datetime", *order)
        .repartition("comment_id").dropDuplicates(["comment_id", *order])
        .withColumn("_same", F.col("comment").eqNullSafe(F.lag("comment").over(by_fetch)) & (F.row_number().over(by_fetch) > 1))
        .withColumn("version", F.count_if(~F.col("_same")).over(by_fetch).cast("int"))
    )
    versions = fetches.groupBy("comment_id", "version").agg(
        F.min_by(F.struct("user", "comment", "datetime", "fetched_at"), F.struct(*order)).alias("first"),
        F.count("*").alias("fetches"))
    following = Window.partitionBy("comment_id").orderBy("version")
    return versions.select(
        "comment_id", "version", "first.user", "first.comment", "first.datetime",
        F.col("first.fetched_at").alias("valid_from"), F.lead("first.fetched_at").over(following).alias("valid_to"), "fetches")


# Landed API responses. One file holds one JSON document, or several with a
# record separator (U+001E, which JSON texts can't contain) between them.
DOCUMENT_SEPARATOR = "\x1e"

PAGE_DOCUMENT_SCHEMA = (
    "page_id BIGINT, video_url STRING, fetched_at STRING, nextPageToken STRING, items ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<videoId: STRING, topLevelComment: STRUCT<snippet: STRUCT<authorDisplayName: STRING, "
    "authorChannelUrl: STRING, textDisplay: STRING, updatedAt: STRING>>>>>"
)


def read_page_documents(spark: SparkSession, path: str) -> DataFrame:
    """Distinct documents as ``value`` with their digest ``document``."""
    texts = spark.read.option("lineSep", DOCUMENT_SEPARATOR).text(path).where(F.length(F.trim("value")) > 0)
    return texts.select(F.sha2(F.col("value").cast("binary"), 256).alias("document"), "value").dropDuplicates(["document"])


def page_document_comments(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(comments, unreadable)``: one row per comment, and the documents that are
    not one complete JSON object. A missing field reads as null."""
    parsed = with_json(documents)
    page = parsed.where(F.col("_keys").isNotNull()).select(F.from_json("_text", PAGE_DOCUMENT_SCHEMA).alias("page"))
    comments = page.select("page.*", F.posexplode("page.items").alias("item_pos", "item")).where("item IS NOT NULL").select(
        "page_id", "item_pos", F.col("item.id").alias("comment_id"), F.col("item.snippet.videoId").alias("video_id"),
        F.col(f"{SNIPPET}.authorDisplayName").alias("user"), F.col(f"{SNIPPET}.authorChannelUrl").alias("author_url"),
        F.col(f"{SNIPPET}.textDisplay").alias("comment"), F.col(f"{SNIPPET}.updatedAt").alias("datetime"),
        F.try_to_timestamp("fetched_at").alias("fetched_at"), F.col("nextPageToken").alias("next_page_token"))
    return comments, parsed.where(F.col("_keys").isNull()).select("document", "value")
