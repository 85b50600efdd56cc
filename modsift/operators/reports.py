"""Counts, leaderboards and feeds over scored records and the result topic.

All aggregates group on low-cardinality keys (label, user, video, second) and
use Spark's partial aggregation, so a hot user or video is pre-combined on
every map task before the shuffle. Top-k reports sort with ``limit`` (a
per-partition top-k merged once), never a global window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.functions.labels import SENTIMENTS, sentiment_name
from modsift.functions.text import tokens
from modsift.functions.timeparse import format_event_time, parse_event_time
from modsift.sources.messages import well_formed

CLASS_LABELS = [0, 1, 2]


def rank_rows(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number the rows of an already bounded result (a top-k) from 1."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def label_sentiment(decoded: DataFrame) -> DataFrame:
    return well_formed(decoded).select(
        "partition", "offset", "label", sentiment_name(F.col("label")).alias("sentiment")
    )


def counted_records(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed records split into those with a class label and rejects."""
    ok = well_formed(decoded)
    in_class = F.col("label").isin(CLASS_LABELS)
    return ok.where(in_class), ok.where(~in_class | F.col("label").isNull())


def sentiment_counts(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count per class label, named after grouping; returns (counts, rejects)."""
    counted, rejects = counted_records(decoded)
    counts = (
        counted.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
        .select(sentiment_name(F.col("label")).alias("sentiment"), "count")
    )
    return counts, rejects


def dashboard_totals(decoded: DataFrame) -> DataFrame:
    """Total, clean, offensive and hate counts from one aggregate."""
    counted, _ = counted_records(decoded)
    agg = counted.agg(
        F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("offensive"),
        F.count_if(F.col("label") == 2).alias("hate"),
    )
    return agg.select(
        (F.col("clean") + F.col("offensive") + F.col("hate")).alias("total"),
        "clean", "offensive", "hate",
    )


def sentiment_shares(decoded: DataFrame) -> DataFrame:
    """Each class's count and share of the total; share null when total is 0."""
    totals = dashboard_totals(decoded)
    stacked = totals.select(
        "total",
        F.explode(F.array(
            F.struct(F.lit(SENTIMENTS[0]).alias("sentiment"), F.col("clean").alias("count")),
            F.struct(F.lit(SENTIMENTS[1]).alias("sentiment"), F.col("offensive").alias("count")),
            F.struct(F.lit(SENTIMENTS[2]).alias("sentiment"), F.col("hate").alias("count")),
        )).alias("s"),
    )
    return stacked.select(
        "s.sentiment", "s.count",
        F.try_divide(F.col("s.count").cast("double"), F.col("total").cast("double")).alias("share"),
    )


def offender_counts(decoded: DataFrame) -> DataFrame:
    """Per user (author, exact; null authors form one group), the number of
    records labelled 1 or 2."""
    return (
        well_formed(decoded).where(F.col("label").isin(1, 2))
        .groupBy(F.col("author").alias("user"))
        .agg(F.count(F.lit(1)).alias("most_hate_speech"))
    )


def offender_order() -> list:
    return [F.col("most_hate_speech").desc(), F.col("user").asc_nulls_last()]


def top_offenders(decoded: DataFrame, k: int = 10) -> DataFrame:
    top = offender_counts(decoded).orderBy(*offender_order()).limit(k)
    return rank_rows(top, offender_order()).select("rank", "user", "most_hate_speech")


def user_sentiment_profile(decoded: DataFrame) -> DataFrame:
    counted, _ = counted_records(decoded)
    ts = parse_event_time(F.col("datetime"))
    return counted.groupBy(F.col("author").alias("user")).agg(
        F.count_if(F.col("label") == 0).alias("clean"),
        F.count_if(F.col("label") == 1).alias("offensive"),
        F.count_if(F.col("label") == 2).alias("hate"),
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
    )


def flagged_comments(decoded: DataFrame) -> DataFrame:
    return well_formed(decoded).where(F.col("label").isin(1, 2)).select(
        "partition", "offset", F.col("author").alias("user"), "clean_comment", "label"
    )


def token_length_histogram(corpus: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent token counts of the training texts."""
    lengths = (
        corpus.where((F.col("split") == "train") & F.col("free_text").isNotNull())
        .select(F.size(tokens("free_text")).cast("int").alias("length"))
    )
    order = [F.col("rows").desc(), F.col("length").asc()]
    top = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(k)
    return rank_rows(top, order).select("length", "rows", "rank")


def split_sizes(corpus: DataFrame) -> DataFrame:
    return corpus.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label_id").alias("labelled"),
        F.count("free_text").alias("with_text"),
    )


def arrival_throughput(arrivals: DataFrame) -> DataFrame:
    """Arrivals per relay run and second; the two copies of a run's log count once."""
    distinct = arrivals.select("session_id", "row_index", "time").dropDuplicates()
    second = F.timestamp_seconds(F.floor(F.col("time")))
    return distinct.groupBy("session_id", second.alias("second")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def format_feed_times(results: DataFrame) -> DataFrame:
    """Display time of every record holding a string ``timestamp`` key,
    whatever its number of keys."""
    return results.where(F.col("any_time_text").isNotNull()).select(
        "partition", "offset", format_event_time(F.col("any_time_text")).alias("time_text")
    )


def dashboard_totals_from_results(results: DataFrame) -> DataFrame:
    """Latest running count per sentiment in each partition (one stream run)."""
    counts = results.where(
        (F.col("kind") == "count") & F.col("count").isNotNull()
        & F.col("sentiment").isin(SENTIMENTS)
    )
    latest = counts.groupBy("partition").agg(*[
        F.max_by(F.when(F.col("sentiment") == s, F.col("count")),
                 F.when(F.col("sentiment") == s, F.col("offset"))).alias(s.lower())
        for s in SENTIMENTS
    ])
    partitions = results.select("partition").distinct()
    filled = partitions.join(latest, "partition", "left").select(
        "partition", *[F.coalesce(F.col(s.lower()), F.lit(0)).cast("bigint").alias(s.lower())
                       for s in SENTIMENTS]
    )
    return filled.select(
        "partition",
        (F.col("clean") + F.col("offensive") + F.col("hate")).alias("total"),
        "clean", "offensive", "hate",
    )


def feed_order() -> list:
    return [F.col("broker_time").desc(), F.col("partition").asc(), F.col("offset").desc()]


def recent_feed(results: DataFrame, k: int = 50) -> DataFrame:
    feed = results.where(F.col("kind") == "feed")
    top = feed.orderBy(*feed_order()).limit(k)
    return rank_rows(top, feed_order()).select(
        "rank", "partition", "offset", "user", "time_text", "raw_comment",
        sentiment_name(F.col("label")).alias("sentiment"),
    )


def relay_feed_records(results: DataFrame) -> DataFrame:
    """Feed rows of the result topic with display time and arrival time."""
    return results.where(F.col("kind") == "feed").select(
        "partition", "offset", "user",
        format_event_time(F.col("time_text")).alias("time_text"),
        "raw_comment", "clean_comment", "label", F.col("broker_time").alias("arrival"),
    )
