"""Structured Streaming jobs: labelled feed, sentiment counts, offender board,
cleaned comments and the feed relay.

Each job reads a topic (Kafka, or landed Parquet files with the same
columns), removes landing replays with a stateful ``dropDuplicates`` on the
record key, and writes through a checkpoint so a stopped job resumes without
loss or repeats. Aggregating jobs run in complete mode and hand each snapshot
to ``foreachBatch``, which writes it under its batch id: a retried batch
overwrites its own folder, and readers take the newest finished snapshot.

Paths: every run gets its own folder under the session's shared work folder
unless explicit ``output`` and ``checkpoint`` paths are given; passing the
same paths again resumes the job. Jobs over a topic take a ``horizon`` that
bounds their state (see ``distinct_stream_records``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.timeparse import parse_event_time
from modsift.operators import reports as R
from modsift.operators.normalize import clean_comment_text
from modsift.operators.ranking import global_row_number
from modsift.session import scratch_path
from modsift.sources import messages as M
from modsift.sources import pages as P
from modsift.sources.rules import RuleSet, read_rules
from modsift.sources.tables import SCHEMAS, TOPIC_SCHEMA, table_path


@dataclass
class StreamPaths:
    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        base = scratch_path(spark, f"stream-{name}")
        return cls(output=f"{base}/out", checkpoint=f"{base}/checkpoint")

    def sink(self, part: str) -> str:
        return f"{self.output}/{part}"

    def check(self, part: str) -> str:
        return f"{self.checkpoint}/{part}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as a folder is streamed as it grows; a table stored as one
    file is picked out of its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """The same record layout read from a Kafka topic (needs the connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def distinct_stream_records(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Stateful removal of replayed records; state holds only the record key.

    Without a ``horizon`` every key is kept, which is exact for any replay
    but grows with the topic. With a horizon such as ``"7 days"`` the state
    is bounded by a watermark on the broker time: copies replayed within the
    horizon still collapse, and records arriving more than the horizon behind
    the newest broker time are treated as late by Spark.
    """
    records = stream.select(*M.RECORD_KEY, "timestamp", "value")
    if horizon is None:
        return records.dropDuplicates(M.RECORD_KEY)
    return records.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(M.RECORD_KEY)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def batch_ids(spark: SparkSession, path: str, finished: bool = True) -> list[int]:
    """Ids of the ``batch=<id>`` folders under a path, by default only of those
    that were written to the end."""
    if not _is_dir(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith("batch=") and (not finished or fs.exists(done)):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def latest_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete snapshot written by a snapshot sink; only that
    batch's folder is read, however many micro-batches ran before it."""
    ids = batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={max(ids)}")


def _snapshot_writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


# --- labelled feed ---------------------------------------------------------

FEED_SCHEMA = (
    "`partition` INT, `offset` BIGINT, user STRING, `timestamp` TIMESTAMP, "
    "raw_comment STRING, clean_comment STRING, label INT"
)


def start_labelled_feed(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                        horizon: str | None = None):
    """Decode scored records and append feed rows (typed columns plus the
    JSON message value) to the feed sink; malformed records go to rejects."""
    decoded = M.decode_scored(distinct_stream_records(source, horizon))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        M.encode_feed_value(M.feed_rows(batch)).write.mode("overwrite").parquet(
            f"{paths.sink('feed')}/batch={batch_id}")
        batch.where(F.col("malformed")).write.mode("overwrite").parquet(
            f"{paths.sink('rejects')}/batch={batch_id}")
        batch.unpersist()

    return _run(
        decoded.writeStream.foreachBatch(write)
        .option("checkpointLocation", paths.check("feed")),
        available_now,
    )


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows appended by a sink (empty when no batch has run yet)."""
    if not _is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def labelled_feed_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_sink(spark, paths.sink("feed"), FEED_SCHEMA)


def stream_labelled_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "feed")
    start_labelled_feed(read_table_stream(spark, base_dir, "scored_messages"), paths)
    return labelled_feed_table(spark, paths)


# --- sentiment counts --------------------------------------------------------

COUNTS_SCHEMA = "sentiment STRING, count BIGINT"


def start_sentiment_counts(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                           horizon: str | None = None):
    """All-time counts per class label in checkpointed state, re-emitted whole
    each micro-batch; records without a class label go to rejects."""
    decoded = M.decode_scored(distinct_stream_records(source, horizon))
    counted = decoded.where(~F.col("malformed") & F.col("label").isin(R.CLASS_LABELS))
    rejected = decoded.where(
        F.col("malformed") | F.col("label").isNull() | ~F.col("label").isin(R.CLASS_LABELS)
    )
    counts = counted.groupBy("label").agg(F.count(F.lit(1)).alias("count"))

    def named(batch: DataFrame) -> DataFrame:
        return batch.select(R.sentiment_name(F.col("label")).alias("sentiment"), "count")

    q1 = _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(paths.sink("counts"), named))
        .option("checkpointLocation", paths.check("counts")),
        available_now,
    )
    q2 = _run(
        rejected.writeStream.format("parquet").option("path", paths.sink("rejects"))
        .option("checkpointLocation", paths.check("rejects")),
        available_now,
    )
    return q1, q2


def stream_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "counts")
    start_sentiment_counts(read_table_stream(spark, base_dir, "scored_messages"), paths)
    return latest_snapshot(spark, paths.sink("counts"), COUNTS_SCHEMA)


# --- offender board ----------------------------------------------------------

BOARD_SCHEMA = "user STRING, most_hate_speech BIGINT, rank INT"


def _rank_board(batch: DataFrame) -> DataFrame:
    ranked = global_row_number(batch, R.offender_order(), "rank")
    return ranked.select("user", "most_hate_speech", F.col("rank").cast("int").alias("rank"))


def start_offender_board(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                         horizon: str | None = None):
    """Running count of offensive or hateful records per user, kept in state;
    each snapshot is ranked (distributed, no single-task window) and written
    to its own sink."""
    decoded = M.decode_scored(distinct_stream_records(source, horizon))
    counts = R.offender_counts(decoded)
    return _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(paths.sink("offenders"), _rank_board))
        .option("checkpointLocation", paths.check("offenders")),
        available_now,
    )


def stream_offender_board(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "offenders")
    start_offender_board(read_table_stream(spark, base_dir, "scored_messages"), paths)
    return latest_snapshot(spark, paths.sink("offenders"), BOARD_SCHEMA)


# --- cleaned comments --------------------------------------------------------

CLEAN_SCHEMA = "page_id BIGINT, item_pos INT, comment_id STRING, raw_comment STRING, clean_comment STRING"


def clean_page_comments(pages: DataFrame, rules: RuleSet) -> DataFrame:
    items = P.page_items(pages)
    raw = F.col(f"{P.SNIPPET}.textDisplay")
    return items.select(
        "page_id", "item_pos", F.col("item.id").alias("comment_id"),
        raw.alias("raw_comment"), clean_comment_text(raw, rules).alias("clean_comment"),
    )


def start_clean_comments(source: DataFrame, rules: RuleSet, paths: StreamPaths,
                         available_now: bool = True):
    """Append every top-level comment with its normalised text. The rules are
    loaded once per query and compiled into the plan; nothing is shuffled."""
    cleaned = clean_page_comments(source, rules)
    return _run(
        cleaned.writeStream.format("parquet").option("path", paths.sink("cleaned"))
        .option("checkpointLocation", paths.check("cleaned")),
        available_now,
    )


def stream_clean_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "cleaned")
    rules = read_rules(spark, base_dir)
    start_clean_comments(read_table_stream(spark, base_dir, "comment_pages"), rules, paths)
    return read_sink(spark, paths.sink("cleaned"), CLEAN_SCHEMA)


# --- relay -------------------------------------------------------------------

RELAY_SCHEMA = (
    "`partition` INT, `offset` BIGINT, user STRING, time_text STRING, raw_comment STRING, "
    "clean_comment STRING, label INT, arrival TIMESTAMP"
)


def start_relay(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                horizon: str | None = None):
    """Route the mixed result topic: feed rows go to the relay table and their
    arrival times to the arrival log; count rows and unknown shapes are kept
    apart in their own table."""
    records = M.classify_results(distinct_stream_records(source, horizon))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        feed = R.relay_feed_records(batch)
        feed.write.mode("overwrite").parquet(f"{paths.sink('feed')}/batch={batch_id}")
        arrivals = feed.select((F.unix_micros("arrival") / 1e6).alias("time"))
        arrivals.write.mode("overwrite").parquet(f"{paths.sink('arrivals')}/batch={batch_id}")
        batch.where(F.col("kind") != "feed").write.mode("overwrite").parquet(
            f"{paths.sink('other')}/batch={batch_id}")
        batch.unpersist()

    return _run(
        records.writeStream.foreachBatch(write).option("checkpointLocation", paths.check("relay")),
        available_now,
    )


def relay_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "relay")
    start_relay(read_table_stream(spark, base_dir, "result_messages"), paths)
    return read_sink(spark, paths.sink("feed"), RELAY_SCHEMA)


# --- publishing --------------------------------------------------------------

def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish a table of ``value`` (and optional ``key``) rows to a Kafka
    topic (needs the connector); the batch counterpart of a topic sink."""
    cols = [c for c in ("key", "value") if c in records.columns]
    (records.select(*[F.col(c).cast("binary") for c in cols]).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def start_topic_sink(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Append a stream of ``value`` rows to a Kafka topic through a checkpoint
    (at-least-once, as the Kafka sink guarantees)."""
    cols = [c for c in ("key", "value") if c in records.columns]
    return (records.select(*[F.col(c).cast("binary") for c in cols]).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


# --- feed and counts in one topic ---------------------------------------------

RESULT_TOPIC = "comments.results"


def result_messages(feed: DataFrame, counts: DataFrame, batch_id: int) -> DataFrame:
    """Feed rows and counts as messages in the topic layout. Offsets of later
    batches are higher."""
    values = M.encode_feed_value(feed).select("value").unionByName(
        counts.select(F.to_json(F.struct("sentiment", "count")).alias("value")))
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return values.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(RESULT_TOPIC).alias("topic"), F.spark_partition_id().alias("partition"),
        (F.lit(batch_id << 33) + inside).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def start_result_topic(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                       horizon: str | None = None):
    """Publish every record's feed message and, after each micro-batch, the
    running counts of all sentiments to one topic; malformed records go to rejects.

    Counts start from those of the last finished batch. A batch that is repeated
    after a failure replaces what it wrote, so nothing is lost or published twice.
    """
    decoded = M.decode_scored(distinct_stream_records(source, horizon))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, counts_path = batch.sparkSession, paths.sink("counts")
        batch.persist()
        before = [i for i in batch_ids(spark, counts_path) if i < batch_id]
        counts = M.with_sentiment(M.well_formed(batch)).where("sentiment IS NOT NULL").groupBy("sentiment").count()
        if before:
            counts = counts.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_path}/batch={max(before)}"))
        counts.groupBy("sentiment").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(
            f"{counts_path}/batch={batch_id}")
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_path}/batch={batch_id}")
        result_messages(M.feed_rows(batch), counts, batch_id).write.mode("overwrite").parquet(
            f"{paths.sink('topic')}/batch={batch_id}")
        batch.where("malformed").write.mode("overwrite").parquet(f"{paths.sink('rejects')}/batch={batch_id}")
        batch.unpersist()

    return _run(decoded.writeStream.foreachBatch(write).option("checkpointLocation", paths.check("results")),
                available_now)


def published_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The messages of the result topic: every feed message, and the last count of each sentiment."""
    routed = M.result_records(read_sink(spark, paths.sink("topic"), TOPIC_SCHEMA))
    feed = routed.where("kind = 'feed'").withColumn("timestamp", parse_event_time(F.col("time_text")))
    counts = routed.where("kind = 'count'").groupBy("kind", "sentiment").agg(F.max_by("count", "offset").alias("count"))
    columns = ["kind", "user", "timestamp", "raw_comment", "clean_comment", "label", "sentiment", "count"]
    return feed.select(*columns).unionByName(counts, allowMissingColumns=True)


def publish_result_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "results")
    start_result_topic(read_table_stream(spark, base_dir, "scored_messages"), paths)
    return published_results(spark, paths)


# --- offender board in update mode -------------------------------------------

UPDATES_SCHEMA = "user STRING, most_hate_speech BIGINT"


def start_offender_updates(source: DataFrame, paths: StreamPaths, available_now: bool = True,
                           horizon: str | None = None):
    """The offender counts in update mode: each micro-batch writes only the
    users whose count changed, under its batch id. Output per batch grows with
    the batch, not with all users ever seen; ranks are computed on read."""
    decoded = M.decode_scored(distinct_stream_records(source, horizon))
    counts = R.offender_counts(decoded)
    return _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(_snapshot_writer(paths.sink("offender_updates")))
        .option("checkpointLocation", paths.check("offender_updates")),
        available_now,
    )


def offender_board_from_updates(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every user across update batches, ranked like the
    complete board (distributed numbering, no single-task window)."""
    if not _is_dir(spark, path):
        return spark.createDataFrame([], BOARD_SCHEMA)
    updates = spark.read.schema(UPDATES_SCHEMA + ", batch BIGINT").parquet(path)
    latest = updates.groupBy("user").agg(F.max_by("most_hate_speech", "batch").alias("most_hate_speech"))
    return _rank_board(latest)


def offender_board_update_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "offender-updates")
    start_offender_updates(read_table_stream(spark, base_dir, "scored_messages"), paths)
    return offender_board_from_updates(spark, paths.sink("offender_updates"))
