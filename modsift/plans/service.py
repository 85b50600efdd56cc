"""Serving jobs: scoring comments with the serving model, the one-off
backfill from landed pages to the scored topic, and the end-to-end service
(new pages to the scored topic, then the labelled feed, sentiment counts and
offender board streaming from it, each resuming from its checkpoint)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.functions.lookup import HashedLookup
from modsift.llm.common import stored
from modsift.operators import features as X
from modsift.operators import models as MD
from modsift.operators import senses as S
from modsift.operators.normalize import clean_comment_text
from modsift.operators.ranking import global_row_number
from modsift.plans.corpus_text import labelled_corpus_rows
from modsift.session import scratch_path
from modsift.sources import messages as M
from modsift.sources import pages as P
from modsift.sources.rules import RuleSet, read_rules
from modsift.sources.tables import read_table, table_path
from modsift.streaming import jobs as streams

# Length of the word-id sequence the serving model reads.
SEQUENCE_LENGTH = 80
# Topic the backfill publishes scored records to, and its partition count.
SCORED_TOPIC = "comments.scored"
SCORED_PARTITIONS = 4


def id_text(padded: Column) -> Column:
    """The non-padding ids of a sequence as space-separated text, the input
    the serving model reads."""
    return F.array_join(F.transform(F.filter(padded, lambda i: i > 0), lambda i: i.cast("string")), " ")


def encode(df: DataFrame, text_col: str, lookup) -> DataFrame:
    """Adds ``padded`` (80 word ids, left-padded) and ``id_text``."""
    ids = X.words_to_ids(F.col(text_col), lookup)
    return df.withColumn("padded", X.padded_ids(ids, SEQUENCE_LENGTH)).withColumn(
        "id_text", id_text(F.col("padded")))


# The optimiser stops when it converges, far below this number of iterations.
SERVING_ITERATIONS = 1000


def fit_serving_model(train: DataFrame) -> MD.CommentClassifier:
    """The serving classifier over encoded word ids (rows need ``id_text``
    and ``label_id``)."""
    return MD.fit_classifier(train, None, max_iter=SERVING_ITERATIONS, text_col="id_text")


def score_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, encode, pad and score every well-formed scored record.

    The serving model is fitted on the records' published class labels (a
    hash of the record key holds out a fifth of them, marked ``held_out``; the
    classifier bounds the sample it takes of the others) and then labels every
    record in one pass; ``published_label`` is kept for comparison.
    Every step after fitting is row-wise, so the same scoring runs on a stream.
    """
    rules = read_rules(spark, base_dir)
    lookup = X.vocabulary_lookup(read_table(spark, base_dir, "word_index"))
    records = M.well_formed(M.scored_records(read_table(spark, base_dir, "scored_messages")))
    held_out = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(5)) == 0
    cleaned = records.select(
        "partition", "offset", F.col("label").alias("published_label"),
        clean_comment_text(F.coalesce(F.col("raw_comment"), F.lit("")), rules).alias("clean_comment"),
        held_out.alias("held_out"),
    )
    labelled = records.select(
        "topic", "partition", "offset", "raw_comment", F.col("label").alias("label_id")).where(
        F.col("label_id").isin(0, 1, 2) & ~held_out)
    sample = MD.training_sample(labelled).withColumn(
        "clean_comment", clean_comment_text(F.coalesce(F.col("raw_comment"), F.lit("")), rules))
    path = scratch_path(spark, "serving-sample")          # fitting passes over it many times
    encode(sample, "clean_comment", lookup).select("id_text", "label_id").write.parquet(path)
    model = fit_serving_model(spark.read.parquet(path))
    scored = model.score(encode(cleaned, "clean_comment", lookup), text_col="id_text")
    return scored.select(
        "partition", "offset", "clean_comment", "padded", "scores",
        F.col("pred").alias("label"), "published_label", "held_out",
    )


def _serving_model(spark: SparkSession, base_dir: str, lookup, rules) -> MD.CommentClassifier:
    """Fit the serving model on the labelled corpus kept beside the pages."""
    corpus, _ = labelled_corpus_rows(read_table(spark, base_dir, "labelled_corpus"))
    train = corpus.where(F.col("split") == "train").select(
        "sample_id", "label_id",
        clean_comment_text(F.coalesce(F.col("free_text"), F.lit("")), rules).alias("clean"))
    return fit_serving_model(encode(train, "clean", lookup))


@dataclass
class ScoringModels:
    """All that turns comments into scored records: rewrite rules, word ids,
    abbreviations with the model of their meanings, and the classifier."""

    rules: RuleSet
    lookup: HashedLookup
    terms: DataFrame
    senses: S.SenseModel
    classifier: MD.CommentClassifier


def scoring_models(spark: SparkSession, base_dir: str, folder: str | None = None) -> ScoringModels:
    """Fit the models on the tables in ``base_dir``. With a ``folder`` they are
    saved there, and later calls load them instead of fitting again."""
    rules = read_rules(spark, base_dir)
    lookup = X.vocabulary_lookup(read_table(spark, base_dir, "word_index"))
    terms = read_table(spark, base_dir, "ambiguous_terms")
    saved = streams.batch_ids(spark, f"{folder}/ready") if folder else []
    if saved:
        path = f"{folder}/models/batch={max(saved)}"
        return ScoringModels(rules, lookup, terms, S.SenseModel.load(f"{path}/senses"),
                             MD.CommentClassifier.load(f"{path}/classifier"))
    senses = S.fit_sense_model(S.sense_splits(read_table(spark, base_dir, "sense_examples"))[0])
    models = ScoringModels(rules, lookup, terms, senses, _serving_model(spark, base_dir, lookup, rules))
    if folder:
        batch = f"batch={max(streams.batch_ids(spark, f'{folder}/models', finished=False), default=-1) + 1}"
        models.senses.save(f"{folder}/models/{batch}/senses")
        models.classifier.save(f"{folder}/models/{batch}/classifier")
        spark.range(1).write.parquet(f"{folder}/ready/{batch}")          # marks them as complete
    return models


def full_clean(df: DataFrame, text_col: str, models: ScoringModels) -> DataFrame:
    """Cleaning, abbreviation resolution and compound segmentation.

    Cleaned texts are stored, as the search for abbreviations, their contexts and
    the resolved texts all start from them."""
    cleaned = stored(df.withColumn("_clean", clean_comment_text(F.col(text_col), models.rules)), "cleaned-comments")
    resolved = S.resolve_abbreviations(cleaned.select("comment_id", "_clean"), "comment_id", "_clean",
                                       models.terms, models.senses)
    segmented = resolved.select(
        "comment_id", T.segment_words(F.col("text"), models.rules.compounds).alias("clean_comment"))
    return cleaned.drop("_clean").join(segmented, "comment_id", "left")


def scored_topic(comments: DataFrame, models: ScoringModels, first_offset: int = 0) -> DataFrame:
    """Scored records of merged comments in the topic layout.

    Comments are fully normalised, encoded, scored and serialised as JSON
    values. Records are spread over the topic partitions by video and numbered
    within each partition by edit time, from ``first_offset``."""
    cleaned = full_clean(comments, "comment", models)
    encoded = encode(cleaned.withColumn("clean_comment", F.coalesce("clean_comment", F.lit(""))),
                     "clean_comment", models.lookup)
    scored = models.classifier.score(encoded, text_col="id_text")
    value = F.to_json(F.struct(
        F.col("user").alias("author"), F.col("datetime"), F.col("comment").alias("raw_comment"),
        F.col("clean_comment"), F.col("pred").alias("label"),
    ), {"ignoreNullFields": "false"})
    keyed = stored(scored.select(                          # sorting reads its input twice
        F.pmod(F.xxhash64(F.coalesce("video_id", F.lit(""))), F.lit(SCORED_PARTITIONS)).cast("int").alias("partition"),
        "timestamp", "comment_id", value.alias("json"),
    ), "scored-comments")
    ranked = global_row_number(keyed, [F.col("partition"), F.col("timestamp").asc_nulls_last(), F.col("comment_id")], "_n")
    first = ranked.groupBy("partition").agg(F.min("_n").alias("_first"))
    return ranked.join(F.broadcast(first), "partition").select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("json"), "UTF-8").alias("value"),
        F.lit(SCORED_TOPIC).alias("topic"), "partition",
        (F.col("_n") - F.col("_first") + first_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def backfill_comment_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all landed comments once and write them in the topic layout."""
    comments, _ = P.upsert_comments(read_table(spark, base_dir, "comment_pages"))
    path = scratch_path(spark, "backfill")
    scored_topic(comments, scoring_models(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"))


# A record that is read again within this time of its broker time counts once.
# Broker times are set when records are published, so none arrives later.
HORIZON = "7 days"
# Offsets that each batch of pages can use in a topic partition.
BATCH_OFFSETS = 1 << 32


def start_page_publishing(source: DataFrame, models: ScoringModels, root: str, available_now: bool = True):
    """Score landed pages as they arrive and append them to the scored topic
    under ``root``.

    A comment fetched again is published again only if it was edited. A batch
    that is repeated after a failure gives its records the same offsets, and
    readers of the topic keep one record for each offset.
    """
    published = f"{root}/published"
    version = F.sha2(F.to_json(F.struct("user", "datetime", "comment")), 256)

    def publish(batch: DataFrame, batch_id: int) -> None:
        comments = P.upsert_comments(batch)[0].withColumn("version", version)
        earlier = [i for i in streams.batch_ids(batch.sparkSession, published) if i < batch_id]
        if earlier:
            known = batch.sparkSession.read.parquet(*[f"{published}/batch={i}" for i in earlier])
            comments = comments.join(known, ["comment_id", "version"], "left_anti")
        comments = stored(comments, "new-comments")            # scored, and remembered as published
        topic = scored_topic(comments.drop("version"), models, batch_id * BATCH_OFFSETS)
        topic.write.mode("append").parquet(table_path(root, "scored_messages"))
        comments.select("comment_id", "version").write.mode("append").parquet(f"{published}/batch={batch_id}")

    return streams._run(
        source.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/pages/checkpoint"),
        available_now)


def moderation_service(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score new pages into the scored topic, then bring the labelled feed, the
    sentiment counts and the offender board up to date; returns the counts.

    Models, topic, outputs and checkpoints live under ``root``. Called again
    with the same ``root``, the service goes on where it stopped. The state that
    recognises repeated records is bounded by HORIZON.
    """
    root = root or scratch_path(spark, "service")
    models = scoring_models(spark, base_dir, root)
    start_page_publishing(streams.read_table_stream(spark, base_dir, "comment_pages"), models, root)
    paths = {name: streams.StreamPaths(f"{root}/{name}/out", f"{root}/{name}/checkpoint")
             for name in ("feed", "counts", "board")}
    for name, start in (("feed", streams.start_labelled_feed), ("counts", streams.start_sentiment_counts),
                        ("board", streams.start_offender_board)):
        start(streams.read_table_stream(spark, root, "scored_messages"), paths[name], horizon=HORIZON)
    return streams.latest_snapshot(spark, paths["counts"].sink("counts"), streams.COUNTS_SCHEMA)


SCORED_STREAM_SCHEMA = (
    "page_id BIGINT, item_pos INT, comment_id STRING, value STRING, label INT"
)


def start_page_scoring(source: DataFrame, rules, lookup, model: MD.CommentClassifier,
                       paths: streams.StreamPaths, available_now: bool = True):
    """Score a stream of landed pages comment by comment and append scored
    records (JSON values) to a sink. The dictionaries, vocabulary and model
    are fitted once before the query starts; every step is row-wise, so the
    stream needs no state and no shuffle."""
    items = P.page_items(source)
    snippet = P.SNIPPET
    comments = items.select(
        "page_id", "item_pos", F.col("item.id").alias("comment_id"),
        F.col(f"{snippet}.authorDisplayName").alias("author"),
        F.col(f"{snippet}.updatedAt").alias("datetime"),
        F.col(f"{snippet}.textDisplay").alias("raw_comment"),
    ).withColumn("clean_comment", clean_comment_text(F.coalesce("raw_comment", F.lit("")), rules))
    scored = model.score(encode(comments, "clean_comment", lookup), text_col="id_text")
    value = F.to_json(F.struct("author", "datetime", "raw_comment", "clean_comment",
                               F.col("pred").alias("label")), {"ignoreNullFields": "false"})
    out = scored.select("page_id", "item_pos", "comment_id", value.alias("value"), F.col("pred").alias("label"))
    return streams._run(
        out.writeStream.format("parquet").option("path", paths.sink("scored"))
        .option("checkpointLocation", paths.check("scored")),
        available_now,
    )


def stream_score_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages read as a stream and scored by the serving model; returns
    the appended scored records."""
    rules = read_rules(spark, base_dir)
    lookup = X.vocabulary_lookup(read_table(spark, base_dir, "word_index"))
    model = _serving_model(spark, base_dir, lookup, rules)
    paths = streams.StreamPaths.fresh(spark, "scoring")
    start_page_scoring(streams.read_table_stream(spark, base_dir, "comment_pages"), rules, lookup, model, paths)
    return streams.read_sink(spark, paths.sink("scored"), SCORED_STREAM_SCHEMA)
