"""Feature jobs: label classes, word vocabulary, id sequences, mini-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import features as X
from modsift.operators.normalize import clean_comment_text
from modsift.operators.subwords import Subwords, learn_pairs
from modsift.session import scratch_path
from modsift.sources import messages as M
from modsift.sources.rules import read_rules
from modsift.sources.tables import read_table


def encode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.encode_labels(read_table(spark, base_dir, "labelled_corpus"))


def cleaned_training_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = read_rules(spark, base_dir)
    corpus = read_table(spark, base_dir, "labelled_corpus")
    return corpus.where((F.col("split") == "train") & F.col("free_text").isNotNull()).select(
        "sample_id", clean_comment_text(F.col("free_text"), rules).alias("text")
    )


def fit_word_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.fit_word_index(cleaned_training_texts(spark, base_dir), "text")


def _scored_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = M.scored_records(read_table(spark, base_dir, "scored_messages"))
    return M.well_formed(decoded).where(F.col("clean_comment").isNotNull())


def words_to_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.ids_for_records(_scored_texts(spark, base_dir), ["partition", "offset"], "clean_comment",
                             read_table(spark, base_dir, "word_index"))


def pad_word_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return words_to_ids(spark, base_dir).select(
        "partition", "offset", X.padded_ids(F.col("ids"), 80).alias("padded")
    )


def learn_subwords(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Split every corpus text into subwords learned from the training texts. The
    vocabulary is written to the new folder ``vocabulary`` (or one in the work folder)."""
    corpus = read_table(spark, base_dir, "labelled_corpus")
    path = vocabulary or scratch_path(spark, "subwords")
    Subwords(learn_pairs(corpus.where("split = 'train'"), "free_text")).save(spark, path)
    return corpus.select("sample_id", Subwords.load(spark, path).pieces(F.col("free_text")).alias("pieces"))


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus = read_table(spark, base_dir, "labelled_corpus")
    rows = corpus.where((F.col("split") == "train") & F.col("label_id").isNotNull())
    return X.assign_batches(rows, "sample_id", seed=1234, epochs=20, batch_size=128)


# Reference SQL (DuckDB): sorted distinct training labels numbered from 0.
ENCODE_LABELS_SQL = """
WITH cls AS (
    SELECT label_id, CAST(row_number() OVER (ORDER BY label_id) - 1 AS INTEGER) AS class_index
    FROM (SELECT DISTINCT label_id FROM labelled_corpus WHERE split = 'train' AND label_id IS NOT NULL)
)
SELECT l.sample_id, l.split, l.label_id, c.class_index
FROM labelled_corpus l LEFT JOIN cls c USING (label_id)
"""
