"""Training jobs: the comment classifier, the notebook-style train and
evaluate run, and model persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import metrics as E
from modsift.operators import models as MD
from modsift.operators import reports as R
from modsift.plans.corpus_text import labelled_corpus_rows
from modsift.session import scratch_path
from modsift.sources.rules import read_rules
from modsift.sources.tables import read_table


def _splits(spark: SparkSession, base_dir: str) -> DataFrame:
    kept, _ = labelled_corpus_rows(read_table(spark, base_dir, "labelled_corpus"))
    return kept


def train_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the training split; predict every labelled dev and test row."""
    rules = read_rules(spark, base_dir)
    rows = _splits(spark, base_dir)
    model = MD.fit_classifier(rows.where(F.col("split") == "train"), rules)
    held_out = rows.where(F.col("split").isin("dev", "test"))
    return model.score(held_out).select("sample_id", "split", "label_id", "pred", "scores")


def train_evaluate_classifier(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train for 20 epochs, keep the best dev epoch, save and reload the kept
    model, and report on the test split.

    Writes, under ``output_dir`` (or a fresh work folder): the train-split
    token-length profile, the per-epoch dev macro-F1, the kept model, and the
    test report and confusion matrix. Returns one row per test sample.
    """
    out = output_dir or scratch_path(spark, "train-evaluate")
    raw = read_table(spark, base_dir, "labelled_corpus")
    R.token_length_histogram(raw).write.mode("overwrite").parquet(f"{out}/token_lengths")
    rules = read_rules(spark, base_dir)
    rows = _splits(spark, base_dir)
    model, epoch, dev_f1 = MD.train_by_epochs(
        rows.where(F.col("split") == "train"), rows.where(F.col("split") == "dev"), rules, epochs=20
    )
    dev_f1.write.mode("overwrite").parquet(f"{out}/dev_macro_f1")
    model.save(f"{out}/model")
    kept = MD.CommentClassifier.load(f"{out}/model")
    test = rows.where(F.col("split") == "test")
    preds = kept.score(test).select("sample_id", "label_id", "pred")
    preds.write.mode("overwrite").parquet(f"{out}/test_predictions")
    written = spark.read.parquet(f"{out}/test_predictions")
    report_rows = written.withColumn("split", F.lit("test")).withColumn("epoch", F.lit(epoch))
    E.classification_report(report_rows).write.mode("overwrite").parquet(f"{out}/test_report")
    E.confusion_matrix(report_rows).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    return written


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save with the cleaning settings and vocabulary size, reload, and
    score the held-out rows with both; ``same`` checks the reload is exact."""
    rules = read_rules(spark, base_dir)
    rows = _splits(spark, base_dir)
    model = MD.fit_classifier(rows.where(F.col("split") == "train"), rules)
    model.settings["word_index_size"] = read_table(spark, base_dir, "word_index").count()
    path = scratch_path(spark, "model")
    model.save(path)
    reloaded = MD.CommentClassifier.load(path)
    held_out = rows.where(F.col("split").isin("dev", "test"))
    before = model.score(held_out).select("sample_id", "split", "label_id", "pred", "scores")
    after = reloaded.score(held_out).select(
        "sample_id", F.col("pred").alias("reloaded_pred"), F.col("scores").alias("reloaded_scores"))
    joined = before.join(after, "sample_id")
    return joined.select(
        "sample_id", "split", "label_id", "pred", "reloaded_pred",
        ((F.col("pred") == F.col("reloaded_pred"))
         & (F.col("scores") == F.col("reloaded_scores"))).alias("same"),
    )
