"""Evaluation reports over the scores logged while training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.labels import sentiment_name
from modsift.operators import metrics as E
from modsift.operators.features import decode_labels
from modsift.session import scratch_path
from modsift.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "eval_scores"), read_table(spark, base_dir, "labelled_corpus")


def _preds(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.predictions(*_inputs(spark, base_dir))


def argmax_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.argmax_labels(read_table(spark, base_dir, "eval_scores"))


def epoch_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.epoch_accuracy(_preds(spark, base_dir))


def epoch_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.epoch_log_loss(*_inputs(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.classification_report(_preds(spark, base_dir))


def epoch_macro_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.epoch_macro_f1(_preds(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.confusion_matrix(_preds(spark, base_dir))


def select_best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.select_best_epoch(_preds(spark, base_dir))


def epoch_dev_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.epoch_dev_summary(*_inputs(spark, base_dir))


def test_report_at_best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.test_report_at_best_epoch(_preds(spark, base_dir))


def export_test_predictions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test texts with the label predicted at the chosen epoch; the wrong ones are
    also written under ``output_dir`` (or a new work folder)."""
    scores, corpus = _inputs(spark, base_dir)
    best = F.broadcast(E.select_best_epoch(E.predictions(scores, corpus)).select("epoch"))          # one row
    predicted = E.argmax_labels(scores.join(best, "epoch")).dropDuplicates(["sample_id"])
    labelled = decode_labels(corpus.where("split = 'test'").join(predicted, "sample_id"), corpus, "pred", "predicted_label")
    found = labelled.select("sample_id", "free_text", "label_id", "predicted_label",
                            sentiment_name(F.col("predicted_label")).alias("predicted_sentiment"),
                            (F.col("predicted_label") == F.col("label_id")).alias("correct"))
    found.where("NOT correct").write.parquet(f"{output_dir or scratch_path(spark, 'test-predictions')}/errors")
    return found


# Reference SQL (DuckDB): predictions are the index of the first highest score.
_PREDICTIONS_SQL = """
WITH p AS (
    SELECT l.split, e.epoch, l.label_id,
           CASE WHEN list_max(e.scores) IS NOT NULL
                THEN CAST(list_position(e.scores, list_max(e.scores)) - 1 AS INTEGER) END AS pred
    FROM eval_scores e JOIN labelled_corpus l USING (sample_id)
    WHERE l.label_id IS NOT NULL
), q AS (SELECT * FROM p WHERE pred IS NOT NULL)
"""

ARGMAX_LABEL_SQL = """
SELECT sample_id, epoch,
       CASE WHEN list_max(scores) IS NOT NULL
            THEN CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS pred
FROM eval_scores
"""

EPOCH_ACCURACY_SQL = _PREDICTIONS_SQL + """
SELECT split, epoch, count(*) AS rows,
       avg(CASE WHEN pred = label_id THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM q GROUP BY split, epoch
"""

_PER_CLASS_SQL = _PREDICTIONS_SQL + """
, cls AS (SELECT split, epoch, label_id AS c FROM q UNION SELECT split, epoch, pred FROM q)
, st AS (
    SELECT cls.split, cls.epoch, cls.c,
           count(*) FILTER (WHERE q.label_id = cls.c AND q.pred = cls.c) AS tp,
           count(*) FILTER (WHERE q.pred = cls.c) AS npred,
           count(*) FILTER (WHERE q.label_id = cls.c) AS ntrue
    FROM cls JOIN q ON q.split = cls.split AND q.epoch = cls.epoch
    GROUP BY ALL
), pr AS (
    SELECT *, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS prec,
              CASE WHEN ntrue = 0 THEN 0.0 ELSE tp / ntrue END AS rec
    FROM st
), f AS (
    SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1 FROM pr
)
"""

EPOCH_MACRO_F1_SQL = _PER_CLASS_SQL + """
SELECT split, epoch, avg(f1)::DOUBLE AS macro_f1 FROM f GROUP BY split, epoch
"""

CONFUSION_MATRIX_SQL = _PER_CLASS_SQL + """
SELECT a.split, a.epoch, a.c AS label_id, b.c AS pred,
       (SELECT count(*) FROM q WHERE q.split = a.split AND q.epoch = a.epoch
                                 AND q.label_id = a.c AND q.pred = b.c) AS count
FROM cls a JOIN cls b ON a.split = b.split AND a.epoch = b.epoch
"""

SELECT_BEST_EPOCH_SQL = _PER_CLASS_SQL + """
SELECT epoch, macro_f1 FROM (
    SELECT epoch, avg(f1)::DOUBLE AS macro_f1 FROM f WHERE split = 'dev' GROUP BY epoch
) WHERE macro_f1 > 0 ORDER BY macro_f1 DESC, epoch ASC LIMIT 1
"""

EPOCH_LOG_LOSS_SQL = """
WITH j AS (
    SELECT l.split, e.epoch, l.label_id, e.scores, list_max(e.scores)::DOUBLE AS m
    FROM eval_scores e JOIN labelled_corpus l USING (sample_id)
    WHERE l.label_id IS NOT NULL AND l.label_id >= 0 AND l.label_id < len(e.scores)
      AND list_count(e.scores) = len(e.scores)
)
SELECT split, epoch, count(*) AS rows,
       avg(ln(list_sum(list_transform(scores, lambda x: exp(x::DOUBLE - m)))) + m
           - scores[label_id + 1]::DOUBLE) AS log_loss
FROM j GROUP BY split, epoch
"""
