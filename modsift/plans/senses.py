"""Abbreviation-sense jobs: example sets, features, the sense model and the
full normalisation chain that resolves abbreviations in comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.operators import senses as S
from modsift.operators.normalize import clean_comment_text
from modsift.sources.rules import read_rules
from modsift.sources.tables import read_table


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sense_examples")


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.merge_sense_examples(_examples(spark, base_dir))


def merge_sense_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged(spark, base_dir)


def span_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.span_mask(_merged(spark, base_dir))


def one_hot_term(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.one_hot_term(_examples(spark, base_dir), read_table(spark, base_dir, "ambiguous_terms"))


def sense_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sense_tfidf(_merged(spark, base_dir))


def sense_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sense_features(_merged(spark, base_dir), _examples(spark, base_dir),
                            read_table(spark, base_dir, "ambiguous_terms"))


def find_ambiguous_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus = read_table(spark, base_dir, "labelled_corpus")
    return S.find_ambiguous_terms(corpus, "sample_id", "free_text",
                                  read_table(spark, base_dir, "ambiguous_terms"))


def fit_sense_model(spark: SparkSession, base_dir: str) -> S.SenseModel:
    fit_rows, _ = S.sense_splits(_examples(spark, base_dir))
    return S.fit_sense_model(fit_rows)


def train_sense_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the train and dev sheets; predict the distinct test examples."""
    fit_rows, held_out = S.sense_splits(_examples(spark, base_dir))
    model = S.fit_sense_model(fit_rows)
    return model.predict(held_out).select(*S.EXAMPLE_KEY, "predicted")


def _cleaned_corpus(spark: SparkSession, base_dir: str):
    rules = read_rules(spark, base_dir)
    corpus = read_table(spark, base_dir, "labelled_corpus")
    return rules, corpus.select("sample_id", clean_comment_text(F.col("free_text"), rules).alias("text"))


def resolve_abbreviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned corpus comments with each ambiguous abbreviation replaced by
    the meaning the sense model predicts for it."""
    _, cleaned = _cleaned_corpus(spark, base_dir)
    model = fit_sense_model(spark, base_dir)
    return S.resolve_abbreviations(cleaned, "sample_id", "text",
                                   read_table(spark, base_dir, "ambiguous_terms"), model)


def normalize_comments_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete chain: cleaning, abbreviation resolution, then compound
    segmentation."""
    rules, cleaned = _cleaned_corpus(spark, base_dir)
    model = fit_sense_model(spark, base_dir)
    resolved = S.resolve_abbreviations(cleaned, "sample_id", "text",
                                       read_table(spark, base_dir, "ambiguous_terms"), model)
    return resolved.select("sample_id", T.segment_words(F.col("text"), rules.compounds).alias("text"))


# Reference SQL (DuckDB) for the example merge, span mask and term index.
MERGE_SENSE_EXAMPLES_SQL = """
SELECT abb, start_index, end_index, cmt, origin, count(*) AS copies
FROM sense_examples GROUP BY abb, start_index, end_index, cmt, origin
"""

SPAN_MASK_SQL = """
SELECT abb, start_index, end_index, cmt, origin,
       CASE WHEN greatest(start_index, 0) < least(end_index, 8000)
            THEN list_transform(range(greatest(start_index, 0), least(end_index, 8000)), lambda p: p::INTEGER)
            ELSE []::INTEGER[] END AS positions,
       8000 AS width
FROM (SELECT DISTINCT abb, start_index, end_index, cmt, origin FROM sense_examples)
"""

ONE_HOT_TERM_SQL = """
WITH vocab AS (
    SELECT abb, CAST(row_number() OVER (ORDER BY abb) - 1 AS INTEGER) AS term_index
    FROM (SELECT DISTINCT abb FROM sense_examples)
)
SELECT a.abb, v.term_index, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS width
FROM (SELECT abb FROM sense_examples UNION SELECT abb FROM ambiguous_terms) a
LEFT JOIN vocab v USING (abb)
"""
