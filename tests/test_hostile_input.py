"""Long and malformed input: results stay right and no case takes quadratic time."""

import time

import pytest
from pyspark.sql import functions as F

from modsift.functions import text, timeparse
from modsift.operators import senses
from modsift.sources import messages


def value_of(spark, column):
    return spark.range(1).select(column).first()[0]


def test_long_runs_of_white_space_and_long_words(spark):
    value_of(spark, text.squeeze_spaces(F.lit("warm up")))
    began = time.monotonic()
    inner = "a" + "\n" * 40_000 + "b"
    one = spark.createDataFrame([(f"\n {inner} \n", "w" * 30_000 + " ab x")], "runs STRING, word STRING")
    row = one.select(text.squeeze_spaces("runs"), senses.sense_tokens(
        F.lit("ab"), F.lit(30_001), F.lit(30_003), F.col("word"))).first()
    assert row[0] == inner and row[1][1] == "ab|L=" + "w" * 30_000
    assert time.monotonic() - began < 10


def test_thousands_of_ordered_rules(spark):
    rules = [(f"<{k}>", f"<{k + 1}>") for k in range(5000)]
    one = spark.createDataFrame([("x <0> y",)], "t STRING")
    assert one.select(text.fold_replace("t", rules, pad=False)).first()[0] == "x <5000> y"
    assert one.select(text.expand_phrases("t", rules)).first()[0] == "x <5000> y"


def test_terms_late_in_a_text_are_found(spark):
    texts = spark.createDataFrame([(1, "x " * 5000 + "ab")], "id INT, t STRING")
    terms = spark.createDataFrame([("ab",)], "abb STRING")
    assert senses.find_ambiguous_terms(texts, "id", "t", terms).count() == 0
    assert senses.find_ambiguous_terms(texts, "id", "t", terms, width=None).first().start_index == 10_000


def test_time_text_must_end_with_the_time(spark):
    times = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",)], "t STRING")
    assert [r[0] is None for r in times.select(timeparse.parse_event_time(F.col("t"))).collect()] == [False, True]


@pytest.mark.parametrize(("value", "malformed"), [
    ('{"author": "a", "label": 1}', False), (' {"author": "a", "label": 1} \n', False),
    ('{"author": "a", "label": 1} x', True), ('{"author": "b", "author": "a"}', False),
    ('{"author": "a"} {"label": 1}', True),
    ('{"author": "a"}, {"label": 1}', True), ('{"author": "a"}] [{"label": 1}', True),
    ('{"author": "a"}} {{"label": 1}', True), ("{'author': 'a'}", True), ("[1]", True), ("", True), (None, True)])
def test_values_must_be_one_json_object(spark, value, malformed):
    record = spark.createDataFrame(
        [("t", 0, 1, value)], "topic STRING, partition INT, offset BIGINT, text STRING").select(
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.col("text").cast("binary").alias("value"))
    row = messages.decode_scored(record).first()
    assert row.malformed == malformed and row.author == (None if malformed else "a")
