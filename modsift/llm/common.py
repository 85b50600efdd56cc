"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Runs of ASCII white space; everything between them is a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks, and Spark knows the table's true size
    when it chooses a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a ``stored`` whose tables are removed when the block ends; nothing may read them later.

    It also takes several parts of a table, and computes and writes one after the other.
    """
    made = []

    def store(df: DataFrame, name: str, *more: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        made.append(path)
        for part in more:
            part.write.mode("append").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str) -> Column:
    """The words between runs of separators; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def covered_length(starts_and_ends: Column) -> Column:
    """How many positions lie in at least one half-open (start, end) span."""
    seen = F.aggregate(
        F.sort_array(starts_and_ends),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("last")),
        lambda acc, span: F.struct(
            (acc["total"] + F.greatest(
                F.lit(0), span["end"] - F.greatest(acc["last"], span["start"]))).cast("long").alias("total"),
            F.greatest(acc["last"], span["end"]).cast("long").alias("last")),
    )
    return seen["total"]
