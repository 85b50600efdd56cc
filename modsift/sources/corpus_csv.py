"""The labelled corpus as CSV: ``train.csv``, ``dev.csv`` and ``test.csv`` in one folder.

Each may be a file or a folder of files with the same header. Texts come back
character for character: quotes are doubled inside quoted fields, line breaks,
backslashes and edge spaces stay, an empty field without quotes is null and
``""`` is empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.sources.tables import LABELLED_CORPUS_SCHEMA

SPLITS = ("train", "dev", "test")
FIELDS = {"sample_id": "BIGINT", "free_text": "STRING", "label_id": "INT"}
OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record", "maxCharsPerColumn": -1, "emptyValue": "",
    "nullValue": "\x00",          # must differ from the empty value, or "" would be null
}


def read_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Fields of every record; ``record`` has the original of those that don't fit."""
    path = f"{folder}/{split}.csv"
    header = spark.read.text(path).first()
    names = [name.strip('"﻿\r ') for name in header.value.split(",")] if header else list(FIELDS)
    schema = ", ".join(f"`{name}` {FIELDS.get(name, 'STRING')}" for name in names)
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in FIELDS.items() if name not in names]
    rows = spark.read.schema(f"{schema}, record STRING").options(**OPTIONS).csv(path)
    return rows.select("*", *missing).select(*FIELDS, "record", F.lit(split).alias("split"))


def read_corpus_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(corpus, rejects)``: records with an integer label, and the others as
    ``split`` and ``record``, their original text."""
    rows = reduce(DataFrame.unionByName, [read_split(spark, folder, split) for split in SPLITS])
    fits = F.col("record").isNull() & F.col("label_id").isNotNull()
    columns = [field.split()[0] for field in LABELLED_CORPUS_SCHEMA.split(", ")]
    original = F.coalesce("record", F.to_csv(F.struct(*FIELDS), {"escape": '"', "emptyValue": '""', "nullValue": ""}))
    return rows.where(fits).select(*columns), rows.where(~fits).select("split", original.alias("record"))
