"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the next documents;
the last returns packed pieces. ``run`` writes every stage's result to the
shared work folder, so a restart or a lost executor never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.llm import decontamination, near_duplicates, packing, quality, secrets
from modsift.llm.common import read_documents, stored

NEAR_PERCENT = 80        # share of equal word shingles from which one of two documents goes


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(spark, docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs, NEAR_PERCENT)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_table(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
