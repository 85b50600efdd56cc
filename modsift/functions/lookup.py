"""Dictionary lookups evaluated inside each row.

A Spark map value is searched linearly, so one literal map of thousands of
keys costs thousands of comparisons per token. Here the keys are spread over
small maps by a hash of the key; a lookup hashes the token, picks its bucket
and scans only that bucket. The maps are one JSON literal that the optimizer
parses once (constant folding), so the plan stays small and building it is a
single call. Everything stays a JVM expression: it works on streams (no join,
no regrouping) and needs no Python worker.
"""

from __future__ import annotations

import json
import math

import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BUCKET_SIZE = 16
# Seed of Spark's xxhash64 function; bucket numbers are computed here with
# the same hash so the driver needs no Spark job to place the keys.
SPARK_HASH_SEED = 42


def spark_xxhash64(text: str) -> int:
    """The value Spark's ``xxhash64`` returns for one string (signed)."""
    value = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=SPARK_HASH_SEED)
    return value - (1 << 64) if value >= (1 << 63) else value


class HashedLookup:
    """A bounded string-keyed dictionary as hashed literal maps."""

    def __init__(self, mapping: dict[str, object], value_type: str = "string",
                 bucket_size: int = BUCKET_SIZE, spark: SparkSession | None = None):
        self.mapping = mapping
        self.value_type = value_type
        self.buckets = max(1, math.ceil(len(mapping) / bucket_size))
        grouped: list[dict] = [{} for _ in range(self.buckets)]
        for key in sorted(mapping):
            grouped[spark_xxhash64(key) % self.buckets][key] = mapping[key]
        payload = json.dumps(grouped, ensure_ascii=False)
        self._maps = F.from_json(F.lit(payload), f"array<map<string,{value_type}>>")

    def get(self, key: Column) -> Column:
        """The value for ``key``, or null when it is not a key."""
        index = (F.pmod(F.xxhash64(key), F.lit(self.buckets)) + 1).cast("int")
        return F.try_element_at(F.try_element_at(self._maps, index), key)
