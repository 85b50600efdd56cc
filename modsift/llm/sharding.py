"""Shards of near-equal size from fixed virtual slots and a versioned slot map.

A record's slot is a hash of the record and never changes. Only the small map
from slots to shards does: it is planned from the bytes in each slot, stored
under a version number, and edited when sizes drift or shards are added, so few
records move. One pass over the data sums up bytes and rows per slot; everything
after that works on the few thousand slots.

Null texts count as empty, a null key is hashed with its text, and repeated rows
get places of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modsift.llm.common import read_documents
from modsift.session import scratch_path

SLOTS = 4096
SHARDS = 16
TOLERANCE = 0.005        # rebalance until shards differ by less than this share of the mean


def with_slot(records: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Key, size in bytes (text plus one), text checksum and virtual slot."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return records.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(slots)).cast("int"))


def slot_loads(slotted: DataFrame) -> dict[int, int]:
    """Bytes in each slot; a few thousand entries at any data size."""
    return {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def plan_map(loads: dict[int, int], shards: int = SHARDS, slots: int = SLOTS) -> dict[int, int]:
    """Give each slot, largest first, to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    chosen = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        chosen[slot] = shard
        heapq.heappush(heap, (size + loads.get(slot, 0), shard))
    return chosen


def rebalance(current: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new loads or more shards, moving as few slots as it can.

    Slots move one at a time from the largest shard to the smallest, while that
    narrows the gap between the two.
    """
    edited = dict(current)
    members: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    for slot, shard in edited.items():
        members[shard].append(slot)
    sizes = {shard: sum(loads.get(s, 0) for s in own) for shard, own in members.items()}
    mean = sum(sizes.values()) / shards
    while True:
        high, low = max(sizes, key=sizes.get), min(sizes, key=sizes.get)
        gap = sizes[high] - sizes[low]
        movable = [s for s in members[high] if 0 < loads.get(s, 0) < gap]
        if gap <= TOLERANCE * mean or not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(gap / 2 - loads[s]), s))
        members[high].remove(slot)
        members[low].append(slot)
        edited[slot] = low
        sizes[high] -= loads[slot]
        sizes[low] += loads[slot]


def write_map(spark: SparkSession, slot_map: dict[int, int], folder: str, version: int) -> None:
    """Store a map as version ``version``; earlier versions stay readable."""
    rows = sorted(slot_map.items())
    spark.createDataFrame(rows, "virtual_slot INT, shard INT").coalesce(1).write.parquet(
        f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the map, the newest by default."""
    if version is None:
        version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    return spark.read.schema("virtual_slot INT, shard INT").parquet(f"{folder}/version={version}")


def assign(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of each record and its place there, counted from 0 without gaps.

    Places come from the rows in the shard's earlier slots plus the row's own
    place in its slot, so no task ever holds a whole shard.
    """
    rows = slotted.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")
    return (slotted.withColumn("place", F.row_number().over(within))
            .join(F.broadcast(offsets), "virtual_slot")            # one row for each slot
            .withColumn("place", F.col("offset") + F.col("place") - 1).drop("offset"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards whose sizes in bytes are nearly equal."""
    slotted = with_slot(read_documents(spark, base_dir))
    folder = scratch_path(spark, "slot-map")
    write_map(spark, plan_map(slot_loads(slotted)), folder, version=1)
    return assign(slotted, read_map(spark, folder)).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
