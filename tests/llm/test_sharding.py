"""Shards are near equal, places gapless, and edited maps move few slots."""

from collections import Counter, defaultdict

from modsift.llm import sharding
from modsift.session import scratch_path


def test_shards_are_even_and_gapless(spark, documents):
    docs = documents([(i, "same text" if i % 3 else "x" * (i % 50)) for i in range(20_000)] + [
        (None, None), (7, "x" * 7), (7, None)])
    slotted = sharding.with_slot(docs)
    folder = scratch_path(spark, "map")
    sharding.write_map(spark, sharding.plan_map(sharding.slot_loads(slotted)), folder, version=1)
    rows = sharding.assign(slotted, sharding.read_map(spark, folder)).collect()
    assert len(rows) == 20_003
    places, sizes = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.place)
        sizes[r.shard] += r["size"]
    assert len(sizes) == 16 and max(sizes.values()) <= 1.01 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in places.values())


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark):
    loads = {slot: 100 + slot % 7 for slot in range(sharding.SLOTS)}
    first = sharding.plan_map(loads)
    second = sharding.rebalance(first, loads, 17)
    moved = [slot for slot in first if first[slot] != second[slot]]
    assert len(moved) <= 1.1 * sharding.SLOTS / 17 and {second[s] for s in moved} == {16}
    folder = scratch_path(spark, "map")
    sharding.write_map(spark, first, folder, 1)
    sharding.write_map(spark, second, folder, 2)
    assert dict(map(tuple, sharding.read_map(spark, folder).collect())) == second
    assert dict(map(tuple, sharding.read_map(spark, folder, 1).collect())) == first


def test_no_documents(spark, documents):
    slotted = sharding.with_slot(documents([]))
    folder = scratch_path(spark, "map")
    sharding.write_map(spark, sharding.plan_map(sharding.slot_loads(slotted)), folder, version=1)
    assert sharding.assign(slotted, sharding.read_map(spark, folder)).collect() == []
