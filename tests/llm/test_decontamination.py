"""Hits equal those of comparing every word window of every item."""

import random
import re

import pytest

from modsift.llm import decontamination


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower) if w]


def plain_row(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        passage = plain_words(item)
        size = min(13, len(passage))
        for i in range(len(passage) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == passage[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(words)


def made_up(seed):
    rng = random.Random(seed)
    some = lambda n: " ".join(rng.choice("Ab c dé e 漢 7".split()) for _ in range(n))
    items = [(f"q{k}", some(rng.choice([1, 2, 5, 13, 14, 40])) + " end") for k in range(25)] + [
        ("q1", None), (None, some(9)), ("empty", "..."), ("copy", "Ab c, dé end"), ("copy", "Ab c, dé end")]
    rows = [(i, some(rng.randrange(60)) + ", " + (items[i % 25][1] if i % 2 else "") + " " + some(rng.randrange(200)))
            for i in range(40)] + [(50, None), (51, ""), (3, "Ab c dé END"), (None, items[3][1])]
    return rows, items


@pytest.mark.parametrize("room", [400_000, 20])
def test_hits_match_plain_search(spark, documents, monkeypatch, room):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BLOCKS", room)
    rows, items = made_up(room)
    tests = spark.createDataFrame(items, "item_id STRING, text STRING")
    got = decontamination.contamination(documents(rows), tests).collect()
    found = sorted(((r.key.id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got), key=repr)
    assert found == sorted(((i, *plain_row(t, items)) for i, t in rows), key=repr)
    kept = decontamination.drop_contaminated(documents(rows), tests)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(
        repr(row) for row in rows if not plain_row(row[1], items)[3])


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id STRING, text STRING")
    assert decontamination.drop_contaminated(documents([(1, "a b")]), none).count() == 1
    assert decontamination.drop_contaminated(documents([]), none).count() == 0
