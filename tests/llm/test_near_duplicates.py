"""Groups equal those of comparing every pair of shingle sets."""

import random

import numpy as np
import pytest

from modsift.llm import near_duplicates


def plain_set(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows):
    sets = [(i, plain_set(t)) for i, t in rows]
    least = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if None not in (a, b) and x and least[a] < least[b] and 100 * len(x & y) >= 85 * len(x | y):
                    least[b], changed = least[a], True
    return sorted(((i, len(x), least.get(i), i is None or least[i] == i) for i, x in sets), key=repr)


def near_copies(seed, count=30):
    rng = random.Random(seed)
    rows = [(None, "one two three four five six"), (900, None), (901, ""), (902, " \t"), (903, "a b"), (904, "A  b"),
            (905, "one two three four five six")]
    for k in range(count):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(30, 120))]
        for copy in range(rng.randrange(1, 5)):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(words))] = "Changed"
            rows.append((rng.randrange(10 ** 6) * 1000 + k, " ".join(changed)))
    return rows


@pytest.mark.parametrize("room, many", [(1_000_000, 16), (1_000_000, 0), (150, 16)])
def test_groups_match_all_pairs(documents, monkeypatch, room, many):
    monkeypatch.setattr(near_duplicates, "MANY", many)               # 0 compares all candidates at once
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", room)      # small rooms split nodes into blocks
    rows = near_copies(room)
    rows.append(rows[-1])
    got = near_duplicates.near_duplicates(documents(rows)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_groups(rows)


def test_shared_shingles_are_counted():
    rng = random.Random(4)
    sets = [np.unique(np.array([rng.randrange(40) for _ in range(rng.randrange(1, 30))], np.uint64)) for _ in range(25)]
    overlaps = near_duplicates.Overlaps(sets)
    for k, own in enumerate(sets):
        shared = overlaps.shared(k).tolist()
        expected = [len(set(own.tolist()) & set(other.tolist())) for other in sets]
        assert all(got == want for j, (got, want) in enumerate(zip(shared, expected)) if j != k)


def test_one_of_each_group_stays(documents):
    rows = near_copies(1, 8)
    docs = documents(rows)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(
        repr(i) for i, _, _, keep in plain_groups(rows) if keep)
    assert near_duplicates.near_duplicates(documents([])).collect() == []


def test_copies_of_each_text_of_a_doc_id_are_linked(documents):
    texts = [" ".join(f"{name}{k}" for k in range(100)) for name in ("one", "two")]
    rows = [(5, texts[0]), (5, texts[1]), (6, texts[0] + " more"), (7, texts[1] + " more")]
    # In one task, whichever text comes first.
    for order in (rows, rows[::-1]):
        signed = near_duplicates.signatures(documents(order), 8).drop("set_key").toArrow()
        members = signed.append_column("text", [[text for _, text in order]])
        links = near_duplicates.linked(members, 85).to_pylist()
        assert {frozenset(link.values()) for link in links} == {frozenset((5, 6)), frozenset((5, 7))}
    got = near_duplicates.near_duplicates(documents(rows)).collect()
    assert {r.component_id for r in got} == {5}
