"""Repeats and removed bytes equal those found by looking up every string."""

import hashlib
import random
from collections import defaultdict

import pytest

from modsift.llm import repeated_passages


def plain_rows(rows):
    first = {}
    for doc_id, text in rows:
        data, order = (text or "").encode(), -1 if doc_id is None else doc_id
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], order), order)
    for doc_id, text in rows:
        data, order = (text or "").encode(), -1 if doc_id is None else doc_id
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < order:
                gone[i:i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept


def shared_rows(seed, periodic=("x" * 120, "ab" * 40, "\0" * 70)):
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choice("abc dé漢") for _ in range(n))
    passages = [some(rng.randrange(48, 200)) for _ in range(6)] + [*periodic]
    rows = [(None, None), (1, ""), (2, "short"), (3, passages[0]), (None, passages[1] + "!")]
    rows += [(i, "".join(part for _ in range(3) for part in (some(30), rng.choice(passages))))
             for i in rng.sample(range(10, 500), 40)]
    return rows + [rows[-1], (600, passages[0][:60] * 2), (601, "y" * 3000), (602, "y" * 2000)]


@pytest.mark.parametrize("frequent, chunk", [(20_000, 1 << 20), (20_000, 500), (4, 500)])
def test_removal_matches_plain_search(documents, monkeypatch, frequent, chunk):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    monkeypatch.setattr(repeated_passages, "TASK_STRETCHES", 50)
    rows = shared_rows(frequent + chunk)
    got = [(*r[:5], bytes(r[5])) for r in repeated_passages.without_repeats(documents(rows)).collect()]
    assert sorted(got, key=repr) == sorted(plain_rows(rows), key=repr)


@pytest.mark.parametrize("frequent", [20_000, 4])
@pytest.mark.parametrize("periodic", [(), ("x" * 120, "ab" * 40)])
def test_groups_hold_all_places(documents, monkeypatch, frequent, periodic):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rows = [(i, text) for i, text in enumerate(text for _, text in shared_rows(7, periodic)[:40])]
    texts = {i: (text or "").encode() for i, text in rows}
    groups = defaultdict(set)
    for r in repeated_passages.repeat_groups(documents(rows)).collect():
        assert r.length == len(r.passage) >= 50
        groups[bytes(r.passage)].add((r.doc_id, r.start))
    strings = defaultdict(set)
    for i, data in texts.items():
        for k in range(len(data) - 49):
            strings[data[k:k + 50]].add((i, k))
    repeated = {place for places in strings.values() if len(places) > 1 for place in places}
    covered = set()
    for passage, places in groups.items():
        assert len(places) > 1
        same = {(i, k) for i, k in strings[passage[:50]] if texts[i].startswith(passage, k)}
        assert places <= same if periodic else places == same
        covered |= {(i, k + step) for i, k in places for step in range(len(passage) - 49)}
    assert covered == repeated


def plain_maximal_repeats(texts):
    """Every string of 50 bytes or more that can't grow to either side at all its places."""
    places = defaultdict(list)
    for t, text in enumerate(texts):
        for i in range(len(text) - 49):
            for j in range(i + 50, len(text) + 1):
                places[text[i:j]].append((t, i))
    for string, found in places.items():
        before = {texts[t][i - 1:i] or t for t, i in found}
        after = {texts[t][i + len(string):i + len(string) + 1] or t for t, i in found}
        if len(found) > 1 and len(before) > 1 and len(after) > 1:
            yield string, frozenset(found)


def test_maximal_repeats_match_plain_search():
    rng = random.Random(3)
    core = bytes(rng.choice(b"ab\0") for _ in range(70))
    texts = sorted({bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(4))) + core[rng.randrange(8):rng.randrange(58, 70)]
                    + bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(4))) for _ in range(60)})
    texts = [t for t in texts if len(t) >= 50]
    length, members, who, where = repeated_passages.maximal_repeats(texts, repeated_passages.np.ones(len(texts), int))
    got, at = {}, 0
    for n, size in zip(length, members):
        places = list(zip(who[at:at + size].tolist(), where[at:at + size].tolist()))
        got[texts[places[0][0]][places[0][1]:places[0][1] + n]] = frozenset(places)
        at += size
    assert got == dict(plain_maximal_repeats(texts))


def test_no_documents(documents):
    assert repeated_passages.without_repeats(documents([])).collect() == []
