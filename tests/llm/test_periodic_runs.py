"""Periodic runs against a search that tries every period at every place."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from modsift.llm import periodic_runs
from modsift.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, collapse_runs, find_runs, summarise_runs


def every_run(words):
    found, n = {}, len(words)
    for period in range(1, n // MIN_REPEATS + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(MIN_WORDS, MIN_REPEATS * period):
                found.setdefault((i, j - i + period), period)       # smallest period first
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def searched(texts):
    codes, sizes, own = [], [], 10 ** 6
    for text in texts:
        codes += [*text, own]
        own += 1
        sizes.append(len(text) + 1)
    found = find_runs(np.array(codes, np.int64), np.array(sizes, np.int64)).tolist()
    begins = np.cumsum([0, *sizes])
    return [[(s - b, length, p) for s, length, p in found if b <= s < e] for b, e in zip(begins, begins[1:])]


piece = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(piece, max_size=5), min_size=1, max_size=4))
def test_equals_every_run(texts):
    texts = [[w for words, times in text for w in words * times] for text in texts]
    assert searched(texts) == list(map(every_run, texts))


def test_nested_and_long_periods():
    rng = np.random.default_rng(3)
    for period in (7, 8, 15, 16, 31, 64, 100, 257):
        for tail in (0, 1, period - 1):
            base = rng.integers(0, 50, period).tolist()
            nested = [1] * (period - 1) + [2]              # a long repeat inside each period
            for words in (base, nested):
                text = [60, 61, *words * 4, *words[:tail], 62, 62]
                assert searched([text]) == [every_run(text)]


def test_documents(documents, monkeypatch):
    texts = {1: "go go go go go go now", 2: None, 3: "", 4: " a\tb\na b  a b a b c a b", 5: "x y z", 6: "é " * 2000}
    rows = [*texts.items(), (1, "a b"), (None, texts[1])]
    for block in (1 << 20, 4):
        monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", block)
        found = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed)
                 for r in collapse_runs(documents(rows)).collect()}
        assert found == {
            (1, 7): ([(0, 6, 1)], "go now"), (2, 0): ([], ""), (3, 0): ([], ""), (4, 11): ([(0, 8, 2)], "a b c a b"),
            (5, 3): ([], "x y z"), (6, 2000): ([(0, 2000, 1)], "é"), (1, 2): ([], "a b"), (None, 7): ([(0, 6, 1)], "go now")}
    assert collapse_runs(documents(rows).limit(0)).collect() == []


def test_summary(documents):
    rows = [(1, "a a a a a a b c b c b c b c b c b c d"), (2, "a b"), (3, None)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, summarise_runs(documents(rows)).collect())) == [
        (1, 2, 0, 6, 1, 6000, digest("0,6,1\n6,12,2\n"), digest("a b c d")),
        (2, 0, None, None, None, None, digest(""), digest("a b")),
        (3, 0, None, None, None, None, digest(""), digest(""))]
