"""Counts equal plain ones; limits follow each group; clean texts stay."""

import random
import re

from modsift.llm import quality


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_match_plain_ones(documents):
    rng = random.Random(4)
    words = ["a", "b", "cd", "#x", "$", "😀😀", "\n", "line one\n", "\x0b", " ", "<b>"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "one two three four five six seven eight nine " * 4), (102, "x\r\nx\r\n")]
    got = quality.with_measures(documents(rows)).collect()
    assert [tuple(r.measures)[:6] for r in got] == [plain_counts(t) for _, t in rows]


def test_limits_follow_the_group(spark, documents):
    rng = random.Random(6)
    prose = lambda extra="": " ".join(rng.choice(["river", "stone", "light", "walks"]) + extra for _ in range(40)) + str(rng.random())
    plain = [(i, prose()) for i in range(300)]
    marked = [(i, prose("#")) for i in range(1000, 1300)]            # usual in this source
    odd = [(2000, prose("#")), (2001, None), (2002, "too short")]
    docs = documents(plain + odd).union(documents(marked, lang=None, source="code"))
    kept = quality.keep_good_documents(spark, docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i, _ in plain + marked if not plain_counts(dict(plain + marked)[i])[5]}
    assert quality.keep_good_documents(spark, documents([])).collect() == []


def test_sketches_merge(documents):
    rows = [(i, "word " * (20 + i) + "#" * i) for i in range(30)]
    whole = quality.sketch(quality.with_measures(documents(rows)))
    halves = quality.sketch(quality.with_measures(documents(rows[:11]))).union(
        quality.sketch(quality.with_measures(documents(rows[11:]))))
    merged = halves.groupBy("lang", "source", "measure", "bucket").sum("n")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
