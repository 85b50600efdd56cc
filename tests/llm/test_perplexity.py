"""Probabilities add up to one, and text unlike the trusted one is dropped."""

import os
import random

import numpy as np
import pytest

from modsift.llm import perplexity
from modsift.session import local_path, work_dir


def test_probabilities_add_up(documents):
    texts = ["the cat sat on the mat", "the dog sat", "a cat ran on a mat", "the the the", None, ""]
    model = perplexity.PairModel(perplexity.train(documents(list(enumerate(texts)))))
    vocabulary = sorted({w for t in texts for w in (t or "").split()})
    for before in ("the", "sat", "never-seen"):
        keys = [perplexity.word_hashes(f"{before} {w}") for w in [*vocabulary, "unseen"]]
        after, alone = model.probabilities(*np.array([k[1:] for k in keys]).T)
        assert after.sum() == pytest.approx(1) and alone.sum() == pytest.approx(1)


def test_unusual_texts_are_dropped(spark, documents):
    rng = random.Random(9)
    subjects, verbs = ["the river", "a farmer", "our boat", "the old mill"], ["follows the road", "waits for rain", "turns at dawn"]
    prose = lambda: " ".join(f"{rng.choice(subjects)} {rng.choice(verbs)} and" for _ in range(20))
    rows = [(i, prose()) for i in range(400)] + [(1000, " ".join(f"z{k}" for k in range(80))), (1001, None), (1002, "")]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)] + [(None, 1, 0), (1000, None, None), (1001, 0, 1)],
                                   "doc_id BIGINT, quality INT, toxic INT")
    got = {r.doc_id: r.kept for r in perplexity.judge(documents(rows), labels).collect()}
    assert len(got) == len(rows) and not any(got[i] for i in (1000, 1001, 1002))
    assert sum(got[i] for i in range(400)) >= 395
    assert perplexity.judge(documents([]), labels.limit(0)).collect() == []


def test_few_insults_in_long_texts_are_found(spark, documents):
    rng = random.Random(5)
    words, insults = [f"word{k}" for k in range(1500)], ["insultone", "insulttwo", "insultthree"]   # made up for the test

    def text(toxic):
        found = [rng.choice(words) if rng.random() < 0.9 else f"rare{rng.randrange(10 ** 6)}" for _ in range(150)]
        for _ in range(3 * toxic):
            found[rng.randrange(150)] = rng.choice(insults)
        return " ".join(found)

    toxic = {i: int(i % 4 == 0) for i in range(800)}
    docs = documents([(i, text(t)) for i, t in toxic.items()])
    labels = spark.createDataFrame([(i, 1, t) for i, t in toxic.items() if i < 600], "doc_id BIGINT, quality INT, toxic INT")
    judged = perplexity.judge(docs, labels).cache()
    kept = {r.doc_id: r.kept for r in judged.collect()}
    new = range(600, 800)
    assert sum(kept[i] for i in new if toxic[i]) <= 2
    assert sum(kept[i] for i in new if not toxic[i]) >= 135
    counts = {r.trusted: (r.documents, r.dropped) for r in perplexity.caught(judged, labels).collect()}
    assert counts[False][1] >= 0.95 * counts[False][0] and counts[True][1] <= 0.1 * counts[True][0]


def test_training_texts_are_bounded_in_bytes(documents):
    """Only the documents themselves bound them: each is trained on, whole."""
    docs = documents([(i, "some words " * (200 if i % 5 == 0 else 10)) for i in range(40)] + [(50, None)])
    got = [r.text for r in perplexity.training_texts(docs, docs.select("doc_id")).collect()]
    assert sum(len(t or "") for t in got) == 11 * (8 * 200 + 32 * 10) and len(got) == 41


def test_weights_that_tasks_do_not_hold_count_too(spark, documents, monkeypatch):
    rng = random.Random(3)
    docs = documents([(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(i % 40))) for i in range(400)])
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id BIGINT, quality INT, toxic INT")
    judged = lambda: {r.doc_id: (r.kept, r.perplexity) for r in perplexity.judge(docs, labels).collect()}
    whole = judged()
    monkeypatch.setattr(perplexity, "HELD_ROWS", 100)
    part = judged()
    assert {i: kept for i, (kept, _) in whole.items()} == {i: kept for i, (kept, _) in part.items()}
    assert all(part[i][1] == pytest.approx(p) for i, (_, p) in whole.items())


def test_only_weights_that_exist_are_joined(documents, monkeypatch):
    monkeypatch.setattr(perplexity, "HELD_ROWS", 20)
    weights = perplexity.train(documents([(i, f"often often rare{i}") for i in range(200)]))
    model = perplexity.PairModel(weights)
    own, new = (perplexity.word_hashes(" ".join(f"{word}{i}" for i in range(200))) for word in ("rare", "new"))
    none = np.full(200, perplexity.NONE)
    assert model.least and model.find(perplexity.weight_keys(none, own[1:]))[1].all()
    assert model.find(perplexity.weight_keys(none, new[1:]))[1].sum() <= 2


def test_joins_in_parts_are_whole_and_leave_the_disk(spark, documents, monkeypatch):
    docs = documents([(i, " ".join(f"w{k * k % (97 + i)}" for k in range(i, 3 * i))) for i in range(200)])
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(150)], "doc_id BIGINT, quality INT, toxic INT")
    whole = {r.doc_id: r.perplexity for r in perplexity.judge(docs, labels).collect()}
    for name, value in (("HELD_ROWS", 100), ("PARTS", 3), ("PART_ROWS", 100)):
        monkeypatch.setattr(perplexity, name, value)
    folder = local_path(work_dir(spark))
    before = set(os.listdir(folder))
    judged = perplexity.judge(docs, labels)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left <= {"labelled-documents", "perplexities", "perplexity-limits"}
    assert {r.doc_id: r.perplexity for r in judged.collect()} == pytest.approx(whole)
