"""Learned subwords against joining one pair at a time."""

import re
from collections import Counter

import pytest

from modsift.operators import subwords
from modsift.plans import features
from modsift.session import scratch_path
from modsift.sources.tables import read_table


def one_at_a_time(texts, joins):
    words = Counter(w for t in texts for w in re.findall(r"\S+", t))
    split = {w: list(w) for w in words}
    for _ in range(joins):
        pairs = Counter()
        for w, pieces in split.items():
            for pair in zip(pieces, pieces[1:]):
                pairs[pair] += words[w]
        if not pairs:
            break
        a, b = min(pairs, key=lambda p: (-pairs[p], p))
        for w, pieces in split.items():
            if a + b in w:
                joined, k = [], 0
                while k < len(pieces):
                    both = pieces[k:k + 2] == [a, b]
                    joined.append(a + b if both else pieces[k])
                    k += 1 + both
                split[w] = joined
    return sum(len(split[w]) * n for w, n in words.items())


def test_learned_subwords(spark, sf0001):
    path = scratch_path(spark, "subword-test")
    found = {r.sample_id: r.pieces for r in features.learn_subwords(spark, sf0001, path).collect()}
    corpus = read_table(spark, sf0001, "labelled_corpus").collect()
    assert len(found) == len(corpus)
    by_word = {}
    for r in corpus:
        pieces = found[r.sample_id]
        assert (None if pieces is None else "".join(pieces)) == r.free_text
        for p in pieces or []:
            assert len(p) == 1 or not re.search(r"\s", p)
    vocabulary = {r.piece for r in spark.read.parquet(path).collect()}
    used = {p for pieces in found.values() for p in pieces or [] if len(p) > 1}
    assert used <= vocabulary and len(vocabulary) <= subwords.JOINS
    train = [r for r in corpus if r.split == "train" and r.free_text]
    ours = sum(not p.isspace() for r in train for p in found[r.sample_id])
    assert ours <= 1.05 * one_at_a_time([r.free_text for r in train], subwords.JOINS)


@pytest.mark.parametrize("word, pieces", [("aaaaa", ["aa", "aa", "a"]), ("xabx", ["x", "ab", "x"]), ("é", ["é"]), ("", [])])
def test_split_word(word, pieces):
    assert subwords.split_word(word, {("a", "a"): 0, ("a", "b"): 1}) == pieces
