"""Scores equal those of a plain byte-by-byte model, whatever the tasks hold."""

import random
import zlib
from collections import Counter
from math import log10

import pytest

from modsift.llm import byte_model


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def lowered(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def plain_score(data, follows):
    """log10 probability of the bytes and their end, one byte at a time."""
    padded, score = bytes(5) + data + b"\0", 0.0
    for at in range(5, len(padded)):
        byte, excluded = padded[at], set()
        for order in (5, 2, 1, 0):
            seen = follows.get((order, padded[at - order:at]))
            if seen is None:
                continue
            left = {b: n for b, n in seen.items() if b not in excluded}
            total = sum(left.values())
            if byte in left:
                score += log10((left[byte] - 0.5) / total)
                break
            if left:
                score += log10(0.5 * len(left) / total)
            excluded = set(seen)
        else:
            score -= log10(256 - len(excluded))
    return score


def plain_rows(rows):
    follows, words = {}, Counter()
    for doc_id, text in rows:
        if not is_held_out(doc_id):
            padded = bytes(5) + lowered(text) + b"\0"
            for at in range(5, len(padded)):
                for order in (5, 2, 1, 0):
                    follows.setdefault((order, padded[at - order:at]), Counter())[padded[at]] += 1
            words.update([*lowered(text).split(), None])
    total = sum(words.values())
    for doc_id, text in rows:
        tokens = [*lowered(text).split(), None]
        yield (doc_id, is_held_out(doc_id), len(tokens), sum(t in words for t in tokens), total,
               sum(log10((words[t] + 1) / (total + len(words) + 1)) for t in tokens),
               plain_score(lowered(text), follows))


@pytest.mark.parametrize("held", [(10 ** 6, 10 ** 6), (40, 5), (0, 0)])
def test_scores_match_plain_model(spark, documents, held):
    rng = random.Random(5)
    vocabulary = ["the", "The", "cat", "sat", "mat", "añb", "漢字", "x\x0by", "on it", "q" * 30]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(40)]
    rows += [(None, "no id"), (50, None), (51, ""), (52, " \n "), (3, rows[3][1]), (53, "Zebra \0 zz")]
    got = sorted(map(tuple, byte_model.score_documents(documents(rows), *held).collect()), key=repr)
    want = sorted(plain_rows(rows), key=repr)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:])


def test_no_documents_and_nothing_to_train_on(documents):
    assert byte_model.score_documents(documents([])).collect() == []
    only = next(i for i in range(100) if is_held_out(i))
    row = byte_model.score_documents(documents([(only, "ab")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)
    assert row.score == pytest.approx(-3 * log10(256))
