"""Feature queries against plain-Python computations over the test tables."""

import math
import os
from collections import Counter

import pytest
import regex

from modsift.plans import features as PF
from modsift.plans import senses as PS
from modsift.sources.tables import read_table

WORD_FILTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def occurrences(text, term):
    """Every position where the term stands between spaces or text edges."""
    out = []
    for p in range(len(text) - len(term) + 1):
        if text[p:p + len(term)] != term:
            continue
        before_ok = p == 0 or text[p - 1] == " "
        end = p + len(term)
        after_ok = end == len(text) or text[end] == " "
        if before_ok and after_ok:
            out.append((p, end))
    return out


def test_find_ambiguous_terms(spark, base):
    corpus = read_table(spark, base, "labelled_corpus").collect()
    terms = {r.abb for r in read_table(spark, base, "ambiguous_terms").collect() if r.abb}
    want = sorted(
        (r.sample_id, t, s, e)
        for r in corpus if r.free_text is not None
        for t in terms for s, e in occurrences(r.free_text[:8000], t)
    )
    got = sorted(tuple(r) for r in PS.find_ambiguous_terms(spark, base).collect())
    assert got == want


def test_sense_tfidf(spark, base):
    examples = read_table(spark, base, "sense_examples").collect()
    merged = {(r.abb, r.start_index, r.end_index, r.cmt, r.origin) for r in examples}
    docs = [m[3] for m in merged]
    terms_of = {c: regex.findall(r"[\p{L}\p{M}\p{Nd}_]{2,}", c.lower()) for c in set(docs)}
    total = Counter(t for d in docs for t in terms_of[d])
    df = Counter(t for d in docs for t in set(terms_of[d]))
    vocab = sorted(sorted(total, key=lambda t: (-total[t], t))[:1200])
    index = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    want = {}
    for c, ts in terms_of.items():
        tf = Counter(t for t in ts if t in index)
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(c, t)] = (index[t], v / norm)
    got = {(r.cmt, r.term): (r.term_index, r.weight) for r in PS.sense_tfidf(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (i, w) in want.items():
        assert got[k][0] == i and got[k][1] == pytest.approx(w, rel=1e-9)


def py_words(text):
    return [w for w in text.lower().translate(str.maketrans(WORD_FILTERS, " " * len(WORD_FILTERS))).split(" ") if w]


def test_fit_word_index(spark, base):
    cleaned = PF.cleaned_training_texts(spark, base).collect()
    counts = Counter(w for r in cleaned for w in py_words(r.text))
    ranked = sorted(counts, key=lambda w: (-counts[w], w))
    want = {w: (i + 1, counts[w]) for i, w in enumerate(ranked)}
    got = {r.word: (r.word_id, r["count"]) for r in PF.fit_word_index(spark, base).collect()}
    assert got == want


def test_words_to_ids(spark, base):
    from modsift.sources import messages as M

    vocab = {r.word: r.word_id for r in read_table(spark, base, "word_index").collect()}
    records = M.well_formed(M.scored_records(read_table(spark, base, "scored_messages"))).collect()
    want = {(r.partition, r.offset): [vocab[w] for w in py_words(r.clean_comment) if w in vocab]
            for r in records if r.clean_comment is not None}
    got = {(r.partition, r.offset): r.ids for r in PF.words_to_ids(spark, base).collect()}
    assert got == want


def test_sense_features(spark, base):
    examples = read_table(spark, base, "sense_examples").collect()
    merged = {(r.abb, r.start_index, r.end_index, r.cmt, r.origin) for r in examples}
    abbs = sorted({r.abb for r in examples})
    width = len(abbs)
    tfidf = {}
    for r in PS.sense_tfidf(spark, base).collect():
        tfidf.setdefault(r.cmt, []).append((r.term_index, r.weight))
    vocab_size = 1 + max(i for entries in tfidf.values() for i, _ in entries)
    got = {(r.abb, r.start_index, r.end_index, r.cmt, r.origin): (r.size, r.indices, r.values)
           for r in PS.sense_features(spark, base).collect()}
    assert got.keys() == merged
    for key, (size, indices, values) in got.items():
        abb, start, end, cmt, _ = key
        positions = [p for p in range(max(start, 0), min(end, 8000))]
        entries = sorted(tfidf.get(cmt, []))
        want_idx = [abbs.index(abb)] + [width + p for p in positions] + [width + 8000 + i for i, _ in entries]
        want_val = [1.0] + [1.0] * len(positions) + [w for _, w in entries]
        assert size == width + 8000 + vocab_size
        assert indices == want_idx and indices == sorted(indices)
        assert values == pytest.approx(want_val)
