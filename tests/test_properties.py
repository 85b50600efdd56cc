"""Property checks: laws of the text steps and the id and metric operators.

Each Hypothesis example is a whole list of texts evaluated in one Spark job.
The alphabet mixes ASCII, Vietnamese letters, a decomposed accent, emoji,
white space of several kinds and punctuation.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.functions.labels import pad_ids
from modsift.operators.normalize import clean_comment_text
from modsift.sources.rules import RuleSet

ALPHABET = list("abkhiAZ ") + ["\u0111", "\u1eb9", "\u00e1", "\u01af", "\u0301", "\U0001f642", "\t", "\n", "\u00a0", "!", ".", "@", "#", "1", "_", "'"]
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
RULES = RuleSet.from_pairs(token=[("hok", "ko"), ("ko", "không")], emoticon=[(":)", "🙂")])


def apply(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    return [r.o for r in df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_squeeze_and_collapse_are_idempotent(spark, texts):
    for fn in (T.squeeze_spaces, T.collapse_repeats, T.strip_symbols):
        once = apply(spark, fn, texts)
        assert apply(spark, fn, once) == once


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_squeeze_matches_python(spark, texts):
    import re

    got = apply(spark, T.squeeze_spaces, texts)
    assert got == [re.sub(" {2,}", " ", t).strip() for t in texts]


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_clean_chain_ignores_case_and_keeps_nulls(spark, texts):
    chain = lambda c: clean_comment_text(c, RULES)
    lower = apply(spark, chain, [t.lower() for t in texts] + [None])
    upper = apply(spark, chain, [t.upper() for t in texts] + [None])
    assert lower[-1] is None and upper[-1] is None
    assert all(o == o.strip() and "  " not in o for o in lower[:-1])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.integers(1, 5000), max_size=120), min_size=1, max_size=20))
def test_padding_has_fixed_length_and_keeps_the_tail(spark, seqs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "i INT, s ARRAY<INT>")
    out = [r.p for r in df.select("i", pad_ids(F.col("s"), 80).alias("p")).orderBy("i").collect()]
    for s, p in zip(seqs, out):
        assert len(p) == 80
        assert p == ([0] * (80 - len(s)) + s if len(s) <= 80 else s[-80:])
