"""Hand-derived cases for each normalisation step.

The dictionaries below are small samples written for these tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.operators.normalize import clean_comment_text
from modsift.operators.senses import context_words, sense_tokens
from modsift.sources.rules import RuleSet, resolve_chains

RULES = RuleSet.from_pairs(
    emoticon=[(":)", "🙂"), (":(", "🙁"), ("<3", "❤")],
    emoji_word=[("🙂", "vui"), ("🙁", "buồn"), ("❤", "yêu")],
    phrase=[("v/v", "về việc"), ("đ/c", "địa chỉ")],
    token=[("hok", "ko"), ("ko", "không"), ("dc", "được")],
    compound=[("học sinh", "học_sinh"), ("sinh viên", "sinh_viên"), ("địa chỉ", "địa_chỉ")],
)


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    rows = df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


CASES = [
    (lambda c: T.emoticons_to_emoji(c, RULES.emoticon), "hay:)", "hay 🙂"),
    (T.strip_urls, "xem https://a.example/x?y=1, nhé", "xem nhé"),
    (T.strip_urls, "awww.dễ thương", "a thương"),
    (T.strip_emails, "gửi a@b.example nhé", "gửi nhé"),
    (T.strip_emails, "chào @an. khỏe không", "chào @an. khỏe không"),
    (T.strip_emails, "@an xin chào. bạn", "@an xin chào. bạn"),
    (T.strip_tags, "@an hay #hot c#sharp # x", "hay c # x"),
    (T.drop_digit_tokens, "năm 2022 có 5k\nngười", "năm có người"),
    (T.strip_sentence_marks, "hay,quá!", "hay quá"),
    (T.normalize_laughter, "vui kkkk", "vui ha ha"),
    (T.normalize_laughter, "kk kkk", "ha ha ha ha"),
    (lambda c: T.expand_phrases(c, RULES.phrase), "v/v v/v v/v", "về việc v/v về việc"),
    (T.strip_emoji, "hay🙂quá", "hay quá"),
    (T.collapse_repeats, "đẹẹẹp quáááá xoong !!!", "đẹp quá xong !!!"),
    (T.strip_symbols, "a_b [c] it's “x” 12 a\\b…", "a b c it's x a b…"),
    (lambda c: T.expand_tokens(c, RULES.token_resolved), "hok dc", "không được"),
    (lambda c: T.emoji_to_words(c, RULES.emoji_word), "hay🙂", "hay vui"),
    (lambda c: T.segment_words(c, RULES.compounds), "học sinh viên", "học_sinh viên"),
    (lambda c: T.segment_words(c, RULES.compounds), "gửi  địa\tchỉ nhé", "gửi địa_chỉ nhé"),
    (T.squeeze_spaces, "  a   b\t \n", "a b"),
    (T.squeeze_spaces, "  a  \tb ", "a \tb"),
]


@pytest.mark.parametrize("fn,text,expected", CASES)
def test_step_examples(spark, fn, text, expected):
    assert run(spark, fn, [text]) == [expected]


@pytest.mark.parametrize("fn", [c[0] for c in CASES])
def test_null_stays_null(spark, fn):
    assert run(spark, fn, [None]) == [None]


def test_full_clean_chain(spark):
    text = "Hayyy :) KKK ko dc!!! #hot 5k https://a.example/x"
    assert run(spark, lambda c: clean_comment_text(c, RULES), [text]) == ["hay ha ha không được"]


def test_clean_chain_edges(spark):
    out = run(spark, lambda c: clean_comment_text(c, RULES), ["", "   ", None, "HOK DC", "hok dc"])
    assert out == ["", "", None, "không được", "không được"]


def test_flags(spark):
    assert run(spark, T.has_repeated_char, ["a!!", "ab", "", None, "a  b"]) == [True, False, False, None, False]
    assert run(spark, T.has_space, ["a!!", "a b", "a\tb", "", None]) == [False, True, False, False, None]
    assert run(spark, T.has_non_letter, ["a!!", "ab", "", "é", None]) == [True, False, False, True, None]


def test_resolve_chains_order_matters():
    assert resolve_chains([("hok", "ko"), ("ko", "không")]) == {"hok": "không", "ko": "không"}
    assert resolve_chains([("ko", "không"), ("hok", "ko")]) == {"ko": "không", "hok": "ko"}
    assert resolve_chains([("a", "b"), ("b", "a"), ("a", "c")]) == {"a": "c", "b": "c"}


def test_idempotent_steps(spark):
    texts = ["aa  bb\t\tcc  ", "đẹẹẹp quáááá", "  x  ", "kk haha"]
    for fn in (T.squeeze_spaces, T.collapse_repeats):
        once = run(spark, fn, texts)
        assert run(spark, fn, once) == once


def test_long_text_without_at_is_fast(spark):
    # A made-up 30,000-character comment with no spaces or @.
    long = "x" * 30000
    assert run(spark, T.strip_emails, [long]) == [long]
    assert run(spark, T.drop_digit_tokens, [long + "1"]) == [""]


def test_sense_tokens_name_each_word_once(spark):
    text = "đi ko  ko ko \u00a0về nhà ko"
    row = spark.createDataFrame([("ko", 7, 9, text)], "abb STRING, start_index INT, end_index INT, cmt STRING")
    tokens = row.select(sense_tokens(*map(F.col, row.columns), context_words(F.col("cmt")))).first()[0]
    assert tokens[:3] == ["abb=ko", "ko|L=ko", "ko|R=ko"]
    assert sorted(tokens[3:]) == sorted({f"ko|w={w}" for w in re.split(r"[ ]+", text)})
