"""Each text step against a plain-Python statement of its rule, over every
corpus text of the test tables (dirty white space, decomposed accents,
emoji, long values) and the tables' own rewrite dictionaries."""

import os
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.operators.normalize import clean_comment_text
from modsift.sources.rules import read_rules
from modsift.sources.tables import read_table


def squeeze(t):
    t = regex.sub(" {2,}", " ", t)
    return t.strip()


def strip_urls(t):
    return squeeze(regex.sub(r"https?://\S+|www\.\S+", " ", t))


def strip_emails(t):
    return squeeze(regex.sub(r"(?<![^\s@])[^\s@]++@[^\s@]+\.[^\s@]+", " ", t))


def strip_tags(t):
    return squeeze(regex.sub(r"(?:@|#|://)\S+", " ", t))


def drop_digit_tokens(t):
    return " ".join(w for w in t.split() if not any(unicodedata.category(c) == "Nd" for c in w))


def strip_sentence_marks(t):
    return squeeze(t.translate(str.maketrans(".,?!", "    ")))


def normalize_laughter(t):
    marks = ("kk", "kaka", "kiki", "haha", "hihi")
    return " ".join("ha ha" if any(m in w for m in marks) else w for w in t.split())


def strip_emoji(t):
    ranges = [(0x1F000, 0x1FAFF), (0x2600, 0x27BF), (0x2300, 0x23FF), (0x2B00, 0x2BFF),
              (0x3030, 0x3030), (0x303D, 0x303D), (0x3297, 0x3297), (0x3299, 0x3299),
              (0xFE0E, 0xFE0F), (0x200D, 0x200D), (0x20E3, 0x20E3), (0xE0020, 0xE007F)]
    out = "".join(" " if any(lo <= ord(c) <= hi for lo, hi in ranges) else c for c in t)
    return squeeze(out)


def is_word(c):
    cat = unicodedata.category(c)
    return cat[0] in "LM" or cat == "Nd" or c == "_"


def collapse_repeats(t):
    out = []
    for c in t:
        if out and out[-1] == c and is_word(c):
            continue
        out.append(c)
    return squeeze("".join(out))


SYMBOLS = set("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~“”´")


def strip_symbols(t):
    out, i = [], 0
    while i < len(t):
        c = t[i]
        if unicodedata.category(c) == "Nd":
            while i < len(t) and unicodedata.category(t[i]) == "Nd":
                i += 1
            out.append(" ")
            continue
        out.append(" " if c in SYMBOLS else c)
        i += 1
    return squeeze("".join(out))


def fold(t, rules, pad=True):
    for s, g in rules:
        t = t.replace(s, f" {g} " if pad else g)
    return t


def expand_phrases(t, rules):
    t = f" {t} "
    for s, g in rules:
        t = t.replace(f" {s} ", f" {g} ")
    return squeeze(t)


def expand_tokens(t, rules):
    out = []
    for w in t.split():
        for s, g in rules:
            if w == s:
                w = g
        out.append(w)
    return squeeze(" ".join(out))


def segment(t, compounds):
    words, out, i = t.split(), [], 0
    longest = max((len(k.split(" ")) for k in compounds), default=0)
    while i < len(words):
        for n in range(min(longest, len(words) - i), 0, -1):
            key = " ".join(words[i:i + n])
            if key in compounds:
                out.append(compounds[key])
                i += n
                break
        else:
            out.append(words[i])
            i += 1
    return " ".join(out)


def chain(t, r):
    steps = [
        lambda x: squeeze(x.lower()), lambda x: squeeze(fold(x, r.emoticon)), strip_urls, strip_emails,
        strip_tags, drop_digit_tokens, strip_sentence_marks, normalize_laughter,
        lambda x: expand_phrases(x, r.phrase), lambda x: squeeze(fold(x, r.emoticon)), strip_emoji,
        collapse_repeats, strip_symbols, lambda x: expand_tokens(x, r.token),
    ]
    for step in steps:
        t = step(t)
    return t


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    df = read_table(spark, base, "labelled_corpus").select("sample_id", "free_text").persist()
    return base, df, {r.sample_id: r.free_text for r in df.collect()}


CASES = {
    "squeeze_spaces": (T.squeeze_spaces, squeeze),
    "strip_urls": (T.strip_urls, strip_urls),
    "strip_emails": (T.strip_emails, strip_emails),
    "strip_tags": (T.strip_tags, strip_tags),
    "drop_digit_tokens": (T.drop_digit_tokens, drop_digit_tokens),
    "strip_sentence_marks": (T.strip_sentence_marks, strip_sentence_marks),
    "normalize_laughter": (T.normalize_laughter, normalize_laughter),
    "strip_emoji": (T.strip_emoji, strip_emoji),
    "collapse_repeats": (T.collapse_repeats, collapse_repeats),
    "strip_symbols": (T.strip_symbols, strip_symbols),
}


def compare(df, texts, spark_fn, py_fn):
    got = {r.sample_id: r.o for r in df.select("sample_id", spark_fn(F.col("free_text")).alias("o")).collect()}
    bad = [(k, texts[k][:60]) for k in texts if got[k] != (None if texts[k] is None else py_fn(texts[k]))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_rule(spark, corpus, name):
    _, df, texts = corpus
    compare(df, texts, *CASES[name])


def test_dictionary_steps_match_rules(spark, corpus):
    base, df, texts = corpus
    r = read_rules(spark, base)
    compare(df, texts, lambda c: T.emoticons_to_emoji(c, r.emoticon), lambda t: squeeze(fold(t, r.emoticon)))
    compare(df, texts, lambda c: T.emoji_to_words(c, r.emoji_word), lambda t: squeeze(fold(t, r.emoji_word)))
    compare(df, texts, lambda c: T.expand_phrases(c, r.phrase), lambda t: expand_phrases(t, r.phrase))
    compare(df, texts, lambda c: T.expand_tokens(c, r.token_resolved), lambda t: expand_tokens(t, r.token))
    compare(df, texts, lambda c: T.segment_words(c, r.compounds), lambda t: segment(t, r.compounds))


def test_clean_chain_matches_rules(spark, corpus):
    base, df, texts = corpus
    r = read_rules(spark, base)
    compare(df, texts, lambda c: clean_comment_text(c, r), lambda t: chain(t, r))


def test_flags_match_rules(spark, corpus):
    _, df, texts = corpus
    compare(df, texts, T.has_repeated_char, lambda t: any(a == b for a, b in zip(squeeze(t), squeeze(t)[1:])))
    compare(df, texts, T.has_non_letter, lambda t: any(unicodedata.category(c)[0] != "L" for c in t))
    compare(df, texts, T.has_space, lambda t: " " in t)
