"""The comment normalisation chain and token lookups.

``clean_comment_text`` builds one column expression from the ordered steps,
each followed by space squeezing; it touches no other row, so the same
expression serves a batch table and a stream without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.sources.rules import RuleSet

# The steps of the serving chain, in order.
CLEAN_STEPS = [
    "lowercase", "emoticons_to_emoji", "strip_urls", "strip_emails", "strip_tags",
    "drop_digit_tokens", "strip_sentence_marks", "normalize_laughter", "expand_phrases",
    "emoticons_to_emoji", "strip_emoji", "collapse_repeats", "strip_symbols", "expand_tokens",
]

# The same chain with the older forms of two steps.
COMPATIBLE_STEPS = [{"strip_emails": "strip_emails_between_ats", "normalize_laughter": "normalize_laughter_everywhere"}.get(
    name, name) for name in CLEAN_STEPS]


def apply_step(name: str, c: Column, rules: RuleSet) -> Column:
    if name == "lowercase":
        return T.squeeze_spaces(T.lowercase(c))
    if name == "emoticons_to_emoji":
        return T.emoticons_to_emoji(c, rules.emoticon)
    if name == "emoji_to_words":
        return T.emoji_to_words(c, rules.emoji_word)
    if name == "expand_phrases":
        return T.expand_phrases(c, rules.phrase)
    if name == "expand_tokens":
        return T.expand_tokens(c, rules.token_resolved)
    if name == "segment_words":
        return T.segment_words(c, rules.compounds)
    return getattr(T, name)(c)


def clean_comment_text(c: Column, rules: RuleSet, steps: list[str] = CLEAN_STEPS) -> Column:
    """Lower-casing through token expansion, each step then squeezed."""
    resolved = rules.token_resolved
    out = c
    for name in steps:
        if name == "expand_tokens":
            out = T.expand_tokens(out, resolved)
        else:
            out = apply_step(name, out, rules)
    return out


def clean_column(df: DataFrame, source: str, target: str, rules: RuleSet) -> DataFrame:
    return df.withColumn(target, clean_comment_text(F.col(source), rules))


def token_dictionary(spark: SparkSession, rules: RuleSet) -> DataFrame:
    """The resolved token dictionary as a small table (bounded by the loader)."""
    pairs = sorted(rules.token_resolved.items())
    return spark.createDataFrame(pairs, "token STRING, replacement STRING")


def lookup_tokens(texts: DataFrame, id_col: str, text_col: str, rules: RuleSet) -> DataFrame:
    """One row per token with its position and, when a rule matched, the
    result of walking the token dictionary from it.

    A broadcast hash join against the resolved dictionary: its size is bounded
    when the rules are loaded, and the token side is never shuffled.
    """
    toks = texts.select(
        id_col, F.posexplode(T.tokens(F.col(text_col))).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))
    dictionary = token_dictionary(texts.sparkSession, rules)
    return toks.join(F.broadcast(dictionary), "token", "left").select(
        id_col, "position", "token", "replacement"
    )
