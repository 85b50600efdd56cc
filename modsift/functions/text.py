"""Column expressions for comment-text normalisation.

Every step is a built-in Spark expression (regular expressions, ``replace``,
``translate``, array functions), so it runs inside whole-stage code
generation on the executors and works the same on a batch table and on a
stream. Steps that depend on a dictionary take the rules as plain Python
lists that :mod:`modsift.sources.rules` has loaded once, after checking their
size.

Patterns use Java regular expressions. ``(?U)`` makes ``\\s`` and ``\\S``
Unicode-aware; without it Java treats only ASCII white space as space.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modsift.functions.lookup import HashedLookup

# Regular expressions of the normalisation chain.
TOKEN = r"(?U)\S+"
WHITE_RUN = r"(?U)\s+"
# The characters of (?U)\s, trimmed at both ends without a look at the text between.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
URL = r"(?U)https?://\S+|www\.\S+"
# An address: a local part that starts at the text start, after white space
# or after an @, then @, then one run holding a dot with text on both sides.
EMAIL = r"(?U)(?<![^\s@])[^\s@]++@[^\s@]+\.[^\s@]+"
TAG = r"(?U)(?:@|#|://)\S+"
# A whole token that holds a digit (looked ahead once from the token start).
DIGIT_TOKEN = r"(?U)(?<!\S)(?=\S*?\p{Nd})\S+"
# Laughter markers; a token holding one of them becomes "ha ha".
LAUGHTER_MARKERS = ["kk", "kaka", "kiki", "haha", "hihi"]
LAUGH_TOKEN = r"(?U)(?<!\S)(?=\S*?(?:" + "|".join(LAUGHTER_MARKERS) + r"))\S+"
# A run of one repeated word character: letters, marks, decimal digits, "_".
REPEAT = r"([\p{L}\p{M}\p{Nd}_])\1+"
# Digits and the 34 symbols blanked before token lookup: ASCII punctuation
# without the apostrophe, then the curly double quotes and the acute accent.
SYMBOL_CHARS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" + "“”´"
SENTENCE_MARKS = ".,?!"
# Emoji code points: pictographs, dingbats, technical and arrow blocks, a few
# CJK symbols, variation selectors, the zero-width joiner, the keycap mark
# and the tag characters used by flag sequences.
EMOJI_RANGES = [
    (0x1F000, 0x1FAFF), (0x2600, 0x27BF), (0x2300, 0x23FF), (0x2B00, 0x2BFF),
    (0x3030, 0x3030), (0x303D, 0x303D), (0x3297, 0x3297), (0x3299, 0x3299),
    (0xFE0E, 0xFE0F), (0x200D, 0x200D), (0x20E3, 0x20E3), (0xE0020, 0xE007F),
]
ADJACENT = r"(?s)(.)\1"
NON_LETTER = r"\P{L}"

_REGEX_META = set("\\^$.|?*+()[]{}")


def _class_escape(chars: str) -> str:
    return "".join("\\" + c if c in "\\[]^-&" else c for c in chars)


def regex_quote(text: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return "".join("\\" + c if c in _REGEX_META else c for c in text)


EMOJI = "[" + "".join(
    f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in EMOJI_RANGES
) + "]"
SYMBOL = r"\p{Nd}+|[" + _class_escape(SYMBOL_CHARS) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c) -> Column:
    """Runs of U+0020 become one; white space at both ends is removed."""
    return F.btrim(F.regexp_replace(_col(c), " {2,}", " "), F.lit(WHITE))


def flatten_white(c) -> Column:
    """Tokens at white space joined by single spaces (``" ".join(s.split())``)."""
    return F.btrim(F.regexp_replace(_col(c), WHITE_RUN, " "))


def lowercase(c) -> Column:
    return F.lower(_col(c))


def fold_replace(c, rules: Sequence[tuple[str, str]], pad: bool = True) -> Column:
    """Apply literal replace rules in order, each seeing the previous output.

    With ``pad`` the replacement is surrounded by spaces. The rules are one
    literal array, so the plan does not grow with the dictionary.
    """
    pairs = [{"source": source, "target": f" {target} " if pad else target} for source, target in rules]
    table = F.from_json(F.lit(json.dumps(pairs)), "ARRAY<STRUCT<source: STRING, target: STRING>>")
    return F.aggregate(table, _col(c), lambda text, rule: F.replace(text, rule["source"], rule["target"]))


def emoticons_to_emoji(c, rules: Sequence[tuple[str, str]]) -> Column:
    return squeeze_spaces(fold_replace(c, rules))


def emoji_to_words(c, rules: Sequence[tuple[str, str]]) -> Column:
    return squeeze_spaces(fold_replace(c, rules))


def strip_urls(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), URL, " "))


def strip_emails(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), EMAIL, " "))


def strip_tags(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), TAG, " "))


def drop_digit_tokens(c) -> Column:
    return flatten_white(F.regexp_replace(_col(c), DIGIT_TOKEN, " "))


def strip_sentence_marks(c) -> Column:
    return squeeze_spaces(F.translate(_col(c), SENTENCE_MARKS, " " * len(SENTENCE_MARKS)))


def normalize_laughter(c) -> Column:
    return flatten_white(F.regexp_replace(_col(c), LAUGH_TOKEN, "ha ha"))


# Forms of the e-mail and laughter steps that models trained on older output need.
EMAIL_PIECES = r"(?<![^@])[^@]++@[^@]+\.[^@]+"


def strip_emails_between_ats(c) -> Column:
    """Cut the text at each @. From the left, a piece that is followed by one with
    a dot inside goes with it, spaces included."""
    return squeeze_spaces(F.regexp_replace(_col(c), EMAIL_PIECES, " "))


def normalize_laughter_everywhere(c) -> Column:
    """Turn each laughter token into ha ha, inside other words too. Once replaced,
    a token can't occur again, so repeats of it are skipped."""
    laughing = F.array_distinct(F.filter(tokens(c), lambda t: t.rlike("|".join(LAUGHTER_MARKERS))))
    return squeeze_spaces(F.aggregate(laughing, _col(c), lambda text, t: F.replace(text, t, F.lit(" ha ha "))))


def expand_phrases(c, rules: Sequence[tuple[str, str]]) -> Column:
    padded = F.concat(F.lit(" "), _col(c), F.lit(" "))
    return squeeze_spaces(fold_replace(padded, [(f" {source} ", target) for source, target in rules]))


def strip_emoji(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), EMOJI, " "))


def collapse_repeats(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), REPEAT, "$1"))


def strip_symbols(c) -> Column:
    return squeeze_spaces(F.regexp_replace(_col(c), SYMBOL, " "))


def expand_tokens(c, resolved: dict[str, str]) -> Column:
    """Whole-token lookup through the resolved token dictionary."""
    tokens = F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)
    lookup = HashedLookup(resolved)
    mapped = F.transform(tokens, lambda t: F.coalesce(lookup.get(t), t))
    return squeeze_spaces(F.array_join(mapped, " "))


# Marks around a matched compound; Unicode non-characters never occur in text.
_OPEN, _CLOSE = "﷐", "﷑"


def compound_pattern(sources: Sequence[str]) -> str | None:
    """One alternation of compounds, most tokens first, bounded by white space."""
    keys = sorted(set(sources), key=lambda s: (-len(s.split(" ")), s))
    if not keys:
        return None
    return r"(?<!\S)(" + "|".join(regex_quote(k) for k in keys) + r")(?!\S)"


def segment_words(c, compounds: dict[str, str]) -> Column:
    """Greedy longest match of compounds over the tokens, left to right.

    The text is first reduced to tokens joined by single spaces. One regex
    pass marks every match (the alternation lists longer compounds first, so
    the first alternative that matches at a token is the longest), then the
    marked pieces are swapped for their targets.
    """
    flat = flatten_white(c)
    pattern = compound_pattern([k for k in compounds if k == " ".join(k.split())])
    if pattern is None:
        return flat
    marked = F.regexp_replace(flat, pattern, _OPEN + "$1" + _CLOSE)
    pieces = F.split(marked, f"[{_OPEN}{_CLOSE}]")
    lookup = HashedLookup(compounds)
    swapped = F.transform(
        pieces, lambda p, i: F.when(i % 2 == 1, F.coalesce(lookup.get(p), p)).otherwise(p)
    )
    return F.array_join(swapped, "")


def has_repeated_char(c) -> Column:
    return squeeze_spaces(c).rlike(ADJACENT)


def has_space(c) -> Column:
    return _col(c).contains(" ")


def has_non_letter(c) -> Column:
    return _col(c).rlike(NON_LETTER)


def tokens(c) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)
