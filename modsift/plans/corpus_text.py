"""Normalisation steps and corpus profiles over the labelled corpus.

Each step job returns ``sample_id, text`` with one row per corpus row; the
step is a column expression, so the plan is a single scan and projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions import text as T
from modsift.operators import features as X
from modsift.operators import normalize as N
from modsift.operators import reports as R
from modsift.operators.ranking import global_row_number
from modsift.session import scratch_path
from modsift.sources.corpus_csv import read_corpus_csv
from modsift.sources.rules import RuleSet, read_rules
from modsift.sources.tables import read_table


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_corpus")


def _step(spark: SparkSession, base_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    return corpus(spark, base_dir).select("sample_id", fn(F.col("free_text")).alias("text"))


def _ruled(spark: SparkSession, base_dir: str, fn: Callable[[Column, RuleSet], Column]) -> DataFrame:
    rules = read_rules(spark, base_dir)
    return _step(spark, base_dir, lambda c: fn(c, rules))


def _flag(spark: SparkSession, base_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    return corpus(spark, base_dir).select("sample_id", fn(F.col("free_text")).alias("flag"))


def lowercase_text(spark, base_dir):
    return _step(spark, base_dir, T.lowercase)


def squeeze_spaces(spark, base_dir):
    return _step(spark, base_dir, T.squeeze_spaces)


def emoticons_to_emoji(spark, base_dir):
    return _ruled(spark, base_dir, lambda c, r: T.emoticons_to_emoji(c, r.emoticon))


def emoji_to_words(spark, base_dir):
    return _ruled(spark, base_dir, lambda c, r: T.emoji_to_words(c, r.emoji_word))


def strip_urls(spark, base_dir):
    return _step(spark, base_dir, T.strip_urls)


def strip_emails(spark, base_dir):
    return _step(spark, base_dir, T.strip_emails)


def strip_tags(spark, base_dir):
    return _step(spark, base_dir, T.strip_tags)


def drop_digit_tokens(spark, base_dir):
    return _step(spark, base_dir, T.drop_digit_tokens)


def strip_sentence_marks(spark, base_dir):
    return _step(spark, base_dir, T.strip_sentence_marks)


def normalize_laughter(spark, base_dir):
    return _step(spark, base_dir, T.normalize_laughter)


def expand_phrases(spark, base_dir):
    return _ruled(spark, base_dir, lambda c, r: T.expand_phrases(c, r.phrase))


def strip_emoji(spark, base_dir):
    return _step(spark, base_dir, T.strip_emoji)


def collapse_repeats(spark, base_dir):
    return _step(spark, base_dir, T.collapse_repeats)


def strip_symbols(spark, base_dir):
    return _step(spark, base_dir, T.strip_symbols)


def expand_tokens(spark, base_dir):
    return _ruled(spark, base_dir, lambda c, r: T.expand_tokens(c, r.token_resolved))


def segment_words(spark, base_dir):
    return _ruled(spark, base_dir, lambda c, r: T.segment_words(c, r.compounds))


def clean_comment_text(spark, base_dir):
    return _ruled(spark, base_dir, N.clean_comment_text)


def compat_clean_text(spark, base_dir):
    """Texts as the older cleaning made them, and whether that differs from today's."""
    rules = read_rules(spark, base_dir)
    both = corpus(spark, base_dir).select(
        "sample_id", N.clean_comment_text(F.col("free_text"), rules, N.COMPATIBLE_STEPS).alias("text"),
        N.clean_comment_text(F.col("free_text"), rules).alias("_today"))
    return both.select("sample_id", "text", (F.col("text") != F.col("_today")).alias("changed"))


def mine_compounds(spark, base_dir, output_dir=None):
    """Compound words found in the corpus, written as rules under ``output_dir`` (or a
    new work folder) in the layout of the rewrite dictionaries, most frequent first."""
    texts = clean_comment_text(spark, base_dir).where("text IS NOT NULL")
    out = output_dir or scratch_path(spark, "compounds")
    X.mine_compounds(texts).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    global_row_number(pairs, [F.desc("count"), "source_text"], "priority").select(
        F.lit("compound").alias("dictionary"), F.col("priority").cast("int").alias("priority"),
        "source_text", "target_text").write.parquet(f"{out}/rules")
    return pairs


def has_repeated_char(spark, base_dir):
    return _flag(spark, base_dir, T.has_repeated_char)


def has_space(spark, base_dir):
    return _flag(spark, base_dir, T.has_space)


def has_non_letter(spark, base_dir):
    return _flag(spark, base_dir, T.has_non_letter)


def lookup_tokens(spark, base_dir):
    rules = read_rules(spark, base_dir)
    return N.lookup_tokens(corpus(spark, base_dir), "sample_id", "free_text", rules)


def load_rewrite_rules(spark, base_dir):
    from modsift.sources.rules import flag_rules, load_rules

    raw = read_table(spark, base_dir, "rewrite_rules")
    return flag_rules(raw, load_rules(raw))


def token_length_histogram(spark, base_dir):
    return R.token_length_histogram(corpus(spark, base_dir), k=100)


def split_sizes(spark, base_dir):
    return R.split_sizes(corpus(spark, base_dir))


# Splits a training job accepts, exactly as stored.
SPLITS = ["train", "dev", "test"]


def labelled_corpus_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows usable for training and the rejects (no label or unknown split)."""
    ok = F.col("label_id").isNotNull() & F.col("split").isin(SPLITS)
    kept = df.where(ok).select(
        "sample_id", "split", "free_text", "label_id",
        F.col("free_text").isNotNull().alias("usable"),
    )
    return kept, df.where(~F.coalesce(ok, F.lit(False)))


def read_labelled_corpus(spark, base_dir, rejects_path=None):
    """Rows to train on. The others are written to ``rejects_path``, by default
    a new folder in the work folder."""
    kept, rejects = labelled_corpus_rows(corpus(spark, base_dir))
    rejects.write.parquet(rejects_path or scratch_path(spark, "corpus-rejects"))
    return kept


def import_corpus_csv(spark, folder, output_dir=None):
    """Write the corpus read from CSV files as a table, and the records without an
    integer label or that don't fit as rejects, under ``output_dir`` (or a new work folder)."""
    out = output_dir or scratch_path(spark, "corpus-import")
    kept, rejects = read_corpus_csv(spark, folder)
    kept.write.parquet(f"{out}/corpus")
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/corpus")


# Reference SQL (DuckDB) for the exact corpus profiles above.
SPLIT_SIZES_SQL = """
SELECT split, count(*) AS rows, count(label_id) AS labelled, count(free_text) AS with_text
FROM labelled_corpus GROUP BY split
"""

HAS_SPACE_SQL = """
SELECT sample_id, contains(free_text, ' ') AS flag FROM labelled_corpus
"""

READ_LABELLED_CORPUS_SQL = """
SELECT sample_id, split, free_text, label_id, free_text IS NOT NULL AS usable
FROM labelled_corpus
WHERE label_id IS NOT NULL AND split IN ('train', 'dev', 'test')
"""

HAS_NON_LETTER_SQL = """
SELECT sample_id, regexp_matches(free_text, '\\PL') AS flag FROM labelled_corpus
"""

# Unicode white space for the SQL below (its engine's \s covers ASCII only).
_WS = r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

SQUEEZE_SPACES_SQL = f"""
SELECT sample_id,
       regexp_replace(regexp_replace(free_text, ' {{2,}}', ' ', 'g'), '^[{_WS}]+|[{_WS}]+$', '', 'g') AS text
FROM labelled_corpus
"""

DROP_DIGIT_TOKENS_SQL = f"""
SELECT sample_id,
       CASE WHEN free_text IS NOT NULL THEN array_to_string(
           list_filter(regexp_extract_all(free_text, '[^{_WS}]+'), lambda t: NOT regexp_matches(t, '\\p{{Nd}}')),
           ' ') END AS text
FROM labelled_corpus
"""

NORMALIZE_LAUGHTER_SQL = f"""
SELECT sample_id,
       CASE WHEN free_text IS NOT NULL THEN array_to_string(
           list_transform(regexp_extract_all(free_text, '[^{_WS}]+'),
                          lambda t: CASE WHEN regexp_matches(t, 'kk|kaka|kiki|haha|hihi') THEN 'ha ha' ELSE t END),
           ' ') END AS text
FROM labelled_corpus
"""

TOKEN_LENGTH_HISTOGRAM_SQL = f"""
SELECT length, rows, CAST(row_number() OVER (ORDER BY rows DESC, length ASC) AS INTEGER) AS rank
FROM (
    SELECT CAST(len(regexp_extract_all(free_text, '[^{_WS}]+')) AS INTEGER) AS length, count(*) AS rows
    FROM labelled_corpus WHERE split = 'train' AND free_text IS NOT NULL
    GROUP BY 1
)
QUALIFY rank <= 100
"""



def _squeezed(expr: str) -> str:
    """SQL for the squeeze rule applied to an expression."""
    edges = "^[" + _WS + "]+|[" + _WS + "]+$"
    return "regexp_replace(regexp_replace(" + expr + ", ' {2,}', ' ', 'g'), '" + edges + "', '', 'g')"


def _blanked(pattern: str) -> str:
    """SQL that blanks every match of a pattern, then squeezes."""
    blank = "regexp_replace(free_text, '" + pattern.replace("'", "''") + "', ' ', 'g')"
    return "SELECT sample_id, " + _squeezed(blank) + " AS text FROM labelled_corpus"


STRIP_SENTENCE_MARKS_SQL = (
    "SELECT sample_id, " + _squeezed("translate(free_text, '.,?!', '    ')") + " AS text FROM labelled_corpus"
)
STRIP_URLS_SQL = _blanked("https?://[^" + _WS + "]+|www\\.[^" + _WS + "]+")
STRIP_TAGS_SQL = _blanked("(?:@|#|://)[^" + _WS + "]+")
STRIP_SYMBOLS_SQL = _blanked("\\p{Nd}+|[!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~“”´]")
STRIP_EMOJI_SQL = _blanked(
    "[\\x{1F000}-\\x{1FAFF}\\x{2600}-\\x{27BF}\\x{2300}-\\x{23FF}\\x{2B00}-\\x{2BFF}\\x{3030}\\x{303D}"
    "\\x{3297}\\x{3299}\\x{FE0E}-\\x{FE0F}\\x{200D}\\x{20E3}\\x{E0020}-\\x{E007F}]"
)


def _fold_sql(dictionary: str, pad_text: bool, pad_key: bool) -> str:
    """SQL folding one ordered dictionary over every text with a recursive
    query: step k applies the k-th rule to the output of step k - 1."""
    start = "' ' || free_text || ' '" if pad_text else "free_text"
    key = "' ' || r.source_text || ' '" if pad_key else "r.source_text"
    return f"""
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY priority) AS step, source_text, target_text
    FROM (SELECT DISTINCT dictionary, priority, source_text, target_text FROM rewrite_rules)
    WHERE dictionary = '{dictionary}' AND target_text IS NOT NULL
), fold(sample_id, text, step) AS (
    SELECT sample_id, {start}, 0 FROM labelled_corpus
    UNION ALL
    SELECT f.sample_id, replace(f.text, {key}, ' ' || r.target_text || ' '), f.step + 1
    FROM fold f JOIN rules r ON r.step = f.step + 1
)
SELECT sample_id, {_squeezed("text")} AS text
FROM fold WHERE step = (SELECT count(*) FROM rules)
"""


EMOTICONS_TO_EMOJI_SQL = _fold_sql("emoticon", pad_text=False, pad_key=False)
EMOJI_TO_WORDS_SQL = _fold_sql("emoji_word", pad_text=False, pad_key=False)
EXPAND_PHRASES_SQL = _fold_sql("phrase", pad_text=True, pad_key=True)

LOOKUP_TOKENS_SQL = f"""
WITH RECURSIVE rules AS (
    SELECT row_number() OVER (ORDER BY priority) AS step, source_text, target_text
    FROM (SELECT DISTINCT dictionary, priority, source_text, target_text FROM rewrite_rules)
    WHERE dictionary = 'token' AND target_text IS NOT NULL
), toks AS (
    SELECT sample_id, unnest(t) AS token, CAST(unnest(generate_series(0, len(t) - 1)) AS INTEGER) AS position
    FROM (SELECT sample_id, regexp_extract_all(free_text, '[^{_WS}]+') AS t FROM labelled_corpus
          WHERE free_text IS NOT NULL)
), walk(sample_id, position, token, value, matched, step) AS (
    SELECT sample_id, position, token, token, false, 0 FROM toks
    UNION ALL
    SELECT w.sample_id, w.position, w.token,
           CASE WHEN w.value = r.source_text THEN r.target_text ELSE w.value END,
           w.matched OR w.value = r.source_text, w.step + 1
    FROM walk w JOIN rules r ON r.step = w.step + 1
)
SELECT sample_id, position, token, CASE WHEN matched THEN value END AS replacement
FROM walk WHERE step = (SELECT count(*) FROM rules)
"""

EXPAND_TOKENS_SQL = LOOKUP_TOKENS_SQL.split("SELECT sample_id, position, token, CASE")[0] + f"""
, joined AS (
    SELECT sample_id, string_agg(value, ' ' ORDER BY position) AS text
    FROM walk WHERE step = (SELECT count(*) FROM rules) GROUP BY sample_id
)
SELECT c.sample_id,
       CASE WHEN c.free_text IS NOT NULL THEN {_squeezed("coalesce(j.text, '')")} END AS text
FROM labelled_corpus c LEFT JOIN joined j USING (sample_id)
"""

# An address starts at the text start or after white space or @; that
# boundary character is captured and written back.
STRIP_EMAILS_SQL = (
    "SELECT sample_id, "
    + _squeezed(
        "regexp_replace(free_text, '(^|[" + _WS + "@])[^" + _WS + "@]+@[^" + _WS + "@]+\\.[^" + _WS
        + "@]+', '\\1 ', 'g')"
    )
    + " AS text FROM labelled_corpus"
)

# Character lists stand in for back-references, which the SQL engine's
# regular expressions lack.
HAS_REPEATED_CHAR_SQL = f"""
SELECT sample_id,
       CASE WHEN free_text IS NOT NULL THEN coalesce(list_bool_or(
           list_transform(range(1, len(c)), lambda i: c[i] = c[i + 1])), false) END AS flag
FROM (SELECT sample_id, free_text, string_split({_squeezed("free_text")}, '') AS c FROM labelled_corpus)
"""

COLLAPSE_REPEATS_SQL = f"""
SELECT sample_id,
       CASE WHEN free_text IS NOT NULL THEN {_squeezed(
           "array_to_string(list_transform(list_filter(range(1, len(c) + 1), lambda i: i = 1 OR c[i] <> c[i - 1]"
           " OR NOT regexp_matches(c[i], '^[\\p{L}\\p{M}\\p{Nd}_]$')), lambda i: c[i]), '')")} END AS text
FROM (SELECT sample_id, free_text, string_split(free_text, '') AS c FROM labelled_corpus)
"""
