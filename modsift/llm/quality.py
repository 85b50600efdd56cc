"""Quality rules whose cutoffs follow the data of each language and source.

Each text is measured once (repeated words and lines, symbols, capitals, word
length). The measures of a language and source are summed up in a quantile
sketch of logarithmic buckets: plain counts that merge by addition, so sketches
of new data can be added to stored ones, and the result does not depend on how
rows are split over tasks. A document is rejected when a measure lies far above
the upper quartile of its group; a group with few documents uses the sketch of
its language, or that of all documents.

Texts that are null or empty have no words and are rejected; a null language or
source is a group of its own. Repeated rows are judged alike, one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import WHITE_SPACE, let, read_documents, split_words, stored

WINDOW = 8                 # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Measure -> least distance between the upper quartile and its limit.
MEASURES = {
    "symbol_share": 0.05,
    "capital_share": 0.3,
    "duplicate_line_share": 0.3,
    "word_length": 4.0,
}
SPREAD = 8.0               # limit = upper quartile + SPREAD x interquartile range
MIN_GROUP = 200            # documents a group needs for limits of its own
GAMMA = math.log(1.02)     # bucket width: values known to 1 %
ZERO_BUCKET = -(2 ** 31)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.size(h) - (WINDOW - 1)),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WINDOW)])))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")))["n"]

    counted = let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(counted)


def text_measures(text: Column) -> Column:
    """All counts of one text, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        return let(joined, lambda chars: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(chars).cast("long").alias("word_chars"),
            (F.length(chars) - F.length(F.regexp_replace(chars, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.length(chars) - F.length(F.regexp_replace(chars, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return let(split_words(text, WHITE_SPACE), counts)


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add one struct column with the counts and shares of each text."""
    m = F.col("_counts")
    chars, words = F.greatest(m["word_chars"], F.lit(1)), F.greatest(m["n_words"], F.lit(1))
    return docs.withColumn("_counts", text_measures(F.col(text))).withColumn(into, F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        ((m["n_words"] < MIN_WORDS)
         | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])).alias("base_failed"),
        (m["n_symbols"] / chars).alias("symbol_share"),
        (m["n_capitals"] / chars).alias("capital_share"),
        (m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1))).alias("duplicate_line_share"),
        (m["word_chars"] / words).alias("word_length"),
    )).drop("_counts")


def sketch(measured: DataFrame, lang: str = "lang", source: str = "source",
           measures: str = "measures") -> DataFrame:
    """Quantile sketches: documents per language, source, measure and bucket.

    Sketches of several data sets merge by a union and a sum of ``n``.
    """
    entries = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.when(
            F.col(measures)[name] > 0, F.ceil(F.log(F.col(measures)[name]) / GAMMA))
            .otherwise(F.lit(ZERO_BUCKET)).cast("int").alias("bucket"))
        for name in MEASURES])
    return (measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"),
                            F.inline(entries))
            .groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n")))


def _limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Limit of each measure for the sketches merged by ``keys``."""
    from pyspark.sql import Window

    group = [*keys, "measure"]
    merged = sketches.groupBy(*group, "bucket").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(*group).orderBy("bucket")
    ranked = merged.withColumn("upto", F.sum("n").over(upto)).withColumn(
        "total", F.sum("n").over(Window.partitionBy(*group)))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bucket")))
    value = lambda bucket: F.when(bucket == ZERO_BUCKET, 0.0).otherwise(F.exp(bucket * GAMMA))
    low, high = value(F.col("q1")), value(F.col("q3"))
    least = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])
    found = ranked.groupBy(*group).agg(at(0.25).alias("q1"), at(0.75).alias("q3"), F.max("total").alias("total"))
    limit = high + F.greatest(least[F.col("measure")], SPREAD * (high - low))
    return found.groupBy(*keys).agg(F.max("total").alias("total"), *[
        F.max(F.when(F.col("measure") == name, limit)).alias(name) for name in MEASURES])


def group_limits(sketches: DataFrame) -> DataFrame:
    """One row of limits for each language and source, from the narrowest group
    that holds MIN_GROUP documents."""
    own = _limits(sketches, ["lang", "source"]).alias("own")
    by_lang = _limits(sketches, ["lang"]).alias("by_lang")
    overall = _limits(sketches, []).alias("overall")

    def chosen(name: str) -> Column:
        return (F.when(F.col("own.total") >= MIN_GROUP, F.col(f"own.{name}"))
                .when(F.col("by_lang.total") >= MIN_GROUP, F.col(f"by_lang.{name}"))
                .otherwise(F.col(f"overall.{name}")).alias(name))

    return (own.join(by_lang, F.col("own.lang").eqNullSafe(F.col("by_lang.lang")), "left")
            .join(F.broadcast(overall), F.lit(True), "left")       # a single row
            .select(F.col("own.lang").alias("limit_lang"), F.col("own.source").alias("limit_source"),
                    F.struct(*[chosen(name) for name in MEASURES]).alias("limits")))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source",
          measures: str = "measures", into: str = "kept") -> DataFrame:
    """Join each document with its group's limits and add the verdict."""
    within = ~F.col(measures)["base_failed"]
    for name in MEASURES:
        within = within & (F.col(measures)[name] <= F.col("limits")[name])
    return (measured.join(limits, F.col(lang).eqNullSafe(F.col("limit_lang"))
                          & F.col(source).eqNullSafe(F.col("limit_source")), "left")
            .withColumn(into, within).drop("limit_lang", "limit_source", "limits"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_documents(spark, base_dir).select("doc_id", "text", "lang", "source")
    measured = stored(with_measures(docs).drop("text"), "quality-measures")
    limits = stored(group_limits(sketch(measured)), "quality-limits")
    return judge(measured, limits).select(
        "doc_id", *[F.col("measures")[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    packed = packed.select("doc", F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"),
                           F.col("doc.text").alias("text"))
    measured = stored(with_measures(packed).drop("text"), "quality-measures")
    limits = stored(group_limits(sketch(measured)), "quality-limits")
    return judge(measured, limits).filter("kept").select("doc.*")
