"""Abbreviation senses: example sets, sparse features, the sense model, and
resolving ambiguous abbreviations inside comments.

Example sets and features are built with grouping, explode and joins; the
sense model is an MLlib logistic regression over hashed features crossed
with the abbreviation (so every abbreviation gets its own weights without one
model per term). Occurrence finding is a small per-row helper in an
Arrow-batched pandas UDF: it walks the space-separated pieces of each text
once, which built-in expressions can only do with a shuffle per text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Width of the span-position block of a sense feature vector, and the number
# of characters of a text searched for ambiguous terms.
SPAN_WIDTH = 8000
# Vocabulary size of the context TF-IDF block.
TFIDF_TERMS = 1200
# Most distinct ambiguous terms collected to search texts in memory.
MAX_TERMS = 100_000

EXAMPLE_KEY = ["abb", "start_index", "end_index", "cmt", "origin"]
WORD_CHARS = r"[\p{L}\p{M}\p{Nd}_]{2,}"

OCCURRENCE = ArrayType(StructType([
    StructField("abb", StringType()),
    StructField("start_index", IntegerType()),
    StructField("end_index", IntegerType()),
]))


def merge_sense_examples(examples: DataFrame) -> DataFrame:
    """Distinct examples over all sheets (sheet name dropped), with copies."""
    return examples.groupBy(*EXAMPLE_KEY).agg(F.count(F.lit(1)).alias("copies"))


def span_positions(start: Column, end: Column, width: int = SPAN_WIDTH) -> Column:
    """Every position p with start <= p < end inside [0, width), ascending."""
    lo = F.greatest(start, F.lit(0))
    hi = F.least(end, F.lit(width))
    return F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<int>"))


def span_mask(merged: DataFrame) -> DataFrame:
    return merged.select(
        *EXAMPLE_KEY,
        span_positions(F.col("start_index"), F.col("end_index")).alias("positions"),
        F.lit(SPAN_WIDTH).alias("width"),
    )


def term_vocabulary(examples: DataFrame) -> DataFrame:
    """Distinct example abbreviations in code-point order with their index."""
    terms = examples.select("abb").distinct()
    n = terms.count()
    if n > MAX_TERMS:
        raise ValueError(f"{n} abbreviations exceed the bound {MAX_TERMS}")
    return terms.withColumn("term_index", (F.row_number().over(Window.orderBy("abb")) - 1).cast("int"))


def one_hot_term(examples: DataFrame, terms: DataFrame) -> DataFrame:
    vocab = term_vocabulary(examples)
    width = vocab.count()
    every = examples.select("abb").unionByName(terms.select("abb")).distinct()
    return every.join(F.broadcast(vocab), "abb", "left").select(
        "abb", "term_index", F.lit(width).cast("int").alias("width")
    )


def context_terms(c: Column) -> Column:
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_CHARS), 0)


def sense_tfidf(merged: DataFrame, k: int = TFIDF_TERMS) -> DataFrame:
    """TF-IDF of each distinct context over the k most frequent terms, with
    idf = ln((1 + n) / (1 + df)) + 1 and unit-length rows."""
    return tfidf_with_vocabulary(merged, k)[0]


def tfidf_with_vocabulary(merged: DataFrame, k: int = TFIDF_TERMS) -> tuple[DataFrame, DataFrame]:
    """The TF-IDF weights and the vocabulary (term, term_index, idf) they use."""
    by_context, vocab = context_weights(merged, k)
    contexts = merged.select("cmt").distinct().withColumn("cmt_key", context_key(F.col("cmt")))
    return contexts.join(by_context, "cmt_key").select("cmt", "term", "term_index", "weight"), vocab


def context_key(cmt: Column) -> Column:
    """A short name for a context, so that its text isn't shuffled with every word."""
    return F.unhex(F.md5(cmt.cast("binary")))


def context_weights(merged: DataFrame, k: int = TFIDF_TERMS) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights by ``context_key``, and the vocabulary they use."""
    n = merged.count()
    found = context_terms(F.col("cmt"))
    # Every occurrence counts for the total, the first in a row for the number of rows.
    counted = F.concat(
        F.transform(found, lambda t: F.struct(t.alias("term"), F.lit(1).alias("total"), F.lit(0).alias("df"))),
        F.transform(F.array_distinct(found),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("total"), F.lit(1).alias("df"))))
    stats = merged.select(F.inline(counted)).groupBy("term").agg(
        F.sum("total").alias("total"), F.sum("df").alias("df"))
    top = stats.orderBy(F.col("total").desc(), F.col("term")).limit(k)
    vocab = top.select(
        "term", "df",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
    )
    idf = F.log((F.lit(1.0) + F.lit(n)) / (F.lit(1.0) + F.col("df"))) + 1.0
    vocab = vocab.select("term", "term_index", idf.alias("idf"))
    words = merged.select("cmt").distinct().select(
        context_key(F.col("cmt")).alias("cmt_key"), F.explode(found).alias("term"))
    weighted = (
        words.join(F.broadcast(vocab), "term")                 # k rows at most
        .groupBy("cmt_key", "term", "term_index", "idf").agg(F.count(F.lit(1)).alias("tf"))
        .withColumn("raw", F.col("tf") * F.col("idf"))
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("cmt_key")))
    return weighted.select("cmt_key", "term", "term_index", (F.col("raw") / norm).alias("weight")), vocab


def sense_features(merged: DataFrame, examples: DataFrame, terms: DataFrame) -> DataFrame:
    """Sparse vector parts: one-hot term, span positions, then TF-IDF."""
    merged = merged.persist()
    vocab = term_vocabulary(examples)
    w = vocab.count()
    weights, terms_vocab = context_weights(merged)
    v = terms_vocab.count()
    per_cmt = weights.groupBy("cmt_key").agg(
        F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("entries")
    )
    rows = span_mask(merged).join(F.broadcast(vocab), "abb", "left").withColumn(
        "cmt_key", context_key(F.col("cmt"))).join(per_cmt, "cmt_key", "left")
    entries = F.coalesce(F.col("entries"), F.array().cast("array<struct<term_index:int,weight:double>>"))
    one_hot_idx = F.when(F.col("term_index").isNotNull(), F.array(F.col("term_index"))).otherwise(F.array().cast("array<int>"))
    one_hot_val = F.when(F.col("term_index").isNotNull(), F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>"))
    indices = F.concat(
        one_hot_idx,
        F.transform("positions", lambda p: p + F.lit(w)),
        F.transform(entries, lambda e: e["term_index"] + F.lit(w + SPAN_WIDTH)),
    )
    values = F.concat(
        one_hot_val,
        F.transform("positions", lambda p: F.lit(1.0)),
        F.transform(entries, lambda e: e["weight"]),
    )
    return rows.select(
        *EXAMPLE_KEY, F.lit(w + SPAN_WIDTH + v).cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"), values.alias("values"),
    )


def distinct_terms(terms: DataFrame) -> list[str]:
    """The ambiguous terms exactly as stored, after a size check."""
    distinct = terms.select("abb").distinct()
    n = distinct.count()
    if n > MAX_TERMS:
        raise ValueError(f"{n} ambiguous terms exceed the bound {MAX_TERMS}")
    return sorted(r.abb for r in distinct.collect() if r.abb)


def occurrences_udf(term_list: list[str], width: int | None = SPAN_WIDTH):
    """A pandas UDF listing every space-delimited occurrence of the terms in
    the first ``width`` code points of each text, or in all of it for None.

    A term occupies whole pieces of the text split at U+0020, so the walk
    keys each term by its first piece; neighbouring occurrences that share a
    space are all found.
    """
    by_first: dict[str, list[tuple[str, list[str]]]] = {}
    for term in term_list:
        pieces = term.split(" ")
        by_first.setdefault(pieces[0], []).append((term, pieces))

    def find(text: str) -> list[dict]:
        pieces = text[:width].split(" ")
        found, offset = [], 0
        for i, piece in enumerate(pieces):
            for term, term_pieces in by_first.get(piece, ()):
                if pieces[i:i + len(term_pieces)] == term_pieces:
                    found.append({"abb": term, "start_index": offset, "end_index": offset + len(term)})
            offset += len(piece) + 1
        found.sort(key=lambda o: (o["start_index"], o["abb"]))
        return found

    @F.pandas_udf(OCCURRENCE)
    def occurrences(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else find(t))

    return occurrences


def find_ambiguous_terms(texts: DataFrame, id_col: str, text_col: str, terms: DataFrame,
                         width: int | None = SPAN_WIDTH) -> DataFrame:
    finder = occurrences_udf(distinct_terms(terms), width)
    return (
        texts.where(F.col(text_col).isNotNull())
        .select(id_col, F.explode(finder(F.col(text_col))).alias("o"))
        .select(id_col, "o.abb", "o.start_index", "o.end_index")
    )


# --- sense model -----------------------------------------------------------

def context_words(cmt: Column) -> Column:
    """The distinct lower-cased words of a text."""
    return F.array_distinct(F.filter(F.split(F.lower(cmt), r"\s+"), lambda w: w != ""))


def sense_tokens(abb: Column, start: Column, end: Column, cmt: Column, words: Column | None = None) -> Column:
    """Hashed-feature tokens crossed with the abbreviation: the term itself,
    every context word, and the words right before and after the span.
    ``words`` are the text's ``context_words``, if they are known already."""
    words = context_words(cmt) if words is None else words
    first = r"(?U)^\s*(\S+)"
    before = F.reverse(F.substring(cmt, 1, F.greatest(start, F.lit(0))))      # the word next to the span comes first
    left = F.reverse(F.regexp_extract(before, first, 1))
    right = F.regexp_extract(F.substring(cmt, end + 1, 1 << 30), first, 1)
    prefix = F.concat(abb, F.lit("|"))
    return F.concat(
        F.array(F.concat(F.lit("abb="), abb),
                F.concat(prefix, F.lit("L="), F.lower(left)),
                F.concat(prefix, F.lit("R="), F.lower(right))),
        F.transform(words, lambda w_: F.concat(prefix, F.lit("w="), w_)),
    )


class SenseModel:
    """Origin of an abbreviation from its term and context (see module notes)."""

    def __init__(self, indexer, model, hasher):
        self.indexer = indexer
        self.model = model
        self.hasher = hasher

    def features(self, df: DataFrame) -> DataFrame:
        words = F.col("context_words") if "context_words" in df.columns else None
        tokens = sense_tokens(F.col("abb"), F.col("start_index"), F.col("end_index"), F.col("cmt"), words)
        return self.hasher.transform(df.withColumn("sense_tokens", tokens))

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(self.features(df))
        labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.indexer.labels)
        return labels.transform(scored).drop("sense_tokens", "features", "rawPrediction",
                                             "probability", "prediction")

    def save(self, path: str) -> None:
        """Write the fitted parts into a new folder."""
        for name, part in (("indexer", self.indexer), ("logistic", self.model), ("hasher", self.hasher)):
            part.save(f"{path}/{name}")

    @classmethod
    def load(cls, path: str) -> "SenseModel":
        return cls(StringIndexerModel.load(f"{path}/indexer"), LogisticRegressionModel.load(f"{path}/logistic"),
                   HashingTF.load(f"{path}/hasher"))


def fit_sense_model(train: DataFrame, reg: float = 0.01) -> SenseModel:
    hasher = HashingTF(inputCol="sense_tokens", outputCol="features", numFeatures=1 << 12, binary=True)
    indexer = StringIndexer(inputCol="origin", outputCol="origin_index",
                            stringOrderType="alphabetAsc").fit(train)
    shell = SenseModel(indexer, None, hasher)
    rows = indexer.transform(shell.features(train))
    lr = LogisticRegression(featuresCol="features", labelCol="origin_index", family="multinomial",
                            maxIter=100, regParam=reg, standardization=False)
    return SenseModel(indexer, lr.fit(rows), hasher)


def sense_splits(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct labelled examples: train and dev sheets to fit, test to hold out."""
    labelled = examples.where(F.col("origin").isNotNull())
    fit_rows = labelled.where(F.col("sheet").isin("train", "dev")).select(*EXAMPLE_KEY).distinct()
    held_out = labelled.where(F.col("sheet") == "test").select(*EXAMPLE_KEY).distinct()
    return fit_rows, held_out


# --- splicing meanings into text --------------------------------------------

def splice(text: Column, spans: Column) -> Column:
    """Rebuild text with each (start, end, meaning) span replaced, left to
    right by position; a span overlapping an earlier one is skipped, and the
    text after the last span is kept whole."""
    zero = F.struct(F.lit("").alias("out"), F.lit(0).alias("cur"))

    def merge(acc, s):
        take = s["start_index"] >= acc["cur"]
        piece = F.concat(acc["out"], F.substring(text, acc["cur"] + 1, s["start_index"] - acc["cur"]),
                         s["meaning"])
        return F.struct(
            F.when(take, piece).otherwise(acc["out"]).alias("out"),
            F.when(take, s["end_index"]).otherwise(acc["cur"]).alias("cur"),
        )

    return F.aggregate(spans, zero, merge,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["cur"] + 1, 1 << 30)))


def resolve_abbreviations(texts: DataFrame, id_col: str, text_col: str, terms: DataFrame,
                          model: SenseModel) -> DataFrame:
    """Find ambiguous terms in each text, predict their meanings from the
    original text, and splice the meanings in by position."""
    found = find_ambiguous_terms(texts, id_col, text_col, terms, width=None)
    contexts = found.join(texts.select(                       # a text's words are found once for all its terms
        id_col, F.col(text_col).alias("cmt"), context_words(F.col(text_col)).alias("context_words")), id_col)
    predicted = model.predict(contexts)
    spans = predicted.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct(
            "start_index", "end_index", F.col("predicted").alias("meaning")))).alias("spans")
    )
    joined = texts.join(spans, id_col, "left")
    resolved = F.when(F.col("spans").isNull(), F.col(text_col)).otherwise(splice(F.col(text_col), F.col("spans")))
    return joined.select(id_col, resolved.alias("text"))
