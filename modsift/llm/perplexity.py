"""Keep documents that read like trusted text and unlike text labelled bad or toxic.

Two interpolated bigram models with modified Kneser-Ney smoothing are trained,
one on all documents that labels call good, one on all they call bad or toxic.
The log probability of a word is a sum of weights: one for the word, one for the
word before it and one for the pair, each 0 if unknown. Counts and weights come
from sharded joins and are kept as a table of any size. Tasks hold its HELD_ROWS
most frequent rows and a bit map of the keys of all others, and join to a text
only the weights that it needs of those.
Every document is scored against both models, by three measures:

- perplexity under the trusted model finds text unlike any trusted one;
- the mean difference of log probabilities between the models finds text that
  reads like bad documents throughout;
- the largest difference for one word finds a few insults in a long, otherwise
  usual text. It uses how many different words a word follows in each model, as
  word pairs of a rare word say little.

A document is dropped when a measure exceeds nearly all trusted documents of its
language that were not trained on; a fixed share is set aside for that. A
language with few of those uses the limits of all languages.

Words are separated by ASCII white space, after lower-casing A-Z. Null texts and
texts without words have no perplexity and are dropped. A null language is a
language of its own. Labels without a doc_id or with nulls trust nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import LOWER, UPPER, read_documents, stored, stored_for_now

QUANTILE = 0.999               # of perplexity among trusted documents
MARGIN = 1.05
CONTRAST_QUANTILE = 0.98       # of each difference between the models
HELD_ROWS = 2_000_000          # of the models in each task
PARTS = 8                      # of large joins, done in turn: disk holds the shuffle files of one
PART_ROWS = 500_000            # smaller tables have fewer parts
MAP_BITS = 27                  # keys of other rows are marked in a map of 2 to this power bits
HELD_OUT = 4                   # one labelled document in so many is never trained on
MIN_TRUSTED = 200              # held-out trusted documents for a limit of a language's own

TOGETHER = 1 << 18             # words looked up at a time

TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
MEASURES = ("perplexity", "difference", "worst_word")
START = 1                      # stands before the first word
NONE = 0                       # stands for the other word in the weight of a single one
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().translate(TO_LOWER).split()
    return np.array([START, *(xxhash.xxh3_64_intdigest(w) >> 1 for w in words)], np.uint64).view(np.int64)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before.view(np.uint64) * FACTOR) ^ word.view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(31))) * FACTOR).view(np.int64)


def weight_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of weights: even for words, odd for pairs and for words before others."""
    keys = pair_keys(before, word)
    return np.where(before == NONE, keys & ~1, keys | 1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0):
            keys = word_hashes(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(keys[:-1]), pa.array(keys[1:])], ["before", "word"])


def _discounts(counts: DataFrame, n: str) -> list[float]:
    """The three discounts for counts of 1, 2 and more."""
    found = counts.agg(*[F.count(F.when(F.col(n) == k, 1)) for k in (1, 2, 3, 4)]).first()
    one, two, three, four = (max(x, 1) for x in found)
    base = one / (one + 2 * two)
    return [min(max(k - (k + 1) * base * high / low, 0.1), k - 0.1 if k > 1 else 0.9)
            for k, low, high in ((1, one, two), (2, two, three), (3, three, four))]


def _discount(n: Column, by_count: list[float]) -> Column:
    return F.when(n == 1, by_count[0]).when(n == 2, by_count[1]).otherwise(by_count[2])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, word, n, weight = batch.columns
        yield pa.RecordBatch.from_arrays(
            [pa.array(weight_keys(before.to_numpy(), word.to_numpy())), n, weight], ["key", "n", "weight"])


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each job when it ends, not when the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def parts(hashed: Column, rows: int) -> list[Column]:
    """Conditions that each choose a part of so many rows by a hash or key; the last bit of keys tells their kind."""
    n = min(PARTS, 1 + rows // PART_ROWS)
    return [F.pmod(F.shiftright(hashed, 1), F.lit(n)) == part for part in range(n)]


def train(texts: DataFrame) -> DataFrame:
    """The model as rows (key, n, weight), n telling how often a row is needed.

    The key of no words at all has the log probability of an unknown word.
    """
    return keyed(pair_weights(count_pairs(texts, stored), stored))


def keyed(weights: DataFrame) -> DataFrame:
    return weights.mapInArrow(_keyed, "key BIGINT, n BIGINT, weight DOUBLE")


def count_pairs(texts: DataFrame, stored: Callable[..., DataFrame]) -> DataFrame:
    return stored(texts.select("text").mapInArrow(_pairs, "before BIGINT, word BIGINT")
                  .groupBy("before", "word").agg(F.count("*").alias("n")), "word-pairs")


def pair_weights(pairs: DataFrame, stored: Callable[..., DataFrame]) -> DataFrame:
    """The model as rows (before, word, n, weight)."""
    follows = pairs.groupBy("word").agg(F.count("*").alias("n"))      # distinct words before it
    low, high = _discounts(follows, "n"), _discounts(pairs, "n")
    kinds, total = follows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kinds, total = kinds + 1, max(total, 1)                           # one more for unknown words
    left = (follows.agg(F.sum(_discount(F.col("n"), low))).first()[0] or total) / total
    words = stored(follows.select("word", F.col("n").alias("follows"), (
        (F.col("n") - _discount(F.col("n"), low)) / total + left / kinds).alias("p_word")), "words")
    contexts = stored(pairs.groupBy("before").agg(
        F.sum("n").alias("total"), F.sum(_discount(F.col("n"), high)).alias("given")), "words-before")
    more = (F.col("n") - _discount(F.col("n"), high)) / (F.col("given") * F.col("p_word"))
    seen = pairs.join(contexts.hint("shuffle_hash"), "before").join(words.hint("shuffle_hash"), "word").select(
        "before", "word", "n", F.log1p(more).alias("weight"))
    none = F.lit(NONE).cast("long")
    return (seen.union(words.select(none, "word", "follows", F.log(F.col("p_word") / (left / kinds))))
            .union(contexts.select("before", none, "total", F.log(F.col("given") / F.col("total"))))
            .union(pairs.sparkSession.range(1).select(none, none, F.lit(1 << 40), F.log(F.lit(left / kinds)))))


class PairModel:
    """The most frequent rows of one or more models (key, n, a weight for each model) as sorted arrays."""

    def __init__(self, rows: DataFrame):
        self.least, held = 0, 0                                       # rows needed less often aren't held
        for r in rows.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("rows")).orderBy(
                F.desc("n")).collect():
            held += r.rows
            if held > HELD_ROWS:
                self.least = r.n + 1
                break
        own = rows.filter(F.col("n") >= self.least).drop("n").toArrow()
        keys = own["key"].to_numpy()
        order = np.argsort(keys)
        self.keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self.weights = np.array([np.r_[own[name].to_numpy()[order], 0.0] for name in own.column_names[1:]])
        self.others = np.zeros(1 << MAP_BITS - 6, np.int64)           # a bit for each key that isn't held, and chance ones
        if self.least:
            place = F.shiftrightunsigned("key", 64 - MAP_BITS)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
            marked = rows.filter(F.col("n") < self.least).groupBy(F.shiftright(place, 6).alias("at")).agg(
                F.bit_or(bit).alias("bits")).toArrow()
            self.others[marked["at"].to_numpy()] = marked["bits"].to_numpy()
        self.unknown = self.find(np.zeros(1, np.int64))[0]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of keys in each model, and which keys may have some that aren't held."""
        distinct, place = np.unique(keys, return_inverse=True)                # each looked up once and in order
        at = np.searchsorted(self.keys, distinct)
        known = self.keys[at] == distinct
        bit = (distinct.view(np.uint64) >> np.uint64(64 - MAP_BITS)).view(np.int64)
        missing = ~known & (self.others[bit >> 6] >> (bit & 63) & 1 > 0)
        return np.where(known, self.weights[:, at], 0.0)[:, place], missing[place]

    def logs(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log probabilities of each word after the one before it, and whatever stands before it.

        Also the keys of weights that may be missing in them: a row each for word, word before and pair.
        """
        none = np.full_like(word, NONE)
        keys = [weight_keys(*pair) for pair in ((none, word), (before, none), (before, word))]
        (alone, *others), missing = zip(*map(self.find, keys))
        alone = alone + self.unknown
        return alone + sum(others), alone, np.array(keys), np.array(missing)

    def probabilities(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.exp(logs) for logs in self.logs(before, word)[:2])


def measures(texts: list[np.ndarray], model: PairModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Log probability of each text in both models, the largest difference for one word, and keys of missing weights.

    Texts are word hashes with a start mark, and have at least one word.
    """
    before, word = (np.concatenate([keys[part] for keys in texts]) for part in (slice(None, -1), slice(1, None)))
    sizes = np.array([len(keys) - 1 for keys in texts])
    starts = np.cumsum(sizes) - sizes
    after, alone, keys, missing = model.logs(before, word)
    worst = np.maximum.reduceat(np.where(missing[0], -np.inf, alone[1] - alone[0]), starts)
    return *np.add.reduceat(after, starts, axis=1), worst, [
        keys[:, start:start + size][missing[:, start:start + size]] for start, size in zip(starts, sizes)]


def with_measures(docs: DataFrame, models: DataFrame, stored: Callable[..., DataFrame]) -> DataFrame:
    """Words, perplexity and differences between the models for each document (doc_id, lang, text).

    ``models`` has rows (key, n, trusted, doubtful).
    """
    held = PairModel(models)
    shared = docs.sparkSession.sparkContext.broadcast(held)           # HELD_ROWS bounds it

    def judged(rows: list[tuple], texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(keys) - 1 for keys in texts])
        there = [keys for keys in texts if len(keys) > 1]
        place = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        *found, missing = measures(there, shared.value) if there else ([], [], [], [])
        columns = [*(pa.array(values, pa.float64()) for values in found), pa.array(missing, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))),
             pa.array(sizes), *[values.take(place) for values in columns]],
            ["row", "doc_id", "lang", "n_words", "trusted", "doubtful", "worst_word", "missing"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts, words, row = [], [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, lang, text in zip(*(batch.column(k) for k in range(3))):
                rows.append((row, doc_id.as_py(), lang.as_py()))
                texts.append(word_hashes(text.as_py()))
                words, row = words + len(texts[-1]), row + 1
                if words >= TOGETHER:
                    yield judged(rows, texts)
                    rows, texts, words = [], [], 0
        if rows:
            yield judged(rows, texts)

    scored = stored(docs.select("doc_id", "lang", "text").mapInArrow(
        run, "row BIGINT, doc_id BIGINT, lang STRING, n_words BIGINT, trusted DOUBLE, doubtful DOUBLE, "
             "worst_word DOUBLE, missing ARRAY<BIGINT>"), "log-probabilities")
    shared.destroy()                                                  # every executor has a copy on disk
    trusted, doubtful, worst = F.col("trusted"), F.col("doubtful"), F.col("worst_word")
    if held.least:
        weight = [F.coalesce(name, F.lit(0.0)) for name in ("trusted", "doubtful")]
        usual = float(held.unknown[1, 0] - held.unknown[0, 0])           # difference for a word that neither model knows
        def looked_up(here: Column) -> DataFrame:
            return scored.select("row", F.explode("missing").alias("key")).filter(here).join(
                models.filter((F.col("n") < held.least) & here).drop("n"),
                "key", "left").groupBy("row").agg(
                F.sum(weight[0]).alias("more_trusted"), F.sum(weight[1]).alias("more_doubtful"),
                F.max(F.when(F.col("key") % 2 == 0, usual + weight[1] - weight[0])).alias("other_word"))

        first, *more = map(looked_up, parts(F.col("key"), models.count()))
        rest = stored(first, "other-weights", *more).groupBy("row").agg(
            F.sum("more_trusted").alias("more_trusted"), F.sum("more_doubtful").alias("more_doubtful"),
            F.max("other_word").alias("other_word"))
        scored = scored.drop("missing").join(rest, "row", "left")
        trusted, doubtful = trusted + F.coalesce("more_trusted", F.lit(0.0)), doubtful + F.coalesce("more_doubtful", F.lit(0.0))
        worst = F.greatest(worst, "other_word")
    there = F.when(F.col("n_words") > 0, F.col("n_words"))
    differs = held.unknown[1, 0] < 0                                  # a model without any text says nothing
    return scored.select("doc_id", "lang", "n_words", F.exp(-trusted / there).alias("perplexity"), *[
        F.when(there.isNotNull(), value if differs else F.lit(0.0)).alias(name)
        for name, value in (("difference", (doubtful - trusted) / there), ("worst_word", worst))])


def labelled(labels: DataFrame) -> DataFrame:
    """Labelled documents: trusted or not, and held out from training or not."""
    good = (F.min("quality") == 1) & (F.max("toxic") == 0)
    bad = F.coalesce(F.min("quality") == 0, F.lit(False)) | F.coalesce(F.max("toxic") == 1, F.lit(False))
    return labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.when(good, True).when(bad, False).alias("trusted")).filter("trusted IS NOT NULL").withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0)


def training_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of all chosen documents, with what ``chosen`` says of them; it has each doc_id once."""
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and verdict for every document."""
    with shuffles_removed(docs.sparkSession):
        return _judged(docs, labels)


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    known = stored(labelled(labels), "labelled-documents")

    own, other = F.col("weight"), F.lit(0.0)
    with stored_for_now(spark) as kept:
        with stored_for_now(spark) as counted:
            with stored_for_now(spark) as read:                       # the shuffle files of texts go before pairs are counted
                chosen = known.filter(~F.col("held_out")).select("doc_id", "trusted")
                first, *more = (training_texts(docs.filter(here), chosen).select("text", "trusted")
                                for here in parts(F.xxhash64("doc_id"), docs.count()))
                texts = read(first, "training-texts", *more)
                pairs = [count_pairs(texts.filter(F.col("trusted") == trusted), counted) for trusted in (True, False)]
            good, bad = (pair_weights(own_pairs, counted) for own_pairs in pairs)

            def merged(here: Column) -> DataFrame:
                return keyed(good.filter(here)).select("key", "n", own.alias("trusted"), other.alias("doubtful")).union(
                    keyed(bad.filter(here)).select("key", "n", other, own)).groupBy("key").agg(
                    *[F.sum(name).alias(name) for name in ("n", "trusted", "doubtful")])

            some_word = F.when(F.col("word") == NONE, F.col("before")).otherwise(F.col("word"))
            first, *more = map(merged, parts(some_word, sum(own_pairs.count() for own_pairs in pairs)))
            models = kept(first, "pair-models", *more)
        scored = stored(with_measures(docs, models, kept), "perplexities")
    others = scored.join(known.filter("held_out AND trusted"), "doc_id", "left_semi")
    most = [F.percentile_approx(m, F.lit(q), F.lit(10_000)) * margin for m, q, margin in zip(
        MEASURES, (QUANTILE, CONTRAST_QUANTILE, CONTRAST_QUANTILE), (MARGIN, 1, 1))]
    overall = others.agg(*most).first()
    limits = stored(others.groupBy("lang").agg(
        *[limit.alias(f"most_{m}") for m, limit in zip(MEASURES, most)], F.count("*").alias("n")).filter(
        F.col("n") >= MIN_TRUSTED).withColumnRenamed("lang", "of_lang"), "perplexity-limits")
    usual = [F.col(m) <= F.coalesce(f"most_{m}", F.lit(limit).cast("double"), F.lit(float("inf")))
             for m, limit in zip(MEASURES, overall)]
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "lang", "n_words", "perplexity",
        F.coalesce(usual[0] & usual[1] & usual[2], F.lit(False)).alias("kept"))


def caught(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """How many held-out documents are dropped: trusted, documents, dropped."""
    return judged.join(labelled(labels).filter("held_out"), "doc_id").groupBy("trusted").agg(
        F.count("*").alias("documents"), F.count(F.when(~F.col("kept"), 1)).alias("dropped"))


def perplexity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents read like trusted text."""
    return judge(read_documents(spark, base_dir), read_documents(spark, base_dir, "labels"))
