"""Score documents with a byte model by prediction by partial matching.

The training texts are counted once: every byte with the ORDER bytes before it.
The counts form a context trie whose shorter contexts are sums of the longer
ones. A byte is predicted from the longest context that has followed it before;
each shorter context costs an escape, and bytes already ruled out by the longer
context are excluded from the shorter one. The score is the log10 probability
of the text and its end.

Every count takes part, however large the corpus is. Tasks hold the short
contexts, which are bounded by the number of byte triples, and the most frequent
long ones; rarer long contexts are joined with the texts that use them.

Beside it stands a word model with add-one smoothing. Frequent words are looked
up in the tasks; all others are joined with their counts in the same way.

Null texts are empty and consist of the end alone. Repeated rows are scored one
by one, and train the model as often as they occur. A row without doc_id is
trained on. Without training texts, all bytes are equally likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import LOWER, UPPER, read_documents, stored

ORDER = 5                      # bytes in a long context
SHORT_ORDERS = (0, 1, 2)       # bytes in the contexts that are tried after it
DISCOUNT = 0.5                 # taken from each byte seen in a context, for the escape
HELD_CODES = 2_000_000         # entries of long contexts that each task holds
HELD_WORDS = 200_000           # words that each task holds
BLOCK = 1 << 22                # bytes that a task looks up at a time
FOLDS, HELD_OUT = 7, 2

TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
END = -1                       # key of the end of a text; words have hashed keys


def byte_codes(data: bytes, start: int, end: int) -> np.ndarray:
    """Bytes ``start`` to ``end`` of a text and its final 0, each with the ORDER
    bytes before it, as one number."""
    padded = np.frombuffer(bytes(ORDER) + data + b"\0", np.uint8)[start:end + ORDER].astype(np.int64)
    size = len(padded) - ORDER
    codes = np.zeros(size, np.int64)
    for k in range(ORDER + 1):
        codes = (codes << 8) | padded[k:k + size]
    return codes


def code_blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte codes of many texts, BLOCK or so at a time, with the place of their text."""
    codes, owners, size = [], [], 0
    for place, data in enumerate(texts):
        for start in range(0, len(data) + 1, BLOCK):
            codes.append(byte_codes(data, start, min(start + BLOCK, len(data) + 1)))
            owners.append(place)
            size += len(codes[-1])
            if size >= BLOCK:
                yield np.repeat(owners, [len(c) for c in codes]), np.concatenate(codes)
                codes, owners, size = [], [], 0
    if codes:
        yield np.repeat(owners, [len(c) for c in codes]), np.concatenate(codes)


def word_keys(data: bytes) -> Counter:
    found = Counter({xxhash.xxh3_64_intdigest(word) >> 1: n for word, n in Counter(data.split()).items()})
    found[END] = 1
    return found


def _lowered(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode().translate(TO_LOWER)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_lowered(text) for text in batch.column(0)]
        for _, codes in code_blocks(texts):
            found = pc.value_counts(pa.array(codes))
            yield _counted("byte", found.field(0), found.field(1))
        words: Counter = Counter()
        for data in texts:
            words.update(word_keys(data))
        yield _counted("word", list(words), list(words.values()))


def _counted(kind: str, keys: pa.Array | list, counts: pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(kind, len(keys)), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())],
        ["kind", "key", "n"])


def count_corpus(docs: DataFrame) -> DataFrame:
    """Counts of byte codes and words (kind, key, n) over all training texts."""
    return docs.select("text").mapInArrow(_count, "kind STRING, key BIGINT, n BIGINT").groupBy(
        "kind", "key").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, room: int, entries: Column) -> int:
    """The power of two from which on all rows counted so often fit in ``room`` entries."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(
        F.sum(entries)).orderBy(F.desc("bits")).collect()            # 63 rows at most
    for bits, found in sizes:
        room -= found
        if room < 0:
            return 1 << bits
    return 1


class Level:
    """Counts of bytes after contexts of one length.

    ``codes`` are sorted and hold a context and its next byte each. What a
    context has seen is excluded from the next shorter one, ``below``.
    """

    def __init__(self, order: int, codes: np.ndarray, counts: np.ndarray, below: Level | None):
        self.order, self.codes, self.counts, self.below = order, codes, counts.astype(np.float64), below
        self.contexts, of = np.unique(codes >> 8, return_inverse=True)
        size = len(self.contexts)
        self.total, self.kinds = np.bincount(of, self.counts, size), np.bincount(of, minlength=size).astype(np.float64)
        if below is None:
            self.left_total, self.left_kinds = np.zeros(size), 256 - self.kinds
        else:
            excluded = below.counts[np.searchsorted(below.codes, codes & ((256 << 8 * below.order) - 1))]
            parent = np.searchsorted(below.contexts, self.contexts & ((1 << 8 * below.order) - 1))
            self.left_total = below.total[parent] - np.bincount(of, excluded, size)
            self.left_kinds = below.kinds[parent] - self.kinds

    def knows(self, codes: np.ndarray) -> np.ndarray:
        """Whether the context of each code occurs here."""
        return find(self.contexts, (codes >> 8) & ((1 << 8 * self.order) - 1))[1]


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in a sorted array, and whether they are there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def log_probability(level: Level | None, codes: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each code given those before it."""
    result, left = np.zeros(len(codes)), np.arange(len(codes))
    total, kinds = np.full(len(codes), np.nan), np.full(len(codes), np.nan)    # nan: nothing is excluded yet
    while level is not None:
        if len(level.codes):
            code = codes[left] & ((256 << 8 * level.order) - 1)
            at, there = find(level.contexts, code >> 8)
            fresh = there & np.isnan(total)
            total[fresh], kinds[fresh] = level.total[at[fresh]], level.kinds[at[fresh]]
            place, hit = find(level.codes, code)
            result[left[hit]] += np.log10((level.counts[place[hit]] - DISCOUNT) / total[hit])
            escaped = there & ~hit & (total > 0)
            result[left[escaped]] += np.log10(DISCOUNT * kinds[escaped] / total[escaped])
            total = np.where(there, level.left_total[at], np.nan)[~hit]
            kinds = np.where(there, level.left_kinds[at], np.nan)[~hit]
            left = left[~hit]
        level = level.below
    result[left] -= np.log10(np.where(np.isnan(kinds), 256, np.maximum(kinds, 1)))     # any byte that is left
    return result


def short_levels(codes: DataFrame) -> Level | None:
    """Counts after the short contexts; at most 256 ** 3 rows."""
    rows = codes.groupBy(F.col("key").bitwiseAND((256 << 8 * SHORT_ORDERS[-1]) - 1).alias("key")).agg(
        F.sum("n").alias("n")).toArrow()
    keys, counts, level = rows["key"].to_numpy(), rows["n"].to_numpy(), None
    for order in SHORT_ORDERS if len(keys) else ():
        known, at = np.unique(keys & ((256 << 8 * order) - 1), return_inverse=True)
        level = Level(order, known, np.bincount(at, counts), level)
    return level


def long_level(codes: np.ndarray, counts: np.ndarray, below: Level | None) -> Level:
    order = np.argsort(codes)
    return Level(ORDER, codes[order], counts[order], below)


COUNTED = pa.list_(pa.struct([("key", pa.int64()), ("n", pa.int64())]))
SCORED = pa.schema([
    ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
    ("score", pa.float64()), ("row", pa.int64()), ("rare_words", COUNTED), ("rare_codes", COUNTED)])


def _scored(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), SCORED)], schema=SCORED)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def rare_contexts(scored: DataFrame, codes: DataFrame, below: Broadcast) -> DataFrame:
    """What long contexts that tasks don't hold add to the score of each row."""
    context = F.shiftright("key", 8)
    used = scored.select("row", F.inline("rare_codes")).withColumn("context", context)
    followed = codes.join(used.select("context").distinct(), context == F.col("context"), "left_semi").groupBy(
        context.alias("context")).agg(F.collect_list(F.struct("key", "n")).alias("followed_by"))   # 256 at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, code, n, entries = batch.columns
            seen = entries.flatten()
            keys, first = np.unique(seen.field(0).to_numpy(), return_index=True)
            level = long_level(keys, seen.field(1).to_numpy()[first], below.value)
            code = code.to_numpy()
            more = log_probability(level, code) - log_probability(below.value, code)
            yield pa.RecordBatch.from_arrays([rows, pa.array(more * n.to_numpy())], ["row", "more"])

    return (used.join(followed, "context").select("row", "key", "n", "followed_by")
            .mapInArrow(run, "row BIGINT, more DOUBLE").groupBy("row").agg(F.sum("more").alias("more_score")))


def score_documents(docs: DataFrame, held_codes: int = HELD_CODES, held_words: int = HELD_WORDS) -> DataFrame:
    """Train on the documents outside the held-out fold and score all of them.

    ``held_codes`` and ``held_words`` bound what a task keeps in memory and do
    not change the scores.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = stored(count_corpus(docs.filter(~held_out(F.col("doc_id")))), "corpus-counts")
    words = counts.filter("kind = 'word'").select("key", "n")
    n_all, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    below_one = log10(n_all + distinct + 1)
    top = words.filter(F.col("n") >= least_count(words, held_words, F.lit(1))).toArrow()
    frequent = broadcast(dict(zip(top["key"].to_pylist(), top["n"].to_pylist())))

    codes = counts.filter("kind = 'byte'").select("key", "n")
    contexts = codes.groupBy(F.shiftright("key", 8).alias("context")).agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds"))
    often = contexts.filter(F.col("n") >= least_count(contexts, held_codes, F.col("kinds"))).select("context")
    held = codes.join(often, F.shiftright("key", 8) == F.col("context"), "left_semi").toArrow()
    short = short_levels(codes)
    below = broadcast(short)
    trie = broadcast(long_level(held["key"].to_numpy(), held["n"].to_numpy(), short))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36        # names a row within this job
        for batch in batches:
            texts, rows = [_lowered(text) for text in batch.column(1)], []
            scores, others = np.zeros(len(texts)), [Counter() for _ in texts]
            for owner, codes in code_blocks(texts):
                found = pa.array(codes).dictionary_encode()            # score each distinct code once
                distinct, at = found.dictionary.to_numpy(), found.indices.to_numpy()
                scores += np.bincount(owner, log_probability(trie.value, distinct)[at], len(texts))
                other = ~trie.value.knows(distinct)[at]
                for place, code in zip(owner[other].tolist(), codes[other].tolist()):
                    others[place][code] += 1
            for doc_id, data, score, rare_codes in zip(batch.column(0), texts, scores.tolist(), others):
                keys = word_keys(data)
                known, base, rare = 0, 0.0, []
                for key, n in keys.items():
                    seen = frequent.value.get(key)
                    if seen is None:
                        rare.append({"key": key, "n": n})
                    else:
                        known, base = known + n, base + n * (log10(seen + 1) - below_one)
                rows.append((doc_id.as_py(), sum(keys.values()), known, base, score, row, rare,
                             [{"key": code, "n": n} for code, n in rare_codes.items()]))
                row += 1
                if len(rows) == 500:
                    yield _scored(rows)
                    rows = []
            if rows:
                yield _scored(rows)

    counted = "ARRAY<STRUCT<key: BIGINT, n: BIGINT>>"
    scored = stored(docs.mapInArrow(
        run, "doc_id BIGINT, n_tokens BIGINT, known BIGINT, base DOUBLE, score DOUBLE, row BIGINT, "
             f"rare_words {counted}, rare_codes {counted}"), "scored-documents")
    # Rare words: those that were trained on are found by a join, the others count 0.
    found = (scored.select("row", F.inline("rare_words")).join(words.withColumnRenamed("n", "seen"), "key")
             .groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(
                 F.col("n") * F.log10(F.col("seen") + 1)).alias("more_base")))
    in_rare = F.aggregate("rare_words", F.lit(0).cast("long"), lambda total, word: total + word["n"])
    return scored.join(found, "row", "left").join(rare_contexts(scored, codes, below), "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - in_rare * F.lit(float(below_one))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under both models."""
    return score_documents(read_documents(spark, base_dir))
