"""Subwords learned from the corpus by joining frequent pairs of pieces.

A word starts as single characters. Each round, every partition splits its
distinct words with the pairs joined so far and counts neighbouring pieces; one
``groupBy`` adds the counts up, and the most frequent pairs are joined next. A round
joins several pairs at once as long as they share no piece and are nearly as
frequent as the first, since joining one would hardly change the others' counts.
Texts are then split by the same list of pairs, so nothing is ever unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import tokens

JOINS = 1000                  # pieces of several characters
NEARLY = 0.8                  # of the count of a round's first pair
CANDIDATES = 200              # pairs looked at in a round
REMEMBERED = 1 << 18          # words whose pieces a task keeps
SPACE_OR_WORD = re.compile(r"\s|\S+")

Pair = tuple[str, str]


def split_word(word: str, order: dict[Pair, int]) -> list[str]:
    """Join neighbours in the order in which their pairs were learned."""
    pieces = list(word)
    while len(pieces) > 1:
        pair = min(zip(pieces, pieces[1:]), key=lambda p: order.get(p, len(order)))
        if pair not in order:
            break
        joined, k = [], 0
        while k < len(pieces):
            both = tuple(pieces[k:k + 2]) == pair
            joined.append("".join(pair) if both else pieces[k])
            k += 1 + both
        pieces = joined
    return pieces


def next_pairs(counted: list[tuple[str, str, int]], most: int) -> list[Pair]:
    """The first of the counted pairs, and those that can be joined with it."""
    chosen, used = [], set()
    for a, b, n in counted:
        if len(chosen) < most and n >= NEARLY * counted[0][2] and not {a, b, a + b} & used:
            chosen.append((a, b))
            used |= {a, b, a + b}
    return chosen


def learn_pairs(texts: DataFrame, text_col: str, joins: int = JOINS) -> list[Pair]:
    """The pairs to join, in order; at most ``joins``."""
    words = texts.select(F.explode(tokens(F.col(text_col))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")).where(F.length("word") > 1).persist()
    pairs: list[Pair] = []
    while len(pairs) < joins:
        order = {pair: k for k, pair in enumerate(pairs)}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Counter()
            for batch in batches:
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    pieces = split_word(word, order)
                    for pair in zip(pieces, pieces[1:]):
                        found[pair] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in found], pa.string()), pa.array([p[1] for p in found], pa.string()),
                 pa.array(found.values(), pa.int64())], ["a", "b", "n"])

        counted = words.mapInArrow(count, "a STRING, b STRING, n BIGINT").groupBy("a", "b").agg(
            F.sum("n").alias("n")).orderBy(F.desc("n"), "a", "b").limit(CANDIDATES).collect()
        new = next_pairs([tuple(r) for r in counted], joins - len(pairs))
        if not new:
            break
        pairs += new
    words.unpersist()
    return pairs


class Subwords:
    """A learned vocabulary that splits texts."""

    def __init__(self, pairs: list[Pair]):
        self.pairs = pairs

    def pieces(self, text: Column) -> Column:
        """The pieces of a text; joined, they give it back. White space stands alone."""
        order = {pair: k for k, pair in enumerate(self.pairs)}

        @F.pandas_udf("array<string>")
        def split(texts: pd.Series) -> pd.Series:
            known: dict[str, list[str]] = {}

            def one(text: str | None) -> list[str] | None:
                if text is None:
                    return None
                found = []
                for part in SPACE_OR_WORD.findall(text):
                    if part not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[part] = split_word(part, order)
                    found += known[part]
                return found

            return texts.map(one)

        return split(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pairs with the id of the piece that each makes. Two pairs can
        make the same piece, which keeps its first id."""
        ids: dict[str, int] = {}
        rows = [(k, a, b, a + b, ids.setdefault(a + b, len(ids))) for k, (a, b) in enumerate(self.pairs)]
        spark.createDataFrame(rows, "place INT, a STRING, b STRING, piece STRING, id INT").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Subwords:
        return cls([(r.a, r.b) for r in spark.read.parquet(path).orderBy("place").collect()])
