"""Find stretches of a text that repeat a few words over and over.

A run is a stretch of words with a smallest period p, words p apart being equal,
that no neighbouring word extends. Reported are runs of at least MIN_REPEATS
periods and MIN_WORDS words. They are found scale by scale, with w = 4, 8, 16...:

1. A synchronising set holds positions that are chosen by hashes of the w words
   that start there and w words later. Whether a position is chosen depends on
   the 2w words after it alone, so a run has chosen positions a period apart.
2. Chosen positions with equal 2w words after them, at a distance from 2w to
   below 4w, propose that distance as a period; the words decide how far it holds.
3. Where w words have a period of w / 3 or less, no position is chosen, or long
   repeats would flood the set. These regions are the runs of the scales
   before. Periods below SMALL are found by comparing words that far apart.

The work grows with the number of words, times the logarithm of the longest text.
Null and empty texts have no words and no runs. Rows that repeat a doc_id, and
rows without one, are documents of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS, MIN_WORDS = 4, 6
REGION_REPEATS = 3            # periods in a region that later scales leave out
SMALL = 8
BLOCK_WORDS = 1 << 20         # words searched at a time

U64 = np.uint64
FACTOR = U64(0x9E3779B97F4A7C15)
NONE = U64(2 ** 64 - 1)


def join_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as many words, from those of ``width`` words."""
    after = np.zeros_like(hashes)
    after[:-width] = hashes[width:]
    mixed = (hashes ^ (hashes >> U64(31))) * FACTOR + after
    return (mixed ^ (mixed >> U64(29))) * FACTOR


def synchronising_set(hashes: np.ndarray, width: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose hash, or that ``width`` words later, is the least of those between."""
    hashes = np.where(periodic, NONE, hashes)
    least, done = hashes, 1
    while done <= width:                                   # minimum over a growing window
        step = min(done, width + 1 - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return np.flatnonzero((least != NONE) & ((least == hashes[:len(least)]) | (least == hashes[width:])))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common at their start."""
    done, step = 0, 32
    while n := min(len(a) - done, len(b) - done, step):
        differs = a[done:done + n] != b[done:done + n]
        if differs[first := int(differs.argmax())]:
            return done + first
        done, step = done + n, 2 * step
    return done


class Runs:
    """Runs found so far; a stretch that is known has a smaller period already."""

    def __init__(self):
        self.stretches: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= REGION_REPEATS * period:
            self.stretches.setdefault((start, end), period)

    def table(self) -> np.ndarray:
        """Rows of start, end and period."""
        return np.array([(*s, p) for s, p in self.stretches.items()], np.int64).reshape(-1, 3)


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) in word codes, by start and period.

    ``codes`` holds texts of ``sizes`` words, each text ending with a code that
    occurs only there.
    """
    runs = Runs()
    for period in range(1, min(SMALL, len(codes))):
        same = np.zeros(len(codes) - period + 2, bool)
        same[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= REGION_REPEATS * period
        for s, e in zip(start[long].tolist(), end[long].tolist()):
            runs.add(s, e, period)

    place, hashes, width = np.arange(len(codes)), (codes.astype(U64) + U64(1)) * FACTOR, 1
    while len(codes):
        if 2 * width >= SMALL:
            fits = sizes > 2 * width * REGION_REPEATS      # shorter texts have no such periods
            if not fits.all():
                keep = np.repeat(fits, sizes)
                codes, place, hashes, sizes = codes[keep], place[keep], hashes[keep], sizes[fits]
                if not len(codes):
                    break
            for start, end, period in proposed(codes, hashes, width, periodic_regions(runs.table(), place, width)):
                runs.add(int(place[start]), int(place[start]) + end - start, period)
        hashes, width = join_hashes(hashes, width), 2 * width
    found = runs.table()
    start, length, period = found[:, 0], found[:, 1] - found[:, 0], found[:, 2]
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_regions(runs: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """Positions that start ``width`` words with a period of a third of them or less."""
    start, end, period = runs[(3 * runs[:, 2] <= width) & (runs[:, 1] - runs[:, 0] >= width)].T
    first = np.searchsorted(place, start)
    there = place[np.minimum(first, len(place) - 1)] == start              # else the text is left out by now
    change = np.zeros(len(place) + 1, np.int64)
    np.add.at(change, first[there], 1)
    np.add.at(change, (first + end - start - width + 1)[there], -1)
    return np.cumsum(change[:-1]) > 0


def proposed(codes: np.ndarray, hashes: np.ndarray, width: int,
             periodic: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches (start, end, period) with periods from 2 to 4 times ``width``."""
    chosen = synchronising_set(hashes, width, periodic)
    after = join_hashes(hashes, width)[chosen]
    order = np.argsort(after, kind="stable")
    chosen, after = chosen[order], after[order]
    pairs, step = [], 1
    while step < len(chosen):
        distance = chosen[step:] - chosen[:-step]
        near = (after[step:] == after[:-step]) & (distance < 4 * width)
        if not near.any():
            break
        near &= distance >= 2 * width
        pairs.append(np.stack([distance[near], chosen[:-step][near]]))
        step += 1
    if not pairs:
        return
    period, at = np.concatenate(pairs, axis=1)
    order, last, end = np.lexsort((at, period)), 0, 0
    for p, i in zip(period[order].tolist(), at[order].tolist()):
        if p == last and i + p < end:
            continue                                       # in the stretch found just before
        start = i - common_length(codes[:i][::-1], codes[:i + p][::-1])
        last, end = p, i + p + common_length(codes[i:], codes[i + p:])
        yield start, end, p


def _search(docs: list[int | None], texts: list[np.ndarray], words: list[bytes]) -> pa.RecordBatch:
    """Runs of a block of texts, given as word codes with their closing code."""
    sizes = np.array([len(codes) for codes in texts], np.int64)
    codes = np.concatenate(texts)
    begins = np.cumsum(sizes) - sizes
    found = find_runs(codes, sizes)
    owner = np.searchsorted(begins, found[:, 0], side="right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)        # all but the first period goes
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    until = np.searchsorted(owner, np.arange(len(docs) + 1))
    spans = pa.StructArray.from_arrays(
        [pa.array(found[:, 0] - begins[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])],
        ["start", "length", "period"])
    collapsed = [b" ".join([words[k] for k in text[:-1][keep[:-1]].tolist()]).decode()
                 for text, keep in zip(texts, np.split(kept, begins[1:]))]
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()), pa.array(sizes - 1),
         pa.ListArray.from_arrays(pa.array(until, pa.int32()), spans), pa.array(collapsed, pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs: list[int | None] = []
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            if not docs:
                texts, held, number = [], 0, count()
                code = defaultdict(number.__next__)
            own = [*map(code.__getitem__, (text.as_py() or "").encode().split()), 0]
            own[-1] = code[len(docs)]                      # no word is a number
            docs.append(doc_id.as_py())
            texts.append(np.array(own, np.int64))
            held += len(own)
            if held >= BLOCK_WORDS:
                yield _search(docs, texts, list(code))
                docs = []
    if docs:
        yield _search(docs, texts, list(code))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document (doc_id, text), and its text without the repeats.

    Returns doc_id, n_words, ``runs`` with the number of the first word, the length
    and the period of each, and ``collapsed``, the words joined by a space that
    are in no run or in its first period.
    """
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        _blocks, "doc_id BIGINT, n_words BIGINT, "
                 "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive run, and digests.

    The most repetitive run has the greatest length / period, and the smallest
    start of those; exponent_milli is that ratio in thousandths, rounded down.
    """
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    runs = collapse_runs(docs).withColumn("best", F.aggregate(
        "runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(better(best, run), run).otherwise(best)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
