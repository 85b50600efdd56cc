"""Near-duplicate documents by a chosen-path similarity join.

A document's set holds its distinct 5-word shingles. Documents with equal sets
are joined first and represented by the smallest doc_id. The others walk down
independent trees: at each level a document follows the branch of its
smallest shingle under a new hash, so two documents take the same branch with a
probability equal to their Jaccard similarity. Small nodes are compared
exhaustively on the full sets; a node that is too large for one task branches
again, and one still too large after LEVELS levels is compared in pairs of
blocks, so no document is left out. There are as many trees as the threshold
needs: a pair at it is missed by all with a probability of one in three million
at most, at 0.85 by 8 trees and at 0.80 by 10.

Links are joined into components by star contraction on tables in the shared
folder. Null texts and texts without words have empty sets and no links. Rows
that repeat a doc_id share its component; a row without doc_id is always kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm.common import LOWER, UPPER, read_documents, stored

SHINGLE = 5
PERCENT = 85
LEVELS = 3
MISSED = 3e-7                      # chance that all trees miss a pair at the threshold
RULED_OUT = 1e-8                   # chance that such a pair has too few equal minima
NODE_SHINGLES = 1_000_000          # shingles that one task compares at a time
MANY = 16                          # candidates that are compared one by one

TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def trees_for(percent: int) -> int:
    return ceil(log(MISSED) / log(1 - percent / 100))


def least_equal(percent: int) -> int:
    """How many minima of a pair at the threshold are equal, but for a chance of RULED_OUT."""
    n, p, below, k = trees_for(percent) * LEVELS, percent / 100, 0.0, 0
    while (below := below + comb(n, k) * p ** k * (1 - p) ** (n - k)) <= RULED_OUT:
        k += 1
    return k


@cache
def salts(count: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2 ** 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; shorter texts are one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(TO_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ hashes[k:len(words) - SHINGLE + 1 + k]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest hash of the set under each of the trees' functions."""
    mixed = shingles ^ (shingles >> np.uint64(32))
    return np.array([(mixed * salt).min() for salt in salts(count)], np.uint64).view(np.int64)


def signatures(docs: DataFrame, trees: int) -> DataFrame:
    """Size, digest and minima of each document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                signed.append(minima(found, trees * LEVELS) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signed, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "minima"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, set_key BINARY, minima ARRAY<BIGINT>")


def chosen_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """Tree nodes (node, doc_id) that hold two or more distinct sets each."""
    branch = F.explode(F.array(*[
        F.struct(F.lit(t).alias("tree"), *[F.col("minima")[t + level * trees].alias(f"step{level}")
                                           for level in range(LEVELS)]) for t in range(trees)]))
    members = sets.select("doc_id", "text_key", "n_shingles", branch.alias("b")).select(
        "doc_id", "text_key", "n_shingles", "b.*", F.xxhash64("b.tree", "b.step0").alias("node"))
    small, large = [], members
    for level in range(LEVELS):
        totals = large.groupBy("node").agg(
            F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("doc_id", "text_key")).alias("who")).filter("members > 1")
        sized = stored(large.join(totals, "node"), "tree-nodes")
        fits = sized.filter(F.col("shingles") <= NODE_SHINGLES)
        # Trees that gather the same documents need one comparison.
        once = fits.groupBy("members", "who").agg(F.min("node").alias("node")).select("node")
        small.append(fits.join(once, "node", "left_semi").select("node", "doc_id").distinct())
        large = sized.filter(F.col("shingles") > NODE_SHINGLES)
        if large.isEmpty():
            break
        if level + 1 < LEVELS:
            large = large.select("doc_id", "text_key", "n_shingles", "tree", *[f"step{k}" for k in range(LEVELS)],
                                 F.xxhash64("node", f"step{level + 1}").alias("node"))
    else:
        half = F.ceil(2 * F.col("shingles") / NODE_SHINGLES)          # blocks of half a task's load
        own = F.pmod(F.xxhash64("doc_id"), half)
        pairs = large.select("node", "doc_id", own.alias("own"), F.explode(
            F.sequence(F.lit(0).cast("long"), half - 1)).alias("other"))
        small.append(pairs.select(F.xxhash64(
            "node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id"))
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.union(more)
    return nodes


class Overlaps:
    """Counts shingles that a set shares with each of many others."""

    def __init__(self, sets: list[np.ndarray]):
        self.ends = np.cumsum([0, *map(len, sets)])
        owner = np.repeat(np.arange(len(sets)), np.diff(self.ends))
        _, self.code, self.holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.owners = owner[np.argsort(self.code, kind="stable")]
        self.starts = np.cumsum(self.holders) - self.holders

    def shared(self, k: int) -> np.ndarray:
        codes = self.code[self.ends[k]:self.ends[k + 1]]
        codes = codes[self.holders[codes] > 1]
        counts = self.holders[codes]
        places = np.arange(counts.sum()) + np.repeat(self.starts[codes] - np.cumsum(counts) + counts, counts)
        return np.bincount(self.owners[places], minlength=len(self.ends) - 1)


def linked(members: pa.Table, percent: int) -> pa.Table:
    """Links that connect every group of similar documents in one node.

    Each document is compared with all others of the node, except those that
    earlier links already connect it to. Texts of one doc_id are connected from
    the start. The minima rule out most pairs, and the full shingle sets decide
    on the rest. Sets are made when first needed; a document with many
    candidates is compared with all of them at once.
    """
    ids, keys = members["doc_id"].to_numpy(), members["text_key"].to_numpy()
    first = np.lexsort((keys, ids))
    first = first[np.r_[True, (np.diff(ids[first]) != 0) | (np.diff(keys[first]) != 0)]]
    ids = ids[first]
    marks = pc.list_flatten(members["minima"]).to_numpy().reshape(len(members), -1)[first].T.copy()
    sizes, texts = members["n_shingles"].to_numpy()[first], members["text"]
    group, links, least = np.unique(ids, return_inverse=True)[1], [], least_equal(percent)
    shingles = cache(lambda k: shingle_set(texts[int(first[k])].as_py()))
    overlaps = cache(lambda: Overlaps([shingles(k) for k in range(len(ids))]))

    for a in range(len(ids)):
        others = a + 1 + np.flatnonzero((group[a + 1:] != group[a]) & (
            100 * np.minimum(sizes[a + 1:], sizes[a]) >= percent * np.maximum(sizes[a + 1:], sizes[a])))
        others = others[(marks[:, others] == marks[:, a, None]).sum(axis=0) >= least]
        if len(others) > MANY:
            common = overlaps().shared(a)[others]
        else:
            common = np.array([len(np.intersect1d(shingles(a), shingles(b), assume_unique=True))
                               for b in others.tolist()], np.int64)
        for b in others[100 * common >= percent * (sizes[a] + sizes[others] - common)].tolist():
            if group[b] != group[a]:
                links.append((ids[b], ids[a]))
                group[group == group[b]] = group[a]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                     "b": pa.array([x for _, x in links], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked document (doc_id, component) reaches.

    Alternates large-star and small-star steps until no link changes.
    """
    def star(edges: DataFrame, small: bool) -> DataFrame:
        ends = edges if small else edges.union(edges.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = ends.join(least, "a")
        moved = joined.filter("b > a" if not small else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (moved.union(least.select("a", "m")) if small else moved.union(
            least.filter("m < a").select("a", "m"))).filter("a <> b").distinct()

    edges, before = stored(links.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before, edges = now, stored(star(star(edges, False), True), "links")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id, kept.

    Documents are linked from a Jaccard similarity of ``percent`` hundredths on.
    """
    trees = trees_for(percent)
    signed = stored(signatures(docs, trees), "shingle-signatures")
    sets = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("least"), F.first("n_shingles").alias("n_shingles"),
        F.first("minima").alias("minima")).select("set_key", "least.*", "n_shingles", "minima")
    nodes = stored(chosen_nodes(sets, trees), "compared-nodes")
    texts = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
             .join(nodes.groupBy("doc_id").agg(F.collect_list("node").alias("nodes")).hint("merge"), "doc_id")
             .join(sets.select("doc_id", "text_key", "n_shingles", "minima").hint("merge"), ["doc_id", "text_key"])
             .select("doc_id", "text_key", "text", "n_shingles", "minima", F.explode("nodes").alias("node")))
    links = texts.groupBy("node").applyInArrow(lambda members: linked(members, percent), "a BIGINT, b BIGINT")
    joined = sets.select("set_key", F.col("doc_id").alias("first")).join(
        components(links).withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    found = signed.drop("minima", "text_key").join(joined, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(read_documents(spark, base_dir))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged."""
    gone = stored(near_duplicates(docs, percent).filter("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
