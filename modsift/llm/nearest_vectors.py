"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

1. Centroids: a sample is halved again and again across the line between two
   of its means, so that lists hold equally many vectors, dense regions included.
   A component is added that makes all vectors equally long; the largest inner
   product is then the smallest distance.
2. Every vector goes to the list of its nearest centroid, and near a boundary
   also to the next ones, up to COPIES lists.
3. Centroids are found by walking a graph of them that every task holds in memory.
   A query selects the lists whose centroids are at most ``ratio`` times as far
   away as the nearest. ``ratio`` is measured: SAMPLE_QUERIES queries are compared
   with all vectors, and it is set so that RECALL of their true neighbours lie
   in a selected list.
4. Selected lists are compared in full, in blocks of bounded size.

Bounds: at most MOST_LISTS centroids, fitted on SAMPLE_BYTES of vectors at most;
with more vectors the lists get longer and have more blocks, and none is left out.
Equal vectors are searched and compared once, however often they occur.

Vectors that are null, all zero, or hold a null or non-finite component take no
part, neither do those of another length than most, nor rows without an id. Rows
that repeat a vec_id are candidates of their own, and queries of their own if their
vectors differ; a query never finds its own id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modsift.llm.common import read_documents, stored

LIST_VECTORS, MOST_LISTS = 512, 1 << 14
SAMPLE_PER_LIST, SAMPLE_BYTES = 32, 64 << 20
COPIES, BOUNDARY = 4, 1.15        # lists of one vector, and how much farther the last may be
SAMPLE_QUERIES, RECALL = 256, 0.97
BLOCK_VECTORS = 4096              # vectors, and queries, compared at a time
SEARCHED = 512                    # vectors that walk the graph together
LINKS, BEAM = 24, 8


def halve(vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """Means of ``lists`` (a power of two) equal parts of a sample."""
    if lists == 1:
        return [vectors.mean(axis=0)]
    ends = vectors[[0, len(vectors) // 2]].astype(np.float64)
    for _ in range(6):
        side = vectors @ (ends[1] - ends[0])
        upper = side > np.median(side)
        if upper.any():
            ends = np.stack([vectors[~upper].mean(axis=0), vectors[upper].mean(axis=0)])
    order = np.argsort(vectors @ (ends[1] - ends[0]), kind="stable")
    half = len(vectors) // 2
    return halve(vectors[order[:half]], lists // 2) + halve(vectors[order[half:]], lists // 2)


@dataclass
class Centroids:
    """Centroids with their graph: the nearest ones, and one in each other half."""

    places: np.ndarray
    links: np.ndarray
    longest: float                # length of the longest vector

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, longest: float) -> Centroids:
        index = cls(np.empty(0), np.empty(0), longest)
        index.places = places = np.array(halve(index.lifted(sample), lists))
        near = []
        for k in range(0, lists, SEARCHED):
            far = ((places ** 2).sum(axis=1) - 2 * places[k:k + SEARCHED] @ places.T)
            near.append(np.argsort(far, axis=1)[:, 1:LINKS + 1])
        across = np.arange(lists)[:, None] ^ (1 << np.arange(lists.bit_length() - 1))
        index.links = np.hstack([np.concatenate(near), across])
        return index

    def lifted(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors of length 1 in the space where distances follow inner products."""
        if queries:
            return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1)))
        vectors = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1, keepdims=True)))
        return np.hstack([vectors, rest])

    def distances(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distance to each centroid seen; at least all within ``ratio`` of the nearest.

        The walk goes on from every centroid within that bound, and from the BEAM
        nearest ones. Centroids that it doesn't reach are infinitely far.
        """
        lists = len(self.places)
        seen = np.full((len(points), lists), np.inf)
        left = np.zeros(seen.shape, bool)
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        while len(row):
            seen[row, node] = np.sqrt(((points[row] - self.places[node]) ** 2).sum(axis=1))
            bound = np.maximum(seen.min(axis=1) * ratio, np.partition(seen, min(BEAM, lists) - 1)[:, min(BEAM, lists) - 1])
            row, node = np.nonzero((seen <= bound[:, None]) & np.isfinite(seen) & ~left)
            left[row, node] = True
            reached = np.unique(row[:, None] * lists + self.links[node])
            reached = reached[np.isinf(seen.ravel()[reached])]
            row, node = reached // lists, reached % lists
        return seen

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Posting lists of each vector, as (row, list) pairs."""
        found = []
        for k in range(0, len(vectors), SEARCHED):
            far = self.distances(self.lifted(vectors[k:k + SEARCHED]), BOUNDARY)
            order = np.argsort(far, axis=1)[:, :COPIES]
            far = np.take_along_axis(far, order, axis=1)
            row, rank = np.nonzero(far <= BOUNDARY * far[:, :1])
            found.append((row + k, order[row, rank]))
        return tuple(map(np.concatenate, zip(*found)))

    def selected(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Posting lists that each query has to read, as (row, list) pairs."""
        found = []
        for k in range(0, len(queries), SEARCHED):
            far = self.distances(self.lifted(queries[k:k + SEARCHED], True), ratio)
            row, node = np.nonzero(far <= ratio * far.min(axis=1, keepdims=True))
            found.append((row + k, node))
        return tuple(map(np.concatenate, zip(*found)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` largest inner products of each query as (query, vector, score)."""
    scores = queries @ vectors.T
    least = np.partition(scores, -min(k, len(vectors)), axis=1)[:, -min(k, len(vectors))]
    row, place = np.nonzero(scores >= least[:, None] - 1e-9 * np.abs(least[:, None]))
    # Sums over one pair alone don't depend on which others it was compared with.
    score = (queries[row] * vectors[place]).sum(axis=1)
    order = np.lexsort((ids[place], -score, row))
    row, place, score = row[order], place[order], score[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], place[keep], score[keep]


def usable(vectors: DataFrame, vector: str) -> Column:
    """Whether a vector can take part; one pass finds the usual length."""
    sound = F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usual = vectors.filter(sound).groupBy(F.size(vector).alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    return F.coalesce(sound & (F.size(vector) == (usual["size"] if usual else 0)), F.lit(False))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each vector once, with the ``k`` smallest ids that have it."""
    first = Window.partitionBy("key1", "key2").orderBy("id")
    return rows.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).groupBy("key1", "key2").agg(
        F.min("id").alias("point"), F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))


def measured_ratio(points: DataFrame, sample: np.ndarray, index: Centroids, k: int) -> float:
    """How far lists may be for RECALL of the sample's true neighbours to be in one."""
    far = index.distances(index.lifted(sample, True), np.inf)
    far /= far.min(axis=1, keepdims=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, ids = matrix(batch.column(1)), batch.column(0).to_numpy()
            query, place, score = best(sample, vectors, ids, k)
            some, inverse = np.unique(place, return_inverse=True)
            row, node = index.lists(vectors[some])
            needed = np.full((len(some), len(index.places)), False)
            needed[row, node] = True
            ratio = np.where(needed[inverse], far[query], np.inf).min(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, ids[place], score, ratio)],
                                             ["query", "point", "score", "ratio"])

    true = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    found = points.select("point", "vector").mapInArrow(
        run, "query BIGINT, point BIGINT, score DOUBLE, ratio DOUBLE").withColumn(
        "rank", F.row_number().over(true)).filter(F.col("rank") <= k).select("ratio").toArrow()["ratio"].to_numpy()
    return float(np.quantile(found, RECALL, method="higher")) + 1e-9


def compare(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block of a list: a row for each query with its best vectors there."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return queries.select(["key1", "key2"]).slice(0, 0).append_column(
                "points", pa.array([], pa.list_(pa.int64()))).append_column("scores", pa.array([], pa.list_(pa.float64())))
        row, place, score = best(matrix(queries["vector"]), matrix(vectors["vector"]), vectors["point"].to_numpy(), k)
        until = pa.array(np.searchsorted(row, np.arange(len(queries) + 1)), pa.int32())
        points = vectors["point"].to_numpy()[place]
        return queries.select(["key1", "key2"]).append_column(
            "points", pa.ListArray.from_arrays(until, pa.array(points))).append_column(
            "scores", pa.ListArray.from_arrays(until, pa.array(score)))
    return run


def merge(k: int) -> Callable[[pa.Table], pa.Table]:
    """The best vectors of each query over all blocks that it read."""
    def run(found: pa.Table) -> pa.Table:
        points = found["points"].combine_chunks()
        sizes = points.value_lengths().to_numpy()
        one, two = (np.repeat(found[key].to_numpy(), sizes) for key in ("key1", "key2"))
        point, score = points.flatten().to_numpy(), found["scores"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((point, -score, two, one))
        one, two, point, score = (x[order] for x in (one, two, point, score))
        same = lambda *columns: np.logical_and.reduce([x[1:] == x[:-1] for x in columns])
        once = np.r_[True, ~same(one, two, point)][:len(one)]               # copies in several lists
        one, two, point, score = (x[once] for x in (one, two, point, score))
        first = np.r_[True, ~same(one, two)][:len(one)]
        keep = np.arange(len(one)) - np.flatnonzero(first)[np.cumsum(first) - 1] < k
        return pa.table({"key1": one[keep], "key2": two[keep], "point": point[keep], "score": score[keep]})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Takes (vec_id, embedding) and (query_id, embedding); returns query_id, rank from
    1, vec_id and score, nearest first and the smaller vec_id on ties.
    """
    keys = [F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    fits = usable(vectors, "embedding")
    rows = vectors.filter(fits & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).select("id", "vector", *keys)
    asked = queries.filter(fits & F.col("query_id").isNotNull()).select(
        F.col("query_id").cast("long"), F.col("embedding").alias("vector")).select("query_id", "vector", *keys)
    points = stored(distinct_vectors(rows, k + 1), "distinct-vectors")
    searches = stored(asked.groupBy("key1", "key2").agg(F.first("vector").alias("vector")), "distinct-queries")

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    size, longest, dims = points.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    schema = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
    few = searches.orderBy("key1", "key2").limit(SAMPLE_QUERIES).select("vector").toArrow()
    if not size or not len(few):
        return vectors.sparkSession.createDataFrame([], schema)
    lists = 1 << max(0, round(np.log2(min(MOST_LISTS, size / LIST_VECTORS))))
    share = min(1.0, lists * SAMPLE_PER_LIST / size, SAMPLE_BYTES / (8 * dims * size))
    sample = points.filter(F.pmod("key2", F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy("key1", "key2").select("vector").toArrow()
    while lists > max(1, len(sample)):
        lists //= 2
    index = (Centroids.fit(matrix(sample["vector"]), lists, longest) if lists > 1 else
             Centroids(np.zeros((1, dims + 1)), np.zeros((1, 1), np.int64), longest))
    ratio = measured_ratio(points, matrix(few["vector"]), index, k + 1) if lists > 1 else 1.0

    def in_lists(names: list[str], find):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    row, node = find(matrix(batch.column("vector")))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node), *[batch.column(n).take(pa.array(row)) for n in names]], ["list", *names])
        return run

    kind = dict(points.dtypes)["vector"]
    members = stored(points.select("point", "vector").mapInArrow(
        in_lists(["point", "vector"], index.lists), f"list BIGINT, point BIGINT, vector {kind}"), "posting-lists")
    reading = stored(searches.mapInArrow(
        in_lists(["key1", "key2", "vector"], lambda x: index.selected(x, ratio)),
        f"list BIGINT, key1 BIGINT, key2 BIGINT, vector {kind}"), "selected-lists")

    def blocks(table: DataFrame, name: str) -> DataFrame:                   # a row for each list
        return table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))

    sizes = F.broadcast(blocks(members, "of_members").join(blocks(reading, "of_queries"), "list"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = members.join(sizes, "list").select("list", "point", "vector", F.pmod(
        F.xxhash64("point"), "of_members").alias("a"), each("of_queries").alias("b"))
    right = reading.join(sizes, "list").select("list", "key1", "key2", "vector", F.pmod(
        F.xxhash64("key2"), "of_queries").alias("b"), each("of_members").alias("a"))
    found = left.groupBy("list", "a", "b").cogroup(right.groupBy("list", "a", "b")).applyInArrow(
        compare(k + 1), "key1 BIGINT, key2 BIGINT, points ARRAY<BIGINT>, scores ARRAY<DOUBLE>")
    groups = reading.count() // BLOCK_VECTORS + 1
    top = found.groupBy(F.pmod("key1", F.lit(groups))).applyInArrow(
        merge(k + 1), "key1 BIGINT, key2 BIGINT, point BIGINT, score DOUBLE")
    top = top.join(points.select("point", "ids"), "point").groupBy("key1", "key2").agg(
        F.collect_list(F.struct("score", "ids")).alias("near"))             # k + 1 points at most
    ordered = Window.partitionBy("query_id", "key1", "key2").orderBy(F.desc("score"), "vec_id")
    return asked.select("query_id", "key1", "key2").distinct().join(top, ["key1", "key2"]).select(
        "query_id", "key1", "key2", F.explode("near").alias("near")).select(
        "query_id", "key1", "key2", "near.score", F.explode("near.ids").alias("vec_id")).filter(
        "vec_id <> query_id").withColumn("rank", F.row_number().over(ordered)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read_documents(spark, base_dir, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return nearest(vectors, queries)
