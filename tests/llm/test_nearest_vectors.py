"""Nearest vectors against all inner products."""

import numpy as np
import pytest

from modsift.llm import nearest_vectors
from modsift.llm.nearest_vectors import nearest

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def exact(rows, k):
    rows = [(i, np.array(v, np.float64)) for i, v in rows]
    for query, q in rows:
        if query % 20 == 0:
            near = sorted((-(q * v).sum(), i) for i, v in rows if i != query)[:k]
            yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(near, 1))


def found(spark, rows, k=20):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    queries = table.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return sorted(map(tuple, nearest(table, queries, k).collect()))


@pytest.fixture
def vectors():
    """Loose vectors of several lengths, and a dense group of near and exact copies."""
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 1.5, (1500, 1))
    dense = loose[:1] + 0.01 * rng.normal(size=(400, 12))
    same = np.repeat(loose[1:2], 120, axis=0)
    return list(enumerate(np.concatenate([loose, dense, same]).astype(np.float32).tolist()))


def test_recall_and_scores(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_VECTORS", 64)
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 50)
    true, got = list(exact(vectors, 20)), found(spark, vectors)
    assert [r[:2] for r in got] == sorted(r[:2] for r in true)
    recall = len({(q, i) for q, _, i, _ in got} & {(q, i) for q, _, i, _ in true}) / len(true)
    assert recall >= 0.93
    held = {i: np.array(v, np.float64) for i, v in vectors}
    assert all(abs(score - held[q] @ held[i]) < 1e-12 for q, _, i, score in got)


def test_one_list_is_exact(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(1, 200)]     # many ties and copies
    rows = [r for r in rows if any(r[1])]
    assert found(spark, rows, 7) == sorted(exact(rows, 7))


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (3, [1.0, 1.0])]
    odd = [(40, None), (4, []), (60, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]),
           (80, [float("inf"), 1.0]), (7, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    assert found(spark, good + odd) == sorted(exact(good, 20))
    assert found(spark, odd[:3]) == [] and found(spark, [(0, [1.0])]) == [] and found(spark, []) == []
