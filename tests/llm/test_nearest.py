"""Neighbour search against comparing every query with every vector."""

import numpy as np
import pytest

from brewlens.llm import nearest as n


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out[q] = [i for _, i in scores[:k]]
    return out


def recall(rows, vectors, queries, k):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id], vectors[r.vec_id])), abs=1e-12)
    expected = brute(vectors, queries, k)
    assert all(len(found[q]) == len(e) == len(set(found[q])) for q, e in expected.items())
    return np.mean([len(set(found[q]) & set(e)) / len(e) for q, e in expected.items()])


def test_recall_on_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 24))
    made = (centres[rng.integers(0, 20, 3000)] + rng.standard_normal((3000, 24)) * 0.4) * rng.uniform(0.5, 2, (3000, 1))
    vectors = {i: v for i, v in enumerate(made)}
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string")
    rows = n.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10, block_rows=700).collect()
    assert recall(rows, vectors, range(0, 3000, 50), 10) >= 0.9


def test_stopping_point():
    for share, x in ((0.5, 7.3441), (0.95, 15.5073), (0.99, 20.0902)):  # table values for 8 degrees of freedom
        assert n.chi_square_quantile(share, 8) == pytest.approx(x, abs=1e-3)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0]), (11, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = n.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (1, 2, 2.0), (1, 3, 2.0), (1, 11, -1.0), (2, 3, 4.0), (2, 1, 2.0), (2, 11, -2.0),
        (3, 2, 4.0), (3, 1, 2.0), (3, 11, -2.0), (11, 1, -1.0), (11, 2, -2.0), (11, 3, -2.0),
    ]
    assert n.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_job_over_embeddings(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table if r.embedding and any(r.embedding)}
    rows = n.embedding_neighbours(spark, medium).collect()
    assert recall(rows, vectors, [i for i in vectors if i % 20 == 0], 20) >= 0.9
