"""Exact search against all inner products."""

import numpy as np
import pytest

from dashprep.llm import vector_search as vs


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, r): (i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("sparse", [False, True])
def test_matches_all_inner_products(spark, monkeypatch, sparse):
    for name, value in (("SHARD", 90), ("QUERIES", 7), ("STEP", 16)):
        monkeypatch.setattr(vs, name, value)
    rng = np.random.default_rng(3)
    values = rng.integers(-9, 10, (300, 12)) * (rng.random((300, 12)) < (0.2 if sparse else 1))
    values[50:60] = values[40]                           # ties
    vectors = dict(enumerate(values.tolist()))
    vectors |= {300: [], 301: [1], 302: [0] * 12}
    table = spark.createDataFrame(list(vectors.items()), "id bigint, values array<bigint>")
    got = vs.top_inner_products(table.where("id % 20 = 0"), table, 5).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == brute(vectors, range(0, 301, 20), 5)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.51]), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None),
            (5, [1e12, 1.0]), (None, [1.0, 1.0])]
    scaled = vs.scaled_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), "vec_id", "embedding")
    assert sorted(map(tuple, scaled.collect())) == [(0, [32, -33]), (5, [64 * 10**12, 64])]
    assert [tuple(r) for r in vs.top_inner_products(scaled, scaled, 3).orderBy("query_id").collect()] == [
        (0, 1, 5, 2048 * 10**12 - 33 * 64), (5, 1, 0, 2048 * 10**12 - 33 * 64)]
    assert vs.top_inner_products(scaled.limit(0), scaled, 3).count() == 0
