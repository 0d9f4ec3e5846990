"""Vector search against comparing every query with every vector."""

import numpy as np
import pytest

from pricelens.llm import vector_search as vs


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    found = rng.normal(size=(600, 8)).astype(np.float32) * rng.uniform(0.2, 3, (600, 1)).astype(np.float32)
    found[100:160] = found[100]
    found[7] = 0
    return [(i, v.tolist()) for i, v in enumerate(found)]


def brute(rows, asked, k):
    usable = {i: np.array(v, dtype=float) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    result = {}
    for q in asked:
        if q in usable:
            scored = sorted((-float(np.einsum("i,i", usable[q], v)), i) for i, v in usable.items() if i != q)
            result[q] = [i for _, i in scored[:k]]
    return result


def nearest(spark, rows, relax):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vs.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), neighbours=5, relax=relax).collect()
    result = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        result.setdefault(r["query_id"], []).append(r["vec_id"])
    return result


def test_exact_without_relaxation(spark, rows, monkeypatch):
    monkeypatch.setattr(vs, "SHARD_ROWS", 100)
    monkeypatch.setattr(vs, "LEAF_ROWS", 16)
    monkeypatch.setattr(vs, "QUERY_ROWS", 10)
    odd = [*rows, (620, None), (640, [1.0, None] * 4), (660, [float("nan")] * 8), rows[20], rows[21]]
    assert nearest(spark, odd, 1.0) == brute(odd, range(0, 700, 20), 5)


def test_recall_with_relaxation(spark, rows):
    exact, found = brute(rows, range(0, 600, 20), 5), nearest(spark, rows, 1.5)
    assert np.mean([len(set(found[q]) & set(exact[q])) / 5 for q in exact]) >= 0.9


def test_few_candidates(spark):
    assert nearest(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], 1.0) == {0: [1, 2]}
