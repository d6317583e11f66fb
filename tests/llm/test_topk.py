"""Top-k search against a full comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from macroseries.llm import topk


def expected(rows, k=20):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 1024), (70, 3)])
def test_equals_full_comparison(spark, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[1])
    monkeypatch.setattr(topk, "PROBE", 30)
    rng = np.random.default_rng(2)
    table = rng.normal(0, 0.15, (400, 8)).round(2)
    table[50:90] = table[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += [(400, None), (420, [1.0, None] + [0.0] * 6), (440, [math.nan] * 8), (460, [math.inf] * 8), (480, [0.0] * 8), (500, [-1.0] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert sorted(tuple(r) for r in topk.nearest_vectors(spark, str(tmp_path)).collect()) == expected(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(0, [1e9, 2.0]), (0, [1e9, 2.0]), (1, [1e9]), (2, []), (None, [1.0]), (3, [-1e300])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.top_inner_products(df).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 4096 * 10**18 if 4096 * 10**18 < 2**63 else 2**63 - 1), (0, 2, 2, 0), (0, 3, 3, -(2**63))]
    assert topk.top_inner_products(df.limit(0)).collect() == []


def test_reading_stops_early(monkeypatch):
    table = np.floor(64 * np.random.default_rng(4).normal(0, 0.125, (4000, 64)))
    monkeypatch.setattr(topk, "STEPS", 20)
    left = {int(i): (at, score) for i, at, score in topk.best_scores(table[:50], table, 21)}
    assert sorted(left) == list(range(50))
    assert all(len(at) <= 1000 for at, _ in left.values())
    whole = table[:50] @ table.T
    for i, (at, score) in left.items():
        assert (score == whole[i, at]).all() and sorted(score)[-21:] == sorted(whole[i])[-21:]
    monkeypatch.setattr(topk, "LEFT", 0)  # reading on to the end leaves the k best and ties
    assert all(len(at) >= 21 and min(score) == sorted(whole[i])[-21] for i, at, score in topk.best_scores(table[:50], table, 21))
