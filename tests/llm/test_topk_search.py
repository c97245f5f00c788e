"""Top-k results equal those of a full matrix product."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcraft.llm import topk_search
from lendcraft.llm.topk_search import top_k


def brute_force(rows, asks, k, scale):
    kept = [
        (i, [math.floor(scale * np.float64(np.float32(x))) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, v in kept:
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in kept if j != i)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 50])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK", block)
    monkeypatch.setattr(topk_search, "GROUP", 16)
    monkeypatch.setattr(topk_search, "LEAF", 8)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 12))
    rows = [(i, (middles[i % 6] + rng.normal(size=12) * 0.2).tolist()) for i in range(600)]
    rows += [(1000 + i, [0.5] * 12) for i in range(90)] + [(2000, [0.0] * 12)]
    rows += [(3000, None), (3020, [1.0, None]), (3040, [float("nan")]), (3060, [float("inf")] * 12), (3080, []), (3100, [2.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = top_k(df, F.col("vec_id") % 20 == 0, k=7, scale=64).collect()
    assert sorted((r.query_id, r.rank, r.id, int(r.score)) for r in found) == brute_force(rows, lambda i: i % 20 == 0, 7, 64)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = top_k(spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema), F.col("vec_id") == 0, k=5).collect()
    assert [tuple(r) for r in few] == [(0, 1, 1, 2.0)]
    assert top_k(spark.createDataFrame([], schema), F.lit(True), k=5).collect() == []
