"""Mined negatives equal those of a full matrix product."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcraft.llm import hard_negatives as module
from lendcraft.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, asks, scale):
    kept = [
        (i, np.array([math.floor(scale * np.float64(np.float32(x))) for x in v], dtype=np.int64), label) for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    width = max(len(v) for _, v, _ in kept)
    vectors = np.stack([np.pad(v, (0, width - len(v))) for _, v, _ in kept])
    out = []
    for (i, _, label), vector in zip(kept, vectors):
        if not asks(i):
            continue
        ranked = sorted((-int(s), j, other) for s, (j, _, other) in zip(vectors @ vector, kept) if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(j, -s) for s, j, other in ranked if other != label and -30 * score <= -100 * s <= -90 * score][:10]
            out += [(i, positive, rank + 1, j, -score, s) for rank, (j, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [8192, 60])
def test_equals_brute_force(spark, monkeypatch, leaf):
    for name, value in {"LEAF": leaf, "BLOCK": 25, "FAN": 4, "SPLIT_SAMPLE": 12, "GROUP": 7}.items():
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 12))
    rows = [(i, (middles[i % 6] + rng.normal(size=12) * 0.4).tolist(), i % 4) for i in range(700)]
    rows += [(1000 + i, [0.5] * 12, i % 3) for i in range(200)] + [(2000, [0.0] * 12, 1), (2020, [-1.0] * 12, 9)]
    rows += [(3000, None, 1), (3020, [1.0, None], 1), (3040, [float("nan")], 1), (3060, [float("inf")] * 12, 2), (3080, [], 1),
             (3100, [2.0] * 5, 2), (3120, [1.0] * 12, None)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("x"))
    found = hard_negatives(df, F.col("vec_id") % 20 == 0, scale=64).collect()
    got = sorted(tuple(int(x) for x in r) for r in found)
    assert got == brute_force(rows, lambda i: i % 20 == 0, 64)
    assert len(got) > 1000


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 1), (1, [2.0], 1), (2, [1.0], 2), (3, [3.0], 2)], SCHEMA)
    found = hard_negatives(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 2.0, 1.0)]
    assert hard_negatives(few.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(few, F.lit(False)).collect() == []
