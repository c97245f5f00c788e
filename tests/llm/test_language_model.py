"""Counts and base scores by brute force; the model's probabilities sum to one and beat word counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcraft.llm import language_model
from lendcraft.llm.language_model import score_texts, train_log_bilinear

SPACE = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return [*SPACE.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def brute_force(rows, trained):
    counts = Counter(w for i, t in rows if trained(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    return {
        i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
            sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)))
        for i, t in rows
    }


def corpus():
    """Made-up texts in two vocabularies, so that a word tells which words may follow."""
    rng = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(60)] for k in ("ab", "xy")]
    return list(enumerate(" ".join(rng.choices(kinds[i % 2], k=rng.randrange(80))) for i in range(300)))


@pytest.mark.parametrize("frequent", [200_000, 20])
def test_counts_and_base_scores(documents, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rows = [*corpus(), (900, None), (901, ""), (902, "NEW wörd"), (910, "Ab1 \t ab1\n"), (911, "z" * 100_000)]
    found = {r.id: r for r in score_texts(documents(rows), F.col("doc_id") % 10 != 0).collect()}
    for i, (n, known, total, base) in brute_force(rows, lambda i: i % 10 != 0).items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (n, known, total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score <= 0
    held = [r for r in found.values() if not r.training and r.id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_are_normalised():
    pairs = np.random.default_rng(0).integers(0, 50, (30, 30))
    learnt = train_log_bilinear(pairs)
    assert np.allclose((10**learnt).sum(1), 1)


def test_nothing_to_learn_from(documents, spark):
    rows = score_texts(documents(["a b", None]), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(True)).collect() == []
