"""Held-out accuracy of toxicity scores on made-up texts, and odd rows."""

import random

import pytest

from lendcraft.llm.toxicity import toxicity, train


def corpus(n, seed):
    """Made-up prose; every sixth text gets a few words from a short list of insults."""
    rng = random.Random(seed)
    parts = ["tion", "an", "er", "the", "or", "in", "st", "ly", "ble", "ou", "re", "wh", "ing"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(rng.randrange(5, 300))]
        bad = i % 6 == 0
        for _ in range(rng.randrange(2, 6) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["moron", "scum", "Idiot", "pathetic,"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(corpus(900, 1), "doc_id long, text string, toxic int")
    return train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))


def test_held_out_accuracy(spark, model):
    rows = corpus(300, 2)
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = df.select("toxic", toxicity("text", model).alias("score")).collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in found)
    assert right >= 0.97 * len(rows)


def test_odd_rows(documents, model):
    texts = [None, "", " ", "?!", "the " * 100_000, "é" * 1000, "you scum", "you scum"]
    scores = [r[0] for r in documents(texts).orderBy("doc_id").select(toxicity("text", model)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2] == scores[3] < 0.5
    assert scores[6] == scores[7] > 0.5


def test_without_both_classes(documents, spark):
    docs = documents(["a", None])
    for labels in ([], [(0, 1)], [(0, None), (None, 1)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r[0] < 0.5 for r in docs.select(toxicity("text", model)).collect())
