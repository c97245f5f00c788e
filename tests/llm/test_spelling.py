"""Near words and forms equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest

from lendcraft.llm import spelling
from lendcraft.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.fixture
def vocabulary():
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(500)} | {"", "a", "ab", "b", "x" * 300, "x" * 301}
    return {word: rng.choice([1, 5, 25, 25, 125]) for word in sorted(words)}


@pytest.mark.parametrize(("tile", "part"), [(128, 4096), (7, 20)])
def test_near_words_equal_all_pairs(spark, monkeypatch, vocabulary, tile, part):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "PART", part)
    found = near_words(spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()
    expected = {(a, b, vocabulary[b]) for a in vocabulary for b in vocabulary if one_edit(a, b)}
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_forms_and_roots(spark, vocabulary):
    rows = [(word, n, "clash") for word, n in vocabulary.items()] + [(None, 9, "clash")]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    assert set(found) == set(vocabulary)
    form = {}
    for word, n in vocabulary.items():
        near = [other for other in vocabulary if one_edit(word, other)]
        best = min(near, key=lambda other: (-vocabulary[other], other), default=None)
        form[word] = best if best is not None and vocabulary[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), form[word])
        assert found[word].form_n == vocabulary.get(form[word])
    for word in vocabulary:
        root = word
        while form[root] is not None:
            root = form[root]
        assert found[word].root == root
    assert any(form[f] for f in form.values() if f), "no chain of forms was tested"


def test_repeated_words_and_empty_tables(spark):
    schema = "word string, n long"
    found = spelling_variants(spark.createDataFrame([("colour", 2), ("colour", 3), ("color", 100)], schema)).collect()
    assert sorted(tuple(r) for r in found) == [("color", None, "color", 100, 1, None), ("colour", "color", "color", 5, 1, 100)]
    assert spelling_variants(spark.createDataFrame([], schema)).collect() == []


def test_words_of_texts(spark, documents):
    texts = ["Straße STRASSE straße", None, "", "ÉTÉ Été été 1été2", "straße " * 3, "a" * 200_000 + " " + "a" * 200_000]
    counts = {r.word: r.n for r in count_words(documents(texts), min_letters=3, min_count=2).collect()}
    # only A-Z are lower-cased
    assert counts == {"straße": 5, "été": 2, "a" * 200_000: 2}


def test_short_words_are_left_out_while_reading(spark, documents):
    texts = ["abcde abcdef ABCDEFG", "abcdé-abcdéf1abcdefg", "abcde", None, ""]
    counts = count_words(documents(texts), min_count=1)
    assert {r.word: r.n for r in counts.collect()} == {"abcdef": 1, "abcdefg": 2, "abcdéf": 1}
    # no shorter word reaches the aggregation, so none has to be filtered out before it
    assert "length(word" not in counts._jdf.queryExecution().executedPlan().toString()
    every = {r.word: r.n for r in count_words(documents(["a bb, a"]), min_letters=0, min_count=1).collect()}
    assert every == {"a": 2, "bb": 1}


def test_only_words_that_meet_are_compared():
    # 300 meetings of two words and one of 300
    meeting = np.r_[np.repeat(np.arange(300), 2), np.full(300, 300)]
    cells, pairs = 0, set()
    for x, y in spelling._tiles(meeting):
        a, b = np.broadcast_arrays(x[:, :, None], y[:, None])
        assert (meeting[a] == meeting[b]).all()
        assert a.size <= spelling.TILE**2
        cells += a.size
        pairs |= set(zip(a[a < b].tolist(), b[a < b].tolist(), strict=True))
    assert cells <= 300 * 2**2 + 300**2
    assert len(pairs) == 300 + 300 * 299 // 2


def test_odd_words_are_compared_like_others(spark):
    words = ["", "a", "abcdef", "abcdeff", "abcdéf", "ab\U0001f600def", "ab\U0001f600dex", "y" * 5000, "y" * 5001]
    found = near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))
