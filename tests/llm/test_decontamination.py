"""Benchmark passages against a word-by-word search."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendcraft.llm import decontamination
from lendcraft.llm.decontamination import find_passages, original_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items, n=10):
    words, hit, found = WORD.findall(fold(text)), set(), set()
    for item, content in items:
        own = WORD.findall(fold(content))
        for i in range(max(1, len(own) - n + 1) if own else 0):
            part = own[i : i + n]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def result(spark, documents, texts, items, **options):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(documents(texts), benchmark, **options).orderBy("doc_id").select("leaks.*").collect()
    return [(r.n_words, r.n_hit, r.items) for r in found]


TEXTS = st.lists(st.text(st.sampled_from("ab AB.é0"), max_size=30), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS, TEXTS)
def test_equals_brute_force(spark, documents, texts, benchmark):
    items = list(enumerate(benchmark))
    assert result(spark, documents, texts, items, words=3) == [brute_force(t, items, 3) for t in texts]


def test_odd_rows(spark, documents):
    long = " ".join(f"w{i}" for i in range(30_000))
    items = [(1, long[50_000:50_200]), (1, long[50_000:50_200]), (2, None), (3, "?!"), (12, "yes"), (5, "w7, W8; w9")]
    texts = [None, "", "Yes", "yesterday", long, "yes yes no yes"]
    assert result(spark, documents, texts, items) == [brute_force(t, items) for t in texts]
    assert result(spark, documents, texts, []) == [(len(WORD.findall(fold(t))), 0, []) for t in texts]


def test_several_automata_agree(spark, documents, monkeypatch):
    items = [(i, f"a{i} b{i} c{i}") for i in range(20)] + [(99, "b3 c3 a4")]
    texts = ["x a3 b3 c3 a4 b4 c4 y", " ".join(f"a{i} b{i} c{i}" for i in range(20))]
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 40)
    assert result(spark, documents, texts, items) == [brute_force(t, items) for t in texts]


def test_spans_point_into_the_original(spark, documents):
    text = "Ünïcode 😀 — It's: a TEST,  really; a test"
    benchmark = spark.createDataFrame([(1, "a test")], "item_id long, text string")
    row = find_passages(documents([text]), benchmark).select(original_spans("text", "leaks.runs").alias("s")).first()
    assert [text[s.start : s.end] for s in row.s] == ["a TEST", "a test"]
