"""Counts equal those of plain Python, and every rule of the table acts at its bound."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendcraft.llm.quality_rules import RULES, STOP_WORDS, Rule, broken_rules, judge

WORDS = " ".join(f"word{i}" for i in range(40))


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_stop_words": sum(w.lower() in STOP_WORDS for w in words), "n_upper_words": sum(w.isupper() for w in words),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def test_counts_equal_plain_python(spark, documents):
    texts = [
        None, "", " \t\n", "one", "a b c d e f g h", WORDS, f"{WORDS} {WORDS}", f"{WORDS}\n{WORDS}\n\n \n{WORDS} x",
        "a " * 9, "a " * 500, "x y " * 30 + WORDS + " x y" * 5, "Ünï cödé 🙂 emoji space", "# $5 <b> a|b & 100% *", "\r\nHI THERE\r\nHI THERE\r\n",
        "the of and der die und que les los " * 3, "word " * 60_000, "y" * 300_000,
    ]
    rows = documents(texts).select("doc_id", "text", judge("text").alias("quality")).select("doc_id", "text", "quality.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = counts(row.text)
        assert {name: row[name] for name in expected} == expected, (row.text or "")[:50]


def test_rules_act_beyond_their_bounds(spark):
    table = spark.createDataFrame([(19, 6, 20), (20, 6, 20), (20, 7, 20), (0, 0, 0)], "n long, part long, whole long")
    rules = [Rule("few", "n", at_least=20), Rule("share", "part", "whole", at_most=30)]
    broken = table.select(broken_rules(F.struct("*"), rules).alias("broken")).collect()
    assert [r.broken for r in broken] == [["few"], [], ["share"], ["few"]]


@pytest.mark.parametrize(("text", "broken"), [
    ("The cat sat on the mat and looked at the dog that was in the garden with a ball for the child to play.", []),
    ("the cat", ["few_words"]),
    (None, ["few_words"]),
    ("the cat and the dog # $ % & * | < > in this garden with the ball for the child that is at home", ["short_words", "symbols"]),
    ("THE CAT SAT ON THE MAT AND LOOKED AT THE DOG THAT WAS IN THE GARDEN WITH A BALL FOR THE CHILD", ["shouting"]),
])
def test_verdicts(spark, documents, text, broken):
    row = documents([text]).select(judge("text", RULES)["broken"].alias("broken")).first()
    assert row.broken == broken
