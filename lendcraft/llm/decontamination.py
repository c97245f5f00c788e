"""Benchmark passages inside documents, found by one Aho-Corasick scan of each text.

Benchmark texts are cut into windows of consecutive words. The windows make up
one automaton; each document is normalised to the same form and scanned once,
and hits are mapped back to places in the original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
#: Benchmark text bytes held by one automaton; a larger benchmark gets several.
AUTOMATON_BYTES = 8 << 20


def _fold(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def item_windows(items: list[tuple[str | None, str | None]], words: int) -> dict[str, tuple[int, list[str]]]:
    """Each window of the items' words, with its length in words and the ids of its items.

    An item of fewer words is one window; NULL ids are left out of the lists.
    """
    windows: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        found = _fold(text or "")
        for i in range(max(1, len(found) - words + 1) if found else 0):
            part = found[i : i + words]
            ids = windows.setdefault(b" ".join(part).decode("latin-1"), (len(part), []))[1]
            if item is not None and item not in ids:
                ids.append(item)
    return windows


def original_spans(text: str | Column, runs: str | Column) -> Column:
    """Character spans in the original texts of runs of words (first, one past the last)."""
    return F.arrow_udf(_spans, "array<struct<start: int, end: int>>")(text, runs)


def _spans(text: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for value, words in zip(text, runs, strict=True):
        found = words.as_py() or []
        if not found:
            rows.append([])
            continue
        data = np.frombuffer((value.as_py() or "").encode("utf-8", "replace"), np.uint8)
        inside = np.frombuffer(_FOLD, np.uint8)[data] != 32
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
        begun = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]  # characters begun before each byte
        rows.append([
            {"start": int(begun[edges[2 * r["first"]]]), "end": int(begun[edges[2 * r["last"] - 1]])} for r in found
        ])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _scanner(items: list[tuple[str | None, str | None]], words: int):
    """A column function that scans texts for the windows of the given items."""
    kind = pa.struct([
        ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ])

    @F.arrow_udf("struct<n_words: long, items: array<string>, runs: array<struct<first: int, last: int>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for window, found in item_windows(items, words).items():
            automaton.add_word(f" {window} ", found)
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            rows = []
            for value in batch:
                text = _fold(value.as_py() or "")
                folded = f" {b' '.join(text).decode('latin-1')} "
                runs: list[tuple[int, int]] = []
                seen: set[str] = set()
                at = word = 0
                for end, (length, ids) in automaton.iter(folded) if len(automaton) else ():
                    word += folded.count(" ", at, end)  # words that end before this place
                    at, first = end, word - length
                    seen.update(ids)
                    while runs and first <= runs[-1][1]:
                        first = min(first, runs.pop()[0])
                    runs.append((first, word))
                rows.append({
                    "n_words": len(text), "items": sorted(seen),
                    "runs": [{"first": a, "last": b} for a, b in runs],
                })
            yield pa.array(rows, kind)

    return scan


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", words: int = 10, output: str = "leaks",
) -> DataFrame:
    """Add a struct column telling what of each text occurs in the benchmark.

    Its fields: ``n_words`` of the text, ``n_hit`` words inside any occurrence of
    a benchmark window, ``items`` found (ids as sorted strings) and ``runs`` of
    hit words (first, one past the last), which ``original_spans`` turns into
    character spans. A window is ``words`` consecutive words of an item, or all
    of a shorter item. NULL and empty texts have no words and no hits; items
    with a NULL id count as hits without being listed; repeated items count
    once. A column already named ``output`` is replaced.

    One automaton holds up to ``AUTOMATON_BYTES`` of benchmark text. A larger
    benchmark is divided among several, each scanning every text.
    """
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
    ).where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / AUTOMATON_BYTES))
    names = []
    found = docs
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().toArrow()
        pairs = sorted(zip(*(chosen[c].to_pylist() for c in ("item", "text")), strict=True), key=str)
        names.append(f"{output}__{part}")
        found = found.withColumn(names[-1], _scanner(pairs, words)(text_column))

    def merge(so_far, run):
        """Add a run to the words counted so far; runs come in order of their first word."""
        new = F.greatest(F.lit(0), run["last"] - F.greatest(run["first"], so_far["end"]))
        return F.struct(F.greatest(so_far["end"], run["last"]).alias("end"), (so_far["n"] + new).alias("n"))

    runs = F.array_sort(F.flatten(F.array(*(F.col(n)["runs"] for n in names))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)["items"] for n in names)))))
    hit = F.aggregate(runs, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), merge)["n"]
    return found.withColumn(output, F.struct(
        F.col(names[0])["n_words"].alias("n_words"), hit.cast("long").alias("n_hit"), ids.alias("items"), runs.alias("runs")
    )).drop(*names)
