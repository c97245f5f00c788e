"""Groups of spelling variants: words that differ by one letter, led by the commonest form.

An edit touches one place of a word, so a word cut into ``SEGMENTS`` parts keeps all
others: two near words share everything outside one of them. Words meet under what
they share, sorted, and are compared in dense tiles: code points read from both ends
give the common prefix and suffix of every pair at once. One edit apart are those
whose prefix and suffix together reach all but one of the longer word's letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcraft.sources.publish import publish_parquet
from lendcraft.sources.workspace import run_folder

#: Parts of a word, of which all but one must agree before words are compared.
SEGMENTS = 3
#: Words in a tile, and those that one task compares with each other under one key.
TILE, PART = 128, 4096
#: Distinct words counted in a task before their counts are passed on.
HELD_WORDS = 1 << 18


def lower_ascii(text: str) -> str:
    """The text with A-Z lower-cased and all other letters as they are."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words of all texts with at least ``min_letters`` letters and ``min_count`` occurrences.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    Returns ``word`` and ``n``. NULL and empty texts have no words. Each task adds
    up its own words before they are shuffled, so a frequent word costs little.
    Shorter words are passed over while a text is read and never counted.
    """
    long_words = re.compile(f"[a-zÀ-ÿ]{{{max(min_letters, 1)},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        for batch in batches:
            for text in batch.column("text"):
                found.update(long_words.findall(lower_ascii(text.as_py() or "")))
                if len(found) > HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _meeting_keys(words: DataFrame) -> DataFrame:
    """Each word under what it shares with near words: all but one part of the longer word.

    ``longer`` is the length of the longer word of a pair, the word's own or one more,
    and ``start`` to ``stop`` the part that may differ.
    """
    size = F.length("word")
    longer = F.explode(F.array(size, size + 1)).alias("longer")
    part = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("part")
    cut = lambda part: F.floor(part * F.col("longer") / SEGMENTS).cast("int")
    cuts = words.select("word", "n", longer).select("*", part).select(
        "word", "n", "longer", cut(F.col("part")).alias("start"), cut(F.col("part") + 1).alias("stop"))
    behind = F.col("longer") - F.col("stop")
    return cuts.where("start < stop").withColumn("key", F.xxhash64(
        "longer", "start", "stop", F.substring("word", F.lit(1), F.col("start")), F.substring("word", F.length("word") - behind + 1, behind)))


def _in_parts(keyed: DataFrame) -> DataFrame:
    """Words under one key in parts of bounded size, each pair of parts brought together once.

    Keys with up to ``PART`` words stay whole. Words of a larger one are dealt to parts by
    hash, and a word is copied once for each part that its own is compared with.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    placed = keyed.join(sizes, "key").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    return placed.select(
        "word", "n", "longer", "start", "stop", "key", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).withColumn("meeting", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "across", F.col("own") != F.col("other"))


def _tiles(meeting: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of every two tiles to compare, in stacks of tiles of equal size.

    A tile holds the words of one meeting, or up to ``TILE`` of a larger one, so words
    that do not meet are not compared. Rows of a meeting stand together in ``meeting``.
    """
    first = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
    sizes = np.diff(np.r_[first, len(meeting)])
    for size in np.unique(sizes):
        alike = first[sizes == size, None]
        # a stack takes no more room than two full tiles
        for stack in np.split(alike, range(0, len(alike), max(1, TILE**2 // size**2))[1:]):
            tiles = [stack + np.arange(i, min(i + TILE, size)) for i in range(0, size, TILE)]
            yield from combinations_with_replacement(tiles, 2)


def _shared_letters(letters: np.ndarray, x: np.ndarray, y: np.ndarray, step: int, near: np.ndarray) -> np.ndarray:
    """Number of equal letters from places ``x`` and ``y`` on, for all words of two tiles that may be near.

    ``letters`` has a zero before and after every word. ``step`` is 1 to read forward, -1 to read backward.
    """
    shared, same = np.zeros(near.shape, np.int32), near.copy()
    while same.any():
        a, b = (letters.take(at, mode="clip") for at in (x, y))
        same &= (a[:, :, None] == b[:, None]) & (a[:, :, None] != 0)
        shared += same
        x, y = x + step, y + step
    return shared


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among rows sorted by meeting, each found once and returned both ways."""
    columns = ("meeting", "longer", "start", "stop", "own", "across", "n")

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        meeting, longer, start, stop, own, across, n = (rows.column(c).to_numpy() for c in columns)
        words = rows.column("word").to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4")
        ends = np.cumsum(sizes + 1)
        first, last = ends - sizes, ends - 1
        for x, y in _tiles(meeting):
            left, right = x[:, :, None], y[:, None]
            near = np.maximum(sizes[left], sizes[right]) == longer[left]
            near &= (left < right) & (~across[left] | (own[left] != own[right]))
            prefix = _shared_letters(letters, first[x], first[y], 1, near)
            # a pair counts where its first differing letter lies, and in one pair of parts
            near &= (prefix >= start[left]) & (prefix < stop[left])
            near &= prefix + _shared_letters(letters, last[x], last[y], -1, near) >= longer[left] - 1
            stack, i, j = np.nonzero(near)
            if not len(stack):
                continue
            here, there = np.r_[x[stack, i], y[stack, j]], np.r_[y[stack, j], x[stack, i]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("word").take(pa.array(here)).combine_chunks(), rows.column("word").take(pa.array(there)).combine_chunks(),
                 pa.array(n[there])], ["word", "near", "near_n"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        rows = rows.combine_chunks()
        meeting = rows.column("meeting").to_numpy()
        # the last meeting may go on in the next batch
        whole = int(np.searchsorted(meeting, meeting[-1])) if len(rows) else 0
        if whole:
            yield from pairs(rows.slice(0, whole))
        waiting = rows.slice(whole)
    if waiting is not None and len(waiting):
        yield from pairs(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words one inserted, deleted or replaced code point apart, both ways.

    Takes distinct ``word`` and ``n``, returns ``word``, ``near`` and ``near_n``. Very short
    words are compared as well; they have fewer parts.
    """
    met = _in_parts(_meeting_keys(words)).repartition("meeting").sortWithinPartitions("meeting")
    return met.select("word", "n", "longer", "start", "stop", "own", "across", "meeting").mapInArrow(
        _compare, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead every word to the commonest word near it, and on to the end of that chain.

    Takes ``word`` and its count ``n``; counts of repeated words are added up, and NULL
    words are left out. ``form`` is the near word of the largest count, ties to the
    smallest in code-point order, if it occurs at least ``ratio`` times as often, else
    NULL. ``root`` is where following forms ends, the word itself if it has none;
    counts grow along the way, so it does end. Returns ``word``, ``form``, ``root``,
    ``n``, ``n_near`` (near words) and ``form_n``.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    spark = words.sparkSession
    folder = run_folder(spark, "spelling_variants")
    counted = publish_parquet(
        words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    found = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = publish_parquet(counted.join(found, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    # each step doubles how far a word has followed its forms
    steps, going = formed.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        steps = publish_parquet(steps, f"{folder}/step={going}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        steps, going = moved.select("word", F.coalesce("next", "root").alias("root")), going + 1
    return formed.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
