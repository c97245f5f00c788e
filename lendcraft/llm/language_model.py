"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts the class of each token from the token before. Frequent
words are classes of their own; all others are classed by their last letters and
follow their smoothed share within the class, so that probabilities over all
words sum to one. Counts of words and of neighbouring classes are gathered from
the whole training text; the model is trained on them in NumPy by
noise-contrastive estimation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft.llm.arrays import hash_words, row_sums, text_slices
from lendcraft.sources.publish import publish_parquet
from lendcraft.sources.workspace import run_folder

#: Words with a class of their own, and classes of all other words by their last letters.
OWN_CLASSES, ENDING_CLASSES = 512, 128
CLASSES = OWN_CLASSES + ENDING_CLASSES + 1
#: The class and the word hash of the end of a text; the end also stands before the first word.
END_CLASS, END = CLASSES - 1, -(1 << 62)
#: Most frequent words whose counts every executor holds; counts of others are joined.
FREQUENT_WORDS = 200_000
#: Distinct words that a task gathers before it passes their counts on.
GATHERED_WORDS = 2_000_000
SMOOTHING = 0.1


@dataclass
class WordTable:
    """Counts of the most frequent words, by ascending hash, and the totals of each class."""

    words: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray
    class_total: np.ndarray
    end_count: int

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not held here) and class of each word."""
        classes = OWN_CLASSES + (endings % np.uint64(ENDING_CLASSES)).astype(np.int64)
        if not len(self.words):
            return np.full(len(hashes), -1, np.int64), classes
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        held = self.words[at] == hashes
        own = held & (self.own_class[at] >= 0)
        return np.where(held, self.counts[at], -1), np.where(own, self.own_class[at], classes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of text ends, summed within a task as far as memory allows."""
    texts, gathered = 0, []

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        rows = rows[np.argsort(rows["word"], kind="stable")]
        first = np.flatnonzero(np.r_[True, rows["word"][1:] != rows["word"][:-1]])
        out = rows[first]
        out["n"] = np.add.reduceat(rows["n"], first)
        return out

    def emit(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(rows[c])) for c in ("word", "ending", "n")], ["word", "ending", "n"])

    kind = [("word", np.int64), ("ending", np.int32), ("n", np.int64)]
    for batch in batches:
        texts += len(batch)
        for data, offsets in text_slices(batch.column("text")):
            hashes, endings, _ = hash_words(data, offsets)
            if not len(hashes):
                continue
            distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
            rows = np.zeros(len(distinct), kind)
            rows["word"], rows["n"] = distinct.view(np.int64), n
            rows["ending"] = endings[first] % np.uint64(ENDING_CLASSES)
            gathered.append(rows)
            if sum(map(len, gathered)) > GATHERED_WORDS:
                gathered = [summed(gathered)]
                if len(gathered[0]) > GATHERED_WORDS // 2:
                    yield emit(gathered.pop())
    if gathered:
        yield emit(summed(gathered))
    yield emit(np.array([(END, -1, texts)], kind))


def _neighbours(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before each word, and the class of each text's last word."""
    before = np.r_[END_CLASS, classes[:-1]] if len(classes) else classes
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = END_CLASS
    last = np.full(len(full), END_CLASS)
    last[full] = classes[offsets[1:][full] - 1]
    return before, last


def _count_pairs(table: WordTable):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for data, offsets in text_slices(batch.column("text")):
                hashes, endings, ends = hash_words(data, offsets)
                _, classes = table.look_up(hashes, endings)
                before, last = _neighbours(classes, ends)
                pairs += np.bincount(before * CLASSES + classes, minlength=len(pairs))
                pairs += np.bincount(last * CLASSES + END_CLASS, minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(pairs[found])], ["pair", "n"])

    return count


def train_log_bilinear(
    pairs: np.ndarray, size: int = 32, noise: int = 10, steps: int = 300, rate: float = 0.05, seed: int = 1
) -> np.ndarray:
    """Normalised log10 probabilities [class before, class] from counts of neighbouring classes.

    Scores are bilinear in the vectors of both classes, plus a bias. Training
    maximises the noise-contrastive objective over all observed pairs, with the
    expectation over ``noise`` draws from the overall distribution taken exactly.
    """
    random = np.random.default_rng(seed)
    n = len(pairs)
    joint = (pairs + 1e-3 / n) / (pairs.sum() + 1e-3 * n)
    before, overall = joint.sum(1), joint.sum(0)
    contrast = noise * before[:, None] * overall
    offset = np.log(noise * overall)
    parameters = [random.normal(0, 0.1, (n, size)), np.eye(size), np.log(overall)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        vectors, context, bias = parameters
        predicted = vectors @ context
        real = 1 / (1 + np.exp(np.clip(offset - predicted @ vectors.T - bias, -50, 50)))
        error = joint * (1 - real) - contrast * real
        back = error @ vectors
        gradients = [error.T @ predicted + back @ context.T, vectors.T @ back, error.sum(0)]
        pace = rate * (1 - step / (steps + 1))
        for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    vectors, context, bias = parameters
    scores = vectors @ context @ vectors.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def _score(table: WordTable, log_probability: np.ndarray, payload: list[str]):
    """Sums over each text's held words, and the words whose counts have to be joined."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.log10(table.class_total)
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column("text")):
                hashes, endings, ends = hash_words(data, offsets)
                counts, classes = table.look_up(hashes, endings)
                before, last = _neighbours(classes, ends)
                held = counts >= 0
                plain = np.where(held, np.log10(np.maximum(counts, 0) + SMOOTHING), 0.0)
                model = log_probability[before, classes]
                others = classes >= OWN_CLASSES
                model[others] += (plain - share[classes])[others]
                rest = np.r_[0, np.cumsum(~held)][ends]
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(done, rows) for c in payload),
                        pa.array(np.diff(ends) + 1),
                        pa.array(row_sums((counts > 0).astype(np.int64), ends) + int(table.end_count > 0)),
                        pa.array(row_sums(plain, ends) + np.log10(table.end_count + SMOOTHING)),
                        pa.array(row_sums(model, ends) + log_probability[last, END_CLASS]),
                        pa.ListArray.from_arrays(rest.astype(np.int32), pa.array(hashes[~held].view(np.int64))),
                    ],
                    [*payload, "n_tokens", "n_known", "plain", "model", "rest"],
                )
                done += rows

    return score


def _frequent_words(counts: DataFrame) -> dict[str, list]:
    """Words above the lowest count that leaves at most FREQUENT_WORDS, most frequent first.

    The limit is read off a short histogram of counts, so no task sorts all words.
    """
    step = F.floor(F.log2("n") * 16)
    most, lowest = FREQUENT_WORDS, 1 << 20
    for at, words in sorted(map(tuple, counts.groupBy(step).count().collect()), reverse=True):
        most -= words
        if most < 0:
            break
        lowest = at
    found = counts.where(step >= lowest).toArrow()
    order = np.lexsort([found["word"].to_numpy(), -found["n"].to_numpy()])
    return found.take(pa.array(order)).to_pydict()


def score_texts(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text with a model learnt from the rows where ``training`` is true.

    Words are runs without ASCII white space, A-Z lower-cased; each text ends
    with one end token. Returns one row per input row: ``id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-0.1 smoothed word counts) and
    ``score`` (log10 probability under the model). NULL and empty texts hold
    just their end; a NULL ``training`` counts as false; repeated rows are each
    returned, and each counts in training. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_column).alias("text"),
    )
    learnt = texts.where("training").select("text")
    counts = publish_parquet(
        learnt.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))
        .where("n > 0"), f"{folder}/counts",
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end_count = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    top = _frequent_words(counts.where(F.col("word") != END))
    hashes = np.array(top["word"], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    own = np.where(np.arange(len(hashes)) < OWN_CLASSES, np.arange(len(hashes)), -1)
    class_total = np.full(CLASSES, SMOOTHING)
    for ending, n, words in counts.where(F.col("word") != END).groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        class_total[OWN_CLASSES + ending] += n + SMOOTHING * words
    for ending, n in zip(top["ending"][:OWN_CLASSES], top["n"], strict=False):
        class_total[OWN_CLASSES + ending] -= n + SMOOTHING
    table = WordTable(hashes[order], np.array(top["n"], np.int64)[order], own[order], class_total, end_count)
    met = learnt.mapInArrow(_count_pairs(table), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)  # at most CLASSES squared rows
    pairs[met["pair"].to_numpy()] = met["n"].to_numpy()
    log_probability = train_log_bilinear(pairs.reshape(CLASSES, CLASSES))

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(
        _score(table, log_probability, ["id", "training"]),
        f"id {kind}, training boolean, n_tokens long, n_known long, plain double, model double, rest array<long>",
    )
    partly = publish_parquet(scored.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scores")
    rare = (
        partly.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count("n").alias("known"))
    )
    whole = total + SMOOTHING * (distinct + 1)
    more = F.coalesce("more", F.lit(0.0))
    return partly.drop("rest").join(rare, "row", "left").select(
        "id", "training", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + more - F.col("n_tokens") * F.log10(F.lit(float(whole)))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
