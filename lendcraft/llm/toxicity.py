"""Toxicity by compression distance to two trained zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. A short window
of words that compresses better with the toxic dictionary is evidence of
toxicity; windows are compared at thresholds, and a logistic calibration turns a
text's evidence into a score between 0 and 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands behind every window and at the end of both dictionaries. It always
#: compresses well, so that a short window never falls back to stored bytes.
TAIL = b"qzxjwvkqxzjwqkvxzqjxkwzvqkjzxwvqjzkxvwqzjkxqvwzkjqxvzwkjqvxzkwjq"
#: Saved bytes at which windows are counted.
GAINS = (2, 3, 4, 5)
#: Texts longer than this many characters take no part in fitting; all are scored.
MAX_FIT_CHARS = 200_000
#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class CompressionModel:
    """Two dictionaries and the calibration of a text's evidence.

    ``weights`` belong to ``features``; the score is their logistic function.
    """

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    window_words: int = 1

    def gain_counter(self) -> Callable[[list[bytes]], list[int]]:
        """A function from windows to the bytes that the toxic dictionary saves on each."""
        options = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0,
            write_dict_id=0, strategy=zstandard.STRATEGY_DFAST, min_match=4,
            window_log=17, hash_log=17, chain_log=17,
        )
        sizes = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=options)
            sizes.append(zstandard.ZstdCompressor(dict_data=words, compression_params=options).compress)
        ordinary, toxic = sizes

        def gains(windows: list[bytes]) -> list[int]:
            padded = [b" " + w + b" " + TAIL for w in windows]
            return [len(ordinary(w)) - len(toxic(w)) for w in padded]

        return gains

    def features(self, texts: Iterable[str | None], known: dict[bytes, int], gains) -> np.ndarray:
        """One row per text: 1, the largest gain, the windows at each gain, their number."""
        rows = []
        n = self.window_words
        for text in texts:
            windows = _words(text)
            if n > 1:
                windows = [b" ".join(windows[i : i + n]) for i in range(0, len(windows), n)]
            new = [w for w in set(windows) if w not in known]
            known.update(zip(new, gains(new), strict=True))
            found = np.fromiter(map(known.__getitem__, windows), np.int64, len(windows))
            largest = min(max(int(found.max(initial=0)), 0), 8)
            counts = [math.log1p(int((found >= g).sum())) for g in GAINS]
            rows.append([1.0, largest, *counts, math.log1p(len(windows))])
        return np.array(rows, float).reshape(-1, 3 + len(GAINS))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _marked_words(toxic: list[list[bytes]], ordinary: list[list[bytes]], least: float) -> set[bytes]:
    """Words that stand in significantly more distinct contexts of toxic text than expected.

    A context is the word before; counting distinct ones keeps copied texts from voting often.
    """
    def contexts(texts: list[list[bytes]]) -> Counter:
        return Counter(w for _, w in {p for t in texts for p in zip([b"", *t[:-1]], t, strict=True)})

    here, there = contexts(toxic), contexts(ordinary)
    n, m = sum(here.values()), sum(there.values())
    marked = set()
    for word, a in here.items():
        b = there[word]
        expected = (a + b) * n / (n + m)
        if (a + 0.5) * m > 3 * (b + 0.5) * n:
            rest = b * math.log(b / ((a + b) * m / (n + m))) if b else 0.0
            if 2 * (a * math.log(a / expected) + rest) > least:
                marked.add(word)
    return marked


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    samples = [(s * 8)[: max(16, len(s))] for s in samples if s.strip()]
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(dict.fromkeys(samples))[-size:]


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton's method; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + ridge * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + (ridge + 1e-9) * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_model(
    texts: list[str | None], toxic: list[int], ordinary_bytes: int = 32_768, toxic_bytes: int = 16_384,
    significance: float = 12.0,
) -> CompressionModel:
    """Train both dictionaries on three quarters of the texts and calibrate on the last quarter.

    The toxic dictionary is trained on the words that mark toxic text, the
    ordinary one on whole ordinary texts. Without texts of both classes every
    score is 0.
    """
    flags = np.array(toxic, int)
    if not len(flags) or flags.min() == flags.max():
        never = np.zeros(3 + len(GAINS))
        never[0] = -30
        return CompressionModel(b"", b"", never)
    words = [_words(t) for t in texts]
    rank = np.zeros(len(flags), int)
    for value in (0, 1):
        rank[flags == value] = np.arange((flags == value).sum())
    fitted = rank % 4 != 3
    bad = [w for w, f, t in zip(words, fitted, flags, strict=True) if f and t]
    good = [w for w, f, t in zip(words, fitted, flags, strict=True) if f and not t]
    marked = _marked_words(bad, good, significance)
    samples = [b" " + b" ".join(w for w in t if w in marked) + b" " for t in bad]
    if not any(s.strip() for s in samples):
        samples = [b" " + b" ".join(t) + b" " for t in bad]
    usual = [b" " + b" ".join(t[i : i + 8]) + b" " for t in good for i in range(0, len(t), 8 * (1 + len(t) // 400))]
    model = CompressionModel(_dictionary(samples, toxic_bytes), _dictionary(usual, ordinary_bytes), np.zeros(0))
    held = ~fitted if (~fitted & (flags == 1)).any() and (~fitted & (flags == 0)).any() else fitted
    x = model.features([t for t, h in zip(texts, held, strict=True) if h], {}, model.gain_counter())
    model.weights = _calibrate(x, flags[held])
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", max_per_class: int = 3000,
) -> CompressionModel:
    """Fit the model on a bounded sample of labelled documents.

    At most ``max_per_class`` documents of each class are taken, those with the
    smallest hash of their id, so the sample is the same in every run. NULL
    labels are ignored; of several labels of one document the largest counts.
    """
    known = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("toxic"))
    )
    order = F.xxhash64(F.lit("sample"), "id")
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(max_per_class).unionByName(
        known.where("toxic = 0").orderBy(order, "id").limit(max_per_class)
    )
    sample = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .where(F.length("text") <= MAX_FIT_CHARS)
        .join(F.broadcast(chosen), "id")  # at most 2 * max_per_class rows
        .select("id", "text", "toxic").toArrow()
    )
    rows = sorted(zip(*(sample[c].to_pylist() for c in ("id", "text", "toxic")), strict=True))
    seen = {i: (t, y) for i, t, y in reversed(rows)}
    return fit_model([t for t, _ in seen.values()], [y for _, y in seen.values()])


def toxicity(text: str | Column, model: CompressionModel) -> Column:
    """The toxicity of each text, 0 to 1; NULL counts as empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gains = model.gain_counter()
        known: dict[bytes, int] = {}
        for batch in batches:
            scores = []
            for i in range(0, len(batch), 256):
                if len(known) > 500_000:  # only saves repeated work
                    known.clear()
                scores.append(model.score(model.features(batch.slice(i, 256).to_pylist(), known, gains)))
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
