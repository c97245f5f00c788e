"""Byte-pair encoding and decoding in batched NumPy merge rounds.

The symbols of many words stand in one flat array. Every round looks up all
neighbouring pairs by binary search over the sorted pair keys of the
vocabulary, and merges the lowest-ranked pair of every word at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from lendcraft.llm.arrays import take_rows

#: How byte-level vocabularies cut text into words before merging.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of text encoded at once, and words remembered between batches.
SLICE_CHARS = 1 << 20
KNOWN_WORDS = 250_000

_NEVER = np.int64(1) << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that print in Latin-1 stand for themselves; the others follow from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, ranked merges and special strings of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids: dict[str, int] = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        characters = byte_characters()
        back = {c: b for b, c in enumerate(characters)}
        self.byte_ids = np.array([ids[c] for c in characters], np.int64)
        tokens = {i: bytes(back[c] for c in t) for t, i in ids.items()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(tokens) + 1
        content_of = [tokens.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(content_of), np.uint8)
        self.token_ends = np.r_[0, np.cumsum([len(t) for t in content_of])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = np.r_[keys[order], _NEVER]
        self.pair_ranks = np.r_[order, _NEVER]
        self.pair_ids = np.r_[np.array([ids[a + b] for a, b in pairs], np.int64)[order], 0]
        self.pattern = regex.compile(WORDS)
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special else None
        )

    def split(self, text: str) -> list[str]:
        """The words of a text; special strings stand alone."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self.pattern.findall(text)
        words = []
        for part in self.special_pattern.split(text):
            words += [part] if part in self.special else self.pattern.findall(part)
        return words

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word, as a ragged array."""
        contents = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, contents), np.int64, len(contents))
        symbols = self.byte_ids[np.frombuffer(b"".join(contents), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.searchsorted(self.pair_keys, keys)
            fits = (self.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.r_[np.where(fits, self.pair_ranks[at], _NEVER), _NEVER]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            least = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            ended = least == _NEVER
            done.append((owner[ended], symbols[ended]))
            merged = np.flatnonzero((ranks == least) & ~ended)
            # in a run like "aaa" the pairs overlap: take every other one from its start
            fresh = np.r_[True, np.diff(merged) > 1] if len(merged) else np.zeros(0, bool)
            begin = merged[np.maximum.accumulate(np.where(fresh, np.arange(len(merged)), 0))] if len(merged) else merged
            merged = merged[(merged - begin) % 2 == 0]
            symbols = symbols.copy()
            symbols[merged] = self.pair_ids[at[merged]]
            keep = ~ended
            keep[merged + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        tokens = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        for text, token in self.special.items():
            for i in [i for i, w in enumerate(words) if w == text]:
                tokens, owners = np.r_[tokens[owners != i], token], np.r_[owners[owners != i], i]
        order = np.argsort(owners, kind="stable")
        return tokens[order], np.r_[0, np.cumsum(np.bincount(owners, minlength=len(words)))]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each row of a ragged array of token ids; broken UTF-8 is replaced."""
        data, offsets = take_rows(self.token_bytes, self.token_ends, ids)
        content, places = data.tobytes(), offsets[ends]
        return [content[a:b].decode("utf-8", "replace") for a, b in zip(places[:-1], places[1:], strict=True)]


class Encoder:
    """Encodes batches of texts, remembering the tokens of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def word_rows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each word of all texts its row in ``tokens``, and the offsets of each text's words."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words: list[str] = []
        ends = [0]
        for text in texts:
            if text:
                words += self.vocabulary.split(text)
            ends.append(len(words))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            tokens, offsets = self.vocabulary.merge_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ends = np.r_[self.ends, offsets[1:] + len(self.tokens)]
            self.tokens = np.r_[self.tokens, tokens]
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), np.array(ends)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each text, as a ragged array."""
        rows, ends = self.word_rows(texts)
        ids, offsets = take_rows(self.tokens, self.ends, rows)
        return ids, offsets[ends]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for the life of a Python process."""
    return Encoder(Vocabulary(path))


def slices(batch: pa.Array, size: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Texts of a column in lists of about ``size`` characters; a longer text stands alone."""
    texts: list[str | None] = []
    total = 0
    for value in batch:
        text = value.as_py()
        if texts and total + len(text or "") > size:
            yield texts
            texts, total = [], 0
        texts.append(text)
        total += len(text or "")
    if texts:
        yield texts


def encode(text: str | Column, tokenizer_path: str) -> Column:
    """Token ids of each text as array<int>; NULL and empty texts have none.

    Special strings inside a text become their own tokens; none are added. The
    tokenizer file must be readable at the same path on every executor.
    """

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(tokenizer_path)
        for batch in batches:
            parts = []
            for texts in slices(batch):
                ids, ends = coder.encode(texts)
                parts.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return run(text)


def encode_documents(docs: DataFrame, text_column: str, tokenizer_path: str) -> DataFrame:
    """The table with its texts replaced by ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text back, which fails
    only for texts that the vocabulary cannot spell. NULL counts as empty. Texts are
    handled a slice at a time, so no task holds the ids of a whole batch. Columns that
    already have one of these names are replaced; all others are kept.
    """
    rest = docs.drop("token_ids", "n_tokens", "round_trip")
    names = [name for name in rest.columns if name != text_column]
    schema = StructType([rest.schema[name] for name in names]).add(
        "token_ids", ArrayType(IntegerType())).add("n_tokens", IntegerType()).add("round_trip", BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_path)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(text_column)):
                ids, ends = coder.encode(texts)
                decoded = coder.vocabulary.decode(ids, ends)
                tokens = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32)))
                same = pa.array([a == (b or "") for a, b in zip(decoded, texts, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(done, len(texts)) for name in names), tokens, pa.array(np.diff(ends).astype(np.int32)), same],
                    [*names, "token_ids", "n_tokens", "round_trip"])
                done += len(texts)

    return rest.mapInArrow(run, schema)


def decode(ids: str | Column, tokenizer_path: str) -> Column:
    """The text of each array of token ids; NULL counts as an empty array."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = encoder(tokenizer_path).vocabulary
        for batch in batches:
            parts = []
            for first in range(0, len(batch), 1024):
                rows = batch.slice(first, 1024)
                sizes = np.array([len(r) if r.is_valid else 0 for r in rows], np.int64)
                flat = rows.flatten().to_numpy(zero_copy_only=False)
                parts += vocabulary.decode(flat.astype(np.int64), np.r_[0, np.cumsum(sizes)])
            yield pa.array(parts, pa.string())

    return run(ids)
