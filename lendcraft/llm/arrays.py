"""Ragged NumPy arrays over Arrow text columns: byte views, word hashes, gathers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space, and tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; bounds the memory of the arrays derived from them.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if ends is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of a text column, a bounded slice of whole rows at a time."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets, size):
        ends = offsets[first : last + 1]
        yield data[ends[0] : ends[-1]], ends - ends[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, _BASE_INVERSE)
        )


@lru_cache(maxsize=8)
def _codes(separators: bytes) -> np.ndarray:
    """A random code per byte, equal for both cases of A-Z and 0 for separators."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of MurmurHash3)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return x ^ (x >> np.uint64(33))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all words, hashes of their last three bytes, and each row's word offsets.

    A word is a run of bytes without separators; A-Z count as lower case. Its
    hash is a polynomial over its bytes, read off running products, so no word
    is ever cut out of the text.
    """
    nothing = np.zeros(0, np.uint64)
    if not len(data):
        return nothing, nothing, np.zeros(len(offsets), np.int64)
    codes = _codes(separators)[data]
    inside = codes != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    rows = offsets[:-1][offsets[:-1] < len(data)]  # texts stand back to back
    begins[rows] = inside[rows]
    rows = rows[rows > 0]
    ends[rows - 1] = inside[rows - 1]
    starts, lasts = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(starts):
        return nothing, nothing, np.zeros(len(offsets), np.int64)
    power, inverse = _powers(1 << max(20, int(len(data) - 1).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.add.reduceat(codes * power[: len(data)], starts) * inverse[starts]
        endings = codes[lasts]
        for k in (1, 2):
            endings = endings + np.where(lasts - k >= starts, codes[lasts - k], np.uint64(0)) * np.uint64(2 * k + 1)
    return mix(sums), mix(endings), np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and the offsets of each row's words, as in ``hash_words``."""
    hashes, _, ends = hash_words(data, offsets, separators)
    return hashes, ends


def take_rows(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, one after the other, with their offsets."""
    sizes = offsets[rows + 1] - offsets[rows]
    ends = np.r_[0, np.cumsum(sizes)]
    at = np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], sizes)
    return flat[at], ends


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; 0 for an empty row."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def list_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Numbers of a list column as rows of ``width``; shorter lists end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
