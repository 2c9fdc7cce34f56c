"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

An Arrow string column is one long run of UTF-8 bytes with row offsets. The
functions here find words in that run and hash them all at once: a prefix sum
over ``byte * P**position`` gives the polynomial hash of any stretch of text
by one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
PRIME = (1 << 31) - 1
SLICE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole result."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(log2_length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << log2_length, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for ``i`` up to ``length``."""
    return _powers(max(SLICE_BYTES * 2, length + 1).bit_length())


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; entry ``i`` covers the bytes before ``i``."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def hash_stretches(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches ``[start, end)`` behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows as ``(first row, end row, bytes, offsets)``.

    A run holds at most ``max_bytes`` unless a single row is longer. Offsets
    have one entry more than the run has rows. Nulls count as empty.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row its first word's index.

    Words are runs of bytes other than ``spaces``, a table of which bytes count
    as such, by default ASCII white space. They never cross a row. The third array has one entry more than there are rows.
    """
    inside = ~spaces[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ordered spans of ``data``, in slices that fit the cache."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        low, high = starts[at], ends[stop - 1]
        out[at:stop] = hash_stretches(prefix_sums(data[low:high]), starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return out


@lru_cache(maxsize=1)
def _residues(log2_length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE % PRIME, pow(BASE, -1, PRIME)):
        steps = np.ones(1 << log2_length, dtype=np.uint64)
        for k in range(log2_length):
            steps[1 << k : 2 << k] = steps[: 1 << k] * np.uint64(pow(base, 1 << k, PRIME)) % np.uint64(PRIME)
        out.append(steps)
    return out[0], out[1]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like :func:`hash_spans`, for words that someone may have chosen to collide.

    Sums modulo a power of two agree on some regular words, whatever the base.
    A second sum modulo a prime tells those apart.
    """
    out = hash_spans(data, starts, ends)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        low, high = starts[at], ends[stop - 1]
        power, inverse = _residues(max(SLICE_BYTES * 2, int(high - low) + 1).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        own = (sums[ends[at:stop] - low] - sums[starts[at:stop] - low]) % np.uint64(PRIME)
        out[at:stop] += own * inverse[starts[at:stop] - low] % np.uint64(PRIME) * np.uint64(BASE)
        at = stop
    return out


def rows_of(first_word: np.ndarray) -> np.ndarray:
    """The row of each word, from :func:`word_spans`' third array."""
    return np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
