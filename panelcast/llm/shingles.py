"""Word shingles of whole texts: their sets and their min-wise signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .textbuffers import LOWER, hash_spans, mix, text_blocks, word_spans


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, in row order.

    A shingle is ``width`` consecutive words, with A-Z lower-cased. A text of
    fewer words is one shingle as a whole; one without words has none.
    """
    for first, end, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first_word = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        for row in range(end - first):
            own = words[first_word[row] : first_word[row + 1]]
            size = min(width, len(own))
            if not size:
                yield own
                continue
            joined = np.full(len(own) - size + 1, size, dtype=np.uint64)
            for k in range(size):
                joined = mix(joined + own[k : len(own) - size + 1 + k])
            yield np.unique(joined)


class MinHasher:
    """Minima of many universal hash functions ``a * x + b`` modulo 2**32."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        n = bands * rows
        self.bands, self.rows = bands, rows
        self.a = (rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.b = rng.integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)[:, None]
        self.band_ids = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(32)

    def minima(self, shingles: np.ndarray, chunk: int = 2048) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(self.a), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(short), chunk):
            values = self.a * short[None, at : at + chunk]
            values += self.b
            np.minimum(out, values.min(axis=1), out=out)
        return out

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = self.band_ids.copy()
        for column in minima.reshape(self.bands, self.rows).T.astype(np.uint64):
            keys = mix(keys + column)
        return keys

    @staticmethod
    def sketch(minima: np.ndarray) -> np.ndarray:
        """One bit of each minimum, packed into 64-bit words."""
        bits = np.zeros(-(-len(minima) // 64) * 64, dtype=np.uint8)
        bits[: len(minima)] = minima >> np.uint32(16) & np.uint32(1)
        return np.packbits(bits).view(np.uint64)
