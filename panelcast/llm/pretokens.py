"""Tokens of whole texts by way of their pre-tokens, each encoded once per worker.

A text is cut before every blank that a visible character follows. Byte-level
vocabularies never join tokens over such a cut, so the pieces can be encoded
apart and looked up by hash when they come again.
"""

from __future__ import annotations

import ctypes
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .hashtable import HashTable
from .textbuffers import hash_words

CACHE_ENTRIES = 1 << 18


class PreTokenCache:
    """Token ids of pre-tokens; forgets the least used ones when it is full."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # A cut must leave a white-space run whole. Bytes C2 and E1 to E3 can
        # begin one of Unicode's other spaces, and special tokens end the run.
        self.cut_before = np.ones(256, dtype=bool)
        self.cut_before[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.cut_before[token.content.encode()[0]] = False
        # Byte-level tokens are written with one character for each byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1 + len(self.tokenizer.get_added_tokens_decoder()), dtype=np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes = np.resize(self.sizes, max(len(self.sizes), i + 1))
            self.sizes[i] = len(token.content.encode())
        self._clear()

    def _clear(self) -> None:
        self.table = HashTable()
        self.starts = np.zeros(1 << 12, dtype=np.int64)
        self.pool = np.zeros(1 << 14, dtype=np.uint32)
        self.used = 0
        self.uses = np.zeros(1 << 12, dtype=np.int64)

    def _forget(self) -> None:
        """Keep the most used half of a full cache, of those entries that were used again."""
        full = self.table.keys != 0
        hashes, entries, uses = self.table.keys[full], self.table.values[full], self.uses
        order = np.argsort(-uses[entries], kind="stable")[: CACHE_ENTRIES // 2]
        order = order[uses[entries[order]] > 1]
        hashes, entries, lengths = hashes[order], entries[order], self.lengths(entries[order])
        flat = self.pool[self.positions(entries, lengths)]
        self._clear()
        if len(hashes):
            self._store(hashes, flat, lengths)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the pre-tokens, and each row's first pre-token."""
        cut = data == 0x20
        cut[:-1] &= self.cut_before[data[1:]]
        cut[-1:] = False
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        cut[inner - 1] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The cache entry of each pre-token, after encoding the new ones."""
        if self.table.size > CACHE_ENTRIES:
            self._forget()
        found = self.table.find(hashes)
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return self._count(found)
        new, first = np.unique(hashes[missing], return_index=True)
        first = missing[first]
        raw, blank = data.tobytes() if len(new) > 1000 else None, data[starts[first]] == 0x20
        for own, joined in ((first[blank], True), (first[~blank], False)):
            for at in range(0, len(own), 20_000):
                part = own[at : at + 20_000]
                pieces = [raw[s:e] if raw else data[s:e].tobytes() for s, e in zip(starts[part].tolist(), ends[part].tolist())]
                self._store(hashes[part], *self._encode(pieces, joined))
        found[missing] = self.table.find(hashes[missing])
        return self._count(found)

    def _count(self, entries: np.ndarray) -> np.ndarray:
        if self.table.size > len(self.uses):
            self.uses = np.pad(self.uses, (0, 2 * self.table.size - len(self.uses)))
        self.uses[: self.table.size] += np.bincount(entries, minlength=self.table.size)
        return entries

    def _encode(self, pieces: list[bytes], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' token ids on end, and each piece's number of tokens.

        Pieces that begin with a blank can be ``joined`` to one text, since no
        token reaches over a cut; the tokens' sizes tell where each piece ends.
        """
        if joined:
            lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
            ids = np.array(self.tokenizer.encode_batch_fast([b"".join(pieces).decode()], add_special_tokens=False)[0].ids, dtype=np.uint32)
            reached, wanted = np.cumsum(self.sizes[ids]), np.cumsum(lengths)
            last = np.searchsorted(reached, wanted)
            if len(ids) and reached[-1] == wanted[-1] and (reached[last] == wanted).all():
                return ids, np.diff(last, prepend=-1)
        found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode() for x in pieces], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _store(self, hashes: np.ndarray, flat: np.ndarray, lengths: np.ndarray) -> None:
        size, end = self.table.size, self.used + len(flat)
        if size + len(lengths) + 1 > len(self.starts):
            self.starts = np.resize(self.starts, 2 * (size + len(lengths) + 1))
        if end > len(self.pool):
            self.pool = np.resize(self.pool, 2 * end)
        self.pool[self.used : end] = flat
        self.starts[size + 1 : size + len(lengths) + 1] = self.used + np.cumsum(lengths)
        self.starts[size] = self.used
        self.table.add(hashes, np.arange(size, size + len(lengths), dtype=np.int32))
        self.used = end

    def lengths(self, entries: np.ndarray) -> np.ndarray:
        return self.starts[entries + 1] - self.starts[entries]

    def positions(self, entries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where the ids of the entries lie in the pool, one after the other."""
        before = np.cumsum(lengths) - lengths
        return np.repeat(self.starts[entries] - before, lengths) + np.arange(lengths.sum())

    def token_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows in ``data``, and each row's offset among them."""
        starts, ends, first = self.spans(data, offsets)
        entries = self.entries(data, starts, ends, hash_words(data, starts, ends))
        lengths = self.lengths(entries)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[self.positions(entries, lengths)], before[first]


@lru_cache(maxsize=1)
def worker_cache(tokenizer_path: str) -> PreTokenCache:
    """The cache of this Python worker, which serves many tasks in turn."""
    return PreTokenCache(tokenizer_path)


def release_worker_cache() -> None:
    """Give the cache's memory back, so that an idle worker leaves it to the tasks of other jobs."""
    worker_cache.cache_clear()
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only some C libraries keep freed memory and can be told to return it
        ctypes.CDLL(None).malloc_trim(0)
