"""A compact open-addressing table from 64-bit hashes to small numbers."""

from __future__ import annotations

import numpy as np


class HashTable:
    """Linear probing over two flat arrays; looks up whole arrays of keys at once."""

    def __init__(self, capacity: int = 1 << 12):
        self.keys = np.zeros(capacity, dtype=np.uint64)
        self.values = np.zeros(capacity, dtype=np.int32)
        self.size = 0

    @staticmethod
    def _never_zero(keys: np.ndarray) -> np.ndarray:
        return np.where(keys == 0, np.uint64(1), keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        keys = self._never_zero(keys)
        mask = np.uint64(len(self.keys) - 1)
        at = keys & mask
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], -1)
        open_ = np.flatnonzero((found != keys) & (found != 0))
        at = at[open_]
        while len(open_):
            at = (at + np.uint64(1)) & mask
            found, wanted = self.keys[at], keys[open_]
            hit = found == wanted
            out[open_[hit]] = self.values[at[hit]]
            go_on = ~hit & (found != 0)
            open_, at = open_[go_on], at[go_on]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table does not hold yet."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            full = self.keys != 0
            old = self.keys[full], self.values[full]
            capacity = 1 << int(4 * (self.size + len(keys)) - 1).bit_length()
            self.keys, self.values = np.zeros(capacity, dtype=np.uint64), np.zeros(capacity, dtype=np.int32)
            self._place(*old)
        self._place(self._never_zero(keys), values)
        self.size += len(keys)

    def _place(self, keys: np.ndarray, values: np.ndarray) -> None:
        mask = np.uint64(len(self.keys) - 1)
        at = keys & mask
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys  # of several that want one place, the last has it
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + np.uint64(1)) & mask
