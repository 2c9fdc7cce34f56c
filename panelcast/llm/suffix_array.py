"""Maximal repeats in a collection of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .textbuffers import hash_spans


class Repeat(NamedTuple):
    """A string that can't be extended in all its places, and every place where it starts."""

    length: int
    starts: np.ndarray


def _common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 256) -> np.ndarray:
    """How many bytes are equal from ``a`` and ``b`` on, up to ``most``."""
    out = np.zeros(len(a), dtype=np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        going = []
        for at in range(0, len(open_), 4096):
            own = open_[at : at + 4096]
            ahead = out[own, None] + np.arange(step)
            same = data[np.minimum(a[own, None] + ahead, len(data) - 1)] == data[np.minimum(b[own, None] + ahead, len(data) - 1)]
            same &= ahead < most[own, None]
            equal = np.where(same.all(axis=1), step, same.argmin(axis=1))
            out[own] += equal
            going.append(own[equal == step])
        open_ = np.concatenate(going)
    return out


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, least: int) -> list[Repeat]:
    """Maximal repeats of at least ``least`` bytes among the strings in ``data``.

    ``bounds`` holds each string's start and the end of the last. A repeat can
    only begin where its first ``least`` bytes recur behind different bytes, or
    where a string starts; hashes find those suffixes, and only they are
    sorted. With the common prefixes of neighbours they make up the enhanced
    suffix array. A stack scan visits its intervals of suffixes that share a
    prefix, deepest first. An interval is a maximal repeat if different bytes
    come before its suffixes.
    """
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    starts = np.flatnonzero(room >= least)
    if not len(starts):
        return []
    groups, prefix = np.unique(hash_spans(data, starts, starts + least), return_inverse=True)
    opening = np.zeros(len(data) + 1, dtype=bool)
    opening[bounds] = True
    before = np.where(opening[starts], 256 + starts, data[starts - 1])
    low, high = np.full(len(groups), np.iinfo(np.int64).max), np.full(len(groups), -1, dtype=np.int64)
    np.minimum.at(low, prefix, before)
    np.maximum.at(high, prefix, before)
    diverse = (low != high)[prefix]
    starts, before = starts[diverse], before[diverse]
    if not len(starts):
        return []
    whole = data.tobytes()
    order = np.array(sorted(range(len(starts)), key=[whole[s:e] for s, e in zip(starts.tolist(), (starts + room[starts]).tolist())].__getitem__))
    suffixes, before = starts[order], before[order]
    a, b = suffixes[:-1], suffixes[1:]
    common = _common_prefixes(data, a, b, np.minimum(room[a], room[b]))
    return _scan(suffixes, [*common.tolist(), 0], before.tolist(), least)


def _scan(suffixes: np.ndarray, common: list[int], before: list[int], least: int) -> list[Repeat]:
    """Visit the tree of common-prefix intervals with a stack of ``[depth, first, left byte]``.

    The left byte is -1 once different ones were met.
    """
    out, stack = [], []
    for k, depth in enumerate(common):
        first, left = k, before[k]
        while stack and stack[-1][0] > depth:
            length, first, own = stack.pop()
            left = own if own == left else -1
            if left == -1:
                out.append(Repeat(length, suffixes[first : k + 1]))
        if depth < least:
            stack.clear()
        elif stack and stack[-1][0] == depth:
            stack[-1][2] = stack[-1][2] if stack[-1][2] == left else -1
        else:
            stack.append([depth, first, left])
    return out
