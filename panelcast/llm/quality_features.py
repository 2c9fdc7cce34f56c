"""Numbers that describe how a text is written, whatever its language or topic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .textbuffers import LOWER, hash_spans, mix, rows_of, text_blocks, word_spans

# Each sign has a class of its own; capitals, other letters and digits have one each.
CLASS_OF = np.zeros(256, dtype=np.int64)
SIGNS = [b for b in range(0x80) if not chr(b).isalnum()]
CLASS_OF[SIGNS] = np.arange(3, 3 + len(SIGNS))
CLASS_OF[ord("A") : ord("Z") + 1] = 1
CLASS_OF[ord("0") : ord("9") + 1] = 2
N_CLASSES = 3 + len(SIGNS)
N_FEATURES = N_CLASSES + 8


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of letters, digits and each sign, and of kinds of words.

    Shares are taken to their square root, so that rare signs count. A text
    without words has zeros.
    """
    out = [np.empty((0, N_FEATURES), dtype=np.float32)]
    for first, end, data, offsets in text_blocks(column):
        n = end - first
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(n), sizes)
        shares = np.bincount(owner * N_CLASSES + CLASS_OF[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES) / np.maximum(sizes, 1)[:, None]
        data = LOWER[data]
        starts, ends, first_word = word_spans(data, offsets)
        row, hashes, lengths = rows_of(first_word), hash_spans(data, starts, ends), ends - starts
        words = np.maximum(np.diff(first_word), 1)
        per_word = lambda x: np.bincount(row, x, n) / words
        again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])])[: len(row)]
        _, one_each = np.unique(mix(hashes + row.astype(np.uint64)), return_index=True)
        distinct = np.bincount(row[one_each], minlength=n)
        last = data[ends - 1]
        letter = (last >= ord("a")) & (last <= ord("z")) | (last >= 128)
        signs = np.sqrt(shares[:, 3:].sum(axis=1) - shares[:, CLASS_OF[[0x20, 0x0A, 0x2C, 0x2E]]].sum(axis=1) + 1e-9)
        kinds = [signs, per_word(lengths) / 20, per_word(lengths <= 3), per_word(lengths > 15), per_word(again), distinct / words, per_word(letter), np.log1p(np.diff(first_word)) / 10]
        out.append(np.concatenate([np.sqrt(shares), np.stack(kinds, axis=1)], axis=1).astype(np.float32))
    return np.concatenate(out)
