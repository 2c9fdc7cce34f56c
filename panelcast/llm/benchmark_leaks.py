"""Benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashtable import HashTable
from .storage import keep
from .tables import read_table
from .textbuffers import LOWER, hash_spans, mix, rows_of, text_blocks, word_spans

WINDOW = 13
LEAST_WORDS = 6
LEAST_LITERALS = 7
LEAST_ALIKE = 0.9
BLOCK_BYTES = 32 << 20

SIGNS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
STOPS = np.isin(np.arange(256), np.frombuffer(b".!?:\n", dtype=np.uint8))
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces pound pounds
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros rupiah percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres
""".split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


class Words(NamedTuple):
    """Words of a block: their template hashes, their own hashes, whether they are slots or begin a sentence, and each row's first."""

    template: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    begins: np.ndarray
    first: np.ndarray


def _hash_words(words: list[str]) -> np.ndarray:
    data, ends = np.frombuffer("".join(words).encode(), dtype=np.uint8), np.cumsum([len(w.encode()) for w in words])
    return hash_spans(data, np.concatenate([[0], ends[:-1]]), ends)


UNIT_HASHES = np.sort(_hash_words(UNITS))


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1, whose UTF-8 form is C3 80 to C3 9E."""
    out = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][accented] += 0x20
    return out


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words in template form.

    Numbers, units behind a number, and names are slots of their type. A name
    is a capitalised word that doesn't begin a sentence and isn't all capitals. Signs are left out,
    but ``1,250.5`` is one number.
    """
    starts, ends, first = word_spans(data, offsets, SIGNS)
    if not len(starts):
        return Words(*(np.empty(0, dtype=np.uint64),) * 2, *(np.empty(0, dtype=bool),) * 2, first)
    row = rows_of(first)
    count = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    digits, stops = count(DIGITS), count(STOPS)
    number = digits[ends] - digits[starts] == ends - starts
    goes_on = np.concatenate([[False], number[1:] & number[:-1] & (starts[1:] - ends[:-1] == 1) & np.isin(data[ends[:-1]], [0x2C, 0x2E]) & (row[1:] == row[:-1])])
    starts, ends, number, row = starts[~goes_on], ends[np.append(~goes_on[1:], True)], number[~goes_on], row[~goes_on]
    value = hash_spans(_lower(data), starts, ends)
    same_row = np.concatenate([[False], row[1:] == row[:-1]])
    inside = np.concatenate([[False], stops[starts[1:]] == stops[ends[:-1]]]) & same_row
    unit = np.concatenate([[False], number[:-1]]) & same_row & (UNIT_HASHES[np.searchsorted(UNIT_HASHES, value).clip(max=len(UNIT_HASHES) - 1)] == value)
    second = np.minimum(starts + 1, len(data) - 1)
    name = CAPITALS[data[starts]] & (ends - starts > 1) & ~CAPITALS[data[second]] & inside & ~unit
    kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    return Words(np.where(kind > 0, kind, value), value, kind > 0, ~inside, np.searchsorted(row, np.arange(len(offsets))))


def _windows(template: np.ndarray, width: int) -> np.ndarray:
    out = np.full(max(len(template) - width + 1, 0), width, dtype=np.uint64)
    for k in range(width):
        out = mix(out + template[k : k + len(out)])
    return out


def _alike(mine: np.ndarray, theirs: np.ndarray) -> bool:
    """Whether ``LEAST_ALIKE`` of the slots have the value that most slots with the same value in the item have."""
    most: dict[int, int] = {}
    for (value, _), n in Counter(zip(theirs.tolist(), mine.tolist())).items():
        most[value] = max(most.get(value, 0), n)
    return sum(most.values()) >= LEAST_ALIKE * len(theirs)


class LeakFinder:
    """The templates of a block of benchmark items, ready to be looked up."""

    def __init__(self, texts: list[str]):
        rows: dict[int, list[tuple]] = {}
        self.slots = {}
        self.whole = {}  # items without a window that tells enough by its plain words
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), 1 << 62):
            words = read_words(data, offsets)
            for item in range(len(texts)):
                own = slice(words.first[item] + 1, words.first[item + 1])  # the first word's capital tells nothing
                size = min(WINDOW, own.stop - own.start)
                if size + 1 < LEAST_WORDS:
                    continue
                self.slots[item] = words.value[own], words.slot[own]
                plain_words = np.concatenate([[0], np.cumsum(~words.slot[own])])
                if (plain_words[size:] - plain_words[:-size]).max() < LEAST_LITERALS:
                    self.whole[item] = words.template[own], words.value[own.start - 1]
                # A text in one case shows no names, so windows with names are held in plain words too.
                name = words.template == NAME
                plain = np.where(name, words.value, words.template)
                for k, (h, p) in enumerate(zip(_windows(words.template[own], size).tolist(), _windows(plain[own], size).tolist())):
                    at = slice(own.start + k, own.start + k + size)
                    found = rows.setdefault(size, [])
                    found.append((h, item, words.value[at], words.slot[at], k))
                    if p != h:
                        found.append((p, item, words.value[at], words.slot[at] & ~name[at], k))
        self.by_size = {}
        for size, found in rows.items():
            found.sort(key=lambda r: r[0])
            hashes = np.array([r[0] for r in found], dtype=np.uint64)
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            table = HashTable()
            table.add(keys, np.arange(len(keys), dtype=np.int32))
            self.by_size[size] = table, first, n, np.array([r[1] for r in found]), np.stack([r[2] for r in found]), np.stack([r[3] for r in found]), np.array([r[4] for r in found])

        self.is_whole = np.isin(np.arange(len(texts)), list(self.whole))

    def find(self, column: pa.Array) -> np.ndarray:
        """Columns ``row, item, windows``: how many windows of an item each row holds."""
        out = [np.empty((3, 0), dtype=np.int64)]
        for first_row, _, data, offsets in text_blocks(column):
            words = read_words(data, offsets)
            row = rows_of(words.first)
            for size, (table, first, n, items, values, slots, place) in self.by_size.items():
                entry = table.find(_windows(words.template, size))
                at = np.flatnonzero(entry >= 0)
                at = at[row[at] == row[at + size - 1]]
                times = n[entry[at]]
                which = np.repeat(first[entry[at]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at = np.repeat(at, times)
                exact = (words.value[at[:, None] + np.arange(size)] == values[which]).all(axis=1)
                good = exact | ((~slots[which]).sum(axis=1) >= LEAST_LITERALS)
                good[good] = exact[good] | self._consistent(words.value, at[good], items[which[good]], place[which[good]], size)
                short = np.flatnonzero(~good & (place[which] == 0) & self.is_whole[items[which]])
                good[short] = [self._holds_whole(words, row, *spot) for spot in zip(at[short].tolist(), items[which[short]].tolist())]
                pairs, count = np.unique(np.stack([row[at[good]] + first_row, items[which[good]]]), axis=1, return_counts=True)
                out.append(np.concatenate([pairs, count[None]]))
        return np.concatenate(out, axis=1)

    def _holds_whole(self, words: Words, row: np.ndarray, at: int, item: int) -> bool:
        """Whether whole sentences from the word before ``at`` are the item's template, with its first word and like slots."""
        template, first = self.whole[item]
        end = at + len(template)
        if at == 0 or end > len(row) or row[at - 1] != row[end - 1] or words.value[at - 1] != first or not words.begins[at - 1] or not (end == len(row) or words.begins[end]):
            return False
        theirs, slot = self.slots[item]
        mine = words.value[at:end]
        return bool(((words.template[at:end] == template) | (mine == theirs)).all()) and _alike(mine[slot], theirs[slot])

    def _consistent(self, values: np.ndarray, at: np.ndarray, items: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Whether nearly all slots that are equal in the item are equal in the text too.

        Windows that lie alike in text and item are judged together. Slots that
        differ in the item may happen to be equal in the text.
        """
        stretches: dict[tuple[int, int], list[int]] = {}
        spots = list(zip(items.tolist(), (at - place).tolist()))
        for spot, k in zip(spots, place.tolist()):
            reach = stretches.setdefault(spot, [k, k])
            reach[:] = min(reach[0], k), max(reach[1], k)
        fine = {}
        for (item, start), (low, high) in stretches.items():
            theirs, slot = (x[low : high + size] for x in self.slots[item])
            fine[item, start] = _alike(values[start + low : start + high + size][slot], theirs[slot])
        return np.array([fine[spot] for spot in spots], dtype=bool)


def _finders(benchmark: DataFrame) -> Iterator[tuple[list, LeakFinder]]:
    """Finders for blocks of the benchmark of bounded size, with their item ids."""
    items = keep(benchmark.where("text is not null").select("item_id", "text").distinct(), "benchmark")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            yield [None if i != i else int(i) for i in rows["item_id"].tolist()], LeakFinder(rows["text"].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark questions: ``doc_id, item_id, n_windows``.

    Texts and items are put into template form, with typed slots for numbers,
    names and units. A document holds an item if it has 13 words in a row of
    its template, or all of a shorter item, with slots that are equal where
    the item's are, or with the item's own words throughout. Of an
    item with few words between its slots it must hold all, as sentences of
    their own. Items of under six words are too short to tell.

    Documents without a match have no row, nor have null and empty texts.
    Repeated rows and null ids are reported like any others. The benchmark is
    broadcast in blocks of at most about 32 MB, each looked up in all texts.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, n_windows long"
    out = spark.createDataFrame([], schema)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for ids, finder in _finders(benchmark):
        shared = spark.sparkContext.broadcast((ids, finder))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, finder = shared.value
            for batch in batches:
                row, item, n = finder.find(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array([ids[i] for i in item.tolist()], pa.int64()), pa.array(n)], ["doc_id", "item_id", "n_windows"])

        out = out.unionByName(texts.mapInArrow(search, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs``, with all columns, whose text holds no benchmark item."""
    for _, finder in _finders(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fine = np.ones(batch.num_rows, dtype=bool)
                fine[shared.value.find(batch.column("text").fill_null(""))[0]] = False
                yield batch.filter(pa.array(fine))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` items that each of the ``documents`` holds."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
