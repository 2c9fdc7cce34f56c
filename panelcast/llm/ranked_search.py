"""Ranked lexical search over bit-sliced Bloom signatures, with exact scores.

Each document has a Bloom filter of its terms. The filters of a block of
documents are stored bit by bit: one bitmap over the documents for each place
in the filter. For a query term, the bitmaps of its places show which
documents can hold it, and how often at most. Summing the terms' weights over
these gives an upper bound of every score; only documents whose bound reaches
the best scores found so far are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import first_rows, keep
from .tables import read_table
from .textbuffers import LOWER, hash_words, mix, text_blocks, word_spans

# Terms are runs of letters and digits and of any characters beyond ASCII.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

STEPS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 512, 4096, 1 << 16, 1 << 31])  # counts that a filter tells apart
PLACES = 3
BITS_PER_ENTRY = 8
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
NO_ID = np.iinfo(np.int64).max

INDEX = pa.schema([("width", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int64())), ("terms", pa.binary()), ("counts", pa.binary()), ("slices", pa.binary())])
INDEX_COLUMNS = "width long, ids array<long>, lengths array<long>, firsts array<long>, terms binary, counts binary, slices binary"


def term_lists(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of terms, its distinct terms' hashes in order, and their counts."""
    for first, end, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first_word = word_spans(data, offsets, SEPARATORS)
        hashes = hash_words(data, starts, ends)
        for row in range(end - first):
            own = hashes[first_word[row] : first_word[row + 1]]
            yield len(own), *np.unique(own, return_counts=True)


def _places(terms: np.ndarray, step: int, width: int) -> np.ndarray:
    """The places of each term with at least ``STEPS[step]`` occurrences in a filter of ``width`` bits."""
    salts = (np.arange(PLACES, dtype=np.uint64) + np.uint64(PLACES * step + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(terms[:, None] + salts) & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, documents: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One index row: the documents' term lists and their filters, bit by bit."""
    bits = np.zeros((width, -(-len(documents) // 8) * 8), dtype=bool)
    for column, (_, _, terms, counts) in enumerate(documents):
        for step, least in enumerate(STEPS):
            terms, counts = terms[counts >= least], counts[counts >= least]
            if not len(terms):
                break
            bits[_places(terms, step, width), column] = True
    ids, lengths, terms, counts = zip(*documents)
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
    row = [width, ids, lengths, firsts, np.concatenate(terms).tobytes(), np.concatenate(counts).astype(np.uint32).tobytes(), np.packbits(bits, axis=1).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, INDEX)], schema=INDEX)


def build_index(docs: DataFrame) -> DataFrame:
    """Index rows of blocks of documents (``doc_id``, ``text``) with filters of one width.

    A filter has some eight bits for each entry, so long texts have wider ones.
    Documents without terms are left out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            for doc_id, (length, terms, counts) in zip(ids, term_lists(batch.column("text"))):
                if not length:
                    continue
                entries = int(np.searchsorted(STEPS, counts, side="right").sum())
                width = 1 << max(6, (BITS_PER_ENTRY * entries - 1).bit_length())
                own = waiting.setdefault(width, [])
                own.append((doc_id, length, terms, counts))
                if len(own) == BLOCK_DOCUMENTS or len(own) * width >= BLOCK_BITS:
                    yield _block(width, waiting.pop(width))
        for width, own in waiting.items():
            yield _block(width, own)

    return docs.mapInArrow(index, INDEX_COLUMNS)


def _document_counts(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the ordered ``wanted`` terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for row in batch.column("terms"):
                terms = np.frombuffer(row.as_py(), dtype=np.uint64)
                at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == terms], minlength=len(wanted))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(wanted), dtype=np.int64)
    out[counts["term"].to_numpy(dtype=np.int64)] = counts["n"].to_numpy(dtype=np.int64)
    return out


class Query:
    """One item's terms with their weights, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, top: int):
        self.terms, self.weights, self.top = terms, weights, top
        self.scores, self.ids = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]

    def bounds(self, slices: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """An upper bound of each document's score."""
        total = np.zeros(slices.shape[1] * 8, dtype=np.int64)
        norms = np.pad(norms, (0, len(total) - len(norms)), constant_values=1)
        for at in range(0, len(self.terms), 512):
            terms, weights = self.terms[at : at + 512], self.weights[at : at + 512]
            most, here = np.zeros((len(terms), len(total)), dtype=np.int64), np.arange(len(terms))
            present = None
            for step in range(len(STEPS) - 1):
                found = np.bitwise_and.reduce(slices[_places(terms[here], step, len(slices))], axis=1)
                present = found if present is None else present & found
                some = present.any(axis=1)
                here, present = here[some], present[some]
                if not len(here):
                    break
                row, document = np.nonzero(np.unpackbits(present, axis=1))
                most[here[row], document] = STEPS[step + 1] - 1
            term, document = np.nonzero(most)
            np.add.at(total, document, weights[term] * term_score(most[term, document], norms[document]))
        return total

    def score(self, terms: np.ndarray, counts: np.ndarray, norm: int) -> int:
        """The exact score of a document with these ordered terms."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        held = terms[at] == self.terms
        return int((self.weights[held] * term_score(counts[at[held]].astype(np.int64), norm)).sum())


def term_score(count: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
    """How much ``count`` occurrences are worth in a document of length ``norm``, in millionths; grows with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 20 * norm)


def _search_block(query: Query, row: dict, slices: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> None:
    """Score the block's documents in the order of their bounds, until none can be among the best."""
    bounds = query.bounds(slices, norms)[: len(norms)]
    order = np.argsort(-bounds, kind="stable")
    step = query.top
    for at in range(0, len(order), step):
        own = order[at : at + step]
        own = own[bounds[own] >= query.least]
        if not len(own):
            return
        firsts = row["firsts"]
        scores = np.array([query.score(terms[firsts[d] : firsts[d + 1]], counts[firsts[d] : firsts[d + 1]], norms[d]) for d in own])
        query.add(scores[scores > 0], row["ids"][own][scores > 0])


def search(docs: DataFrame, items: DataFrame, top: int = 50, block_terms: int = 1 << 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    A score sums, over an item's distinct terms, the term's weight (the rarer,
    the higher) times a share that grows with its count in the document and
    falls with the document's length. Equal scores go by ascending id.
    Documents that share no weighty term with an item aren't returned, so an
    item without terms, or any item over an empty table, has no rows.

    Null texts have no terms. Rows of ``items`` with one id are one item.
    Documents that repeat an id are ranked each by itself; those without an id
    come last among equals. Other columns are ignored.

    The items are searched in blocks of about ``block_terms`` terms, which
    bounds what is sent to the tasks. A task keeps the best documents of each
    item; these alone are merged, so no text and no index leaves its place.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).alias("item_id"), F.coalesce(F.col(query_column), F.lit("")).alias("text"))
    index = keep(build_index(docs), "index")
    facts = index.select(F.explode("lengths").alias("length")).agg(F.count("*").alias("n"), F.sum("length").alias("terms")).first()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * block_terms)
    kind = items.schema["item_id"].dataType.simpleString()
    found = [_search(index, facts["n"], facts["terms"] or 1, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), kind, top) for block in range(blocks)]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    ranked = first_rows(out, ["item_id"], [F.desc("score"), F.asc("doc_id")], top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def _search(index: DataFrame, documents: int, occurrences: int, items: DataFrame, kind: str, top: int) -> DataFrame:
    """The best documents that each task finds for one block of items."""
    rows = items.toArrow()
    own: dict = {}
    for item, (_, terms, _) in zip(rows.column("item_id").to_pylist(), term_lists(rows.column("text").combine_chunks())):
        own[item] = np.union1d(own.get(item, terms), terms)
    wanted = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *own.values()]))
    frequency = _document_counts(index, wanted) if len(wanted) else np.empty(0, dtype=np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()], dtype=np.int64)
    names = list(own)
    shared = index.sparkSession.sparkContext.broadcast([(own[x], weights[np.searchsorted(wanted, own[x])]) for x in names])
    item_ids = pa.array(names, rows.schema.field("item_id").type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(terms, weight, top) for terms, weight in shared.value]
        for batch in batches:
            for k in range(batch.num_rows):
                row = {x: batch.column(x)[k].values.to_numpy() for x in ("ids", "lengths", "firsts")}
                terms, counts = (np.frombuffer(batch.column(x)[k].as_buffer(), dtype=t) for x, t in (("terms", np.uint64), ("counts", np.uint32)))
                slices = np.frombuffer(batch.column("slices")[k].as_buffer(), dtype=np.uint8).reshape(batch.column("width")[k].as_py(), -1)
                norms = 50 + 50 * row["lengths"] * documents // occurrences
                for query in queries:
                    _search_block(query, row, slices, terms, counts, norms)
        at = np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries])
        columns = [np.concatenate([np.empty(0, dtype=np.int64), *(getattr(q, x) for q in queries)]) for x in ("ids", "scores")]
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(at)), *map(pa.array, columns)], ["item_id", "doc_id", "score"])

    return keep(index.mapInArrow(run, f"item_id {kind}, doc_id long, score long"), "found")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents nearest to each ``benchmark`` item by its words."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
