"""Packing of tokenised documents into fixed-length sequences over a length histogram."""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pretokens import release_worker_cache, worker_cache
from .storage import keep
from .tables import read_table
from .textbuffers import text_blocks


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences follow each of them.

    Shortest-pack-first: lengths are placed longest first, each into the packs
    that are shortest so far, or into new ones where it doesn't fit. Packs of
    one pattern are moved together, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, pattern, count = heapq.heappop(packs)
                moved = min(left, count)
                if count > moved:
                    heapq.heappush(packs, (filled, pattern, count - moved))
                heapq.heappush(packs, (filled + length, (*pattern, length), moved))
                left -= moved
            else:
                times = min(size // length, left)
                heapq.heappush(packs, (times * length, (length,) * times, left // times))
                left %= times
    return [(pattern, count) for _, pattern, count in sorted(packs)]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``, ordered by length and rank.

    The pieces of a length are numbered from 0. Each place in a pattern takes
    as many consecutive numbers as there are sequences of that pattern.
    """
    rows, ranks, sequence = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every token of every text into sequences of at most ``size`` tokens.

    A document's ids are followed by ``end_id``. Documents longer than a
    sequence give full sequences and one remainder; remainders are packed by
    their lengths. Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``. ``start`` and ``length``
    say which of its document's ids the piece holds, ``sequence_id`` and
    ``offset`` where they lie.

    A null or empty text gives one piece with the end id alone. Rows with null
    or repeated ids are packed like any others. An empty table gives no
    pieces. Other columns of ``docs`` are ignored.

    Only the histogram, of at most ``size`` numbers, reaches the driver. Each
    task numbers its own pieces by length; adding the counts of earlier tasks
    gives each piece its rank, which finds its place in a pattern. So a length
    that a third of all documents share is never gathered in one task.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task, seen = worker_cache(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, pieces = [], []
            for first, end, data, offsets in text_blocks(batch.column("text")):
                ids, at = cache.token_ids(data, offsets)
                for row in range(end - first):
                    own = np.append(ids[at[row] : at[row + 1]], end_id).astype("<u4")
                    for start in range(0, len(own), size):
                        piece = own[start : start + size]
                        rows.append(first + row)
                        pieces.append((start, len(piece), zlib.crc32(piece), len(own), task, seen[len(piece)]))
                        seen[len(piece)] += 1
            numbers = np.array(pieces, dtype=np.int64).reshape(-1, 6)
            ids_of = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_of, *(pa.array(numbers[:, k]) for k in range(6))], names)
        del cache
        release_worker_cache()

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = keep(docs.mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in names[1:])), "pieces")
    counts = keep(pieces.groupBy("task", "length").count(), "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = docs.sparkSession.sparkContext.broadcast(_slots(packing_patterns(histogram, size)))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(keep(before, "before"), ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        order = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = table[np.searchsorted(order, batch.column("length").to_numpy() << 48 | rank, side="right") - 1]
            columns = [*(batch.column(x) for x in names[:5]), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*names[:5], "sequence_id", "offset"])

    result = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.select(*names[:5], "rank").mapInArrow(place, result)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` packed with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
