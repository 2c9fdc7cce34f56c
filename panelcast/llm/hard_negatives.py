"""Hard negatives for contrastive training, from exact integer products of whole tiles of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import run_dir

from .storage import first_rows, keep, load_arrays, store_arrays

NONE = np.iinfo(np.int64).min
LARGEST = 2.0**62
STRIPE = 2048


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are padded with a zero row or column. Below ``leaf`` the product
    is taken directly. Sums wrap modulo 2**64 and come out right whenever the
    true result fits in 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    out = np.empty((a.shape[0], b.shape[1]), dtype=np.int64)
    (c11, c12), (c21, c22) = (np.hsplit(x, 2) for x in np.vsplit(out, 2))
    p = strassen(a11 + a22, b11 + b22, leaf)
    c11[:] = p
    c22[:] = p
    p = strassen(a21 + a22, b11, leaf)
    c21[:] = p
    c22 -= p
    p = strassen(a11, b12 - b22, leaf)
    c12[:] = p
    c22 += p
    p = strassen(a22, b21 - b11, leaf)
    c11 += p
    c21 += p
    p = strassen(a11 + a12, b22, leaf)
    c11 -= p
    c12 += p
    c22 += strassen(a21 - a11, b11 + b12, leaf)
    c11 += strassen(a12 - a22, b21 + b22, leaf)
    return out[:m, :n]


class Heaps:
    """The ``size`` best vectors of each row, by score and then by smaller id; heaps merge by adding more."""

    def __init__(self, size: int):
        self.size = size
        self.rows = self.scores = self.ids = np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add a stripe of scores, a column for each id; entries equal to ``NONE`` don't count."""
        least = np.full(len(scores), NONE)
        if scores.shape[1] > self.size:
            least = np.partition(scores, -self.size, axis=1)[:, -self.size]
        row, column = np.nonzero((scores >= least[:, None]) & (scores != NONE))
        rows, scores, ids = (np.concatenate(x) for x in ((self.rows, row), (self.scores, scores[row, column]), (self.ids, ids[column])))
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < self.size
        self.rows, self.scores, self.ids = rows[best], scores[order][best], ids[order][best]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, 256 to the unit, with zeros behind the shorter ones."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = np.clip(np.floor(256 * flat), -LARGEST, LARGEST).astype(np.int64)
    return out


def _store_tiles(rows: DataFrame, key: str, tiles: int, folder: str, width: int = 0) -> list[str | None]:
    """Store rows in the shared folder, dealt to ``tiles`` files by the hash of ``key``; returns each tile's path."""

    def store(tile: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("tile").sort_by(key).combine_chunks()
        own = {x: table.column(x).combine_chunks() for x in table.column_names}
        arrays = {x: _matrix(v, width) if pa.types.is_list(v.type) else v.to_numpy() for x, v in own.items()}
        return pa.table({"tile": [tile[0].as_py()], "path": [store_arrays(folder, **arrays)]})

    dealt = rows.withColumn("tile", F.pmod(F.xxhash64(key), F.lit(tiles)))
    paths = {r["tile"]: r["path"] for r in keep(dealt.groupBy("tile").applyInArrow(store, "tile long, path string"), "tiles").collect()}
    return [paths.get(k) for k in range(tiles)]


def _positives(anchors: dict, others: dict, size: int) -> Iterator[pa.RecordBatch]:
    """Each anchor's nearest vectors of its own label within one tile."""
    heaps = Heaps(size)
    for at in range(0, len(others["vec_id"]), STRIPE):
        ids = others["vec_id"][at : at + STRIPE]
        scores = strassen(anchors["v"], others["v"][at : at + STRIPE].T)
        fits = (anchors["label"][:, None] == others["label"][at : at + STRIPE]) & (anchors["vec_id"][:, None] != ids)
        heaps.add(np.where(fits, scores, NONE), ids)
    yield pa.RecordBatch.from_arrays([pa.array(anchors["vec_id"][heaps.rows]), pa.array(heaps.ids), pa.array(heaps.scores)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: dict, others: dict, pairs: dict, size: int, lowest: int, highest: int) -> Iterator[pa.RecordBatch]:
    """Each pair's best vectors of other labels within one tile whose scores lie in the pair's window."""
    row = np.searchsorted(anchors["vec_id"], pairs["anchor_id"])
    low = np.array([-(-lowest * x // 100) for x in pairs["positive_score"].tolist()], dtype=np.int64)[:, None]
    high = np.array([highest * x // 100 for x in pairs["positive_score"].tolist()], dtype=np.int64)[:, None]
    parts = [slice(k, k + STRIPE) for k in range(0, len(row), STRIPE)]
    heaps = [Heaps(size) for _ in parts]
    for at in range(0, len(others["vec_id"]), STRIPE):
        scores = strassen(anchors["v"], others["v"][at : at + STRIPE].T)
        scores[anchors["label"][:, None] == others["label"][at : at + STRIPE]] = NONE
        for part, heap in zip(parts, heaps):
            own = scores[row[part]]
            heap.add(np.where((own >= low[part]) & (own <= high[part]), own, NONE), others["vec_id"][at : at + STRIPE])
    for part, heap in zip(parts, heaps):
        columns = [*(pairs[x][part][heap.rows] for x in ("anchor_id", "positive_id", "positive_score")), heap.ids, heap.scores]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, tile_rows: int = 16_384, anchor_rows: int = 2048) -> DataFrame:
    """For each anchor and each of its positives, the nearest vectors of other labels that aren't too near.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``. Vectors are rounded down to 256ths, so that all
    scores are exact inner products of whole numbers. An anchor's positives
    are its ``positives`` best others of the same label. Of the vectors of
    other labels that score between ``lowest`` and ``highest`` percent of the
    positive, the best ``negatives`` are returned: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``. Equal scores go by
    smaller id. Anchors without positives, and pairs without such negatives,
    have no rows.

    Rows take no part if id, label or vector is null, or if a component is null
    or not finite. Rows that repeat an id count once, with the smallest label
    and vector. Shorter vectors are filled up with zeros. Scores are right as
    long as they fit in 64 bits. Other columns are ignored.

    Anchors and vectors are stored in tiles of bounded size. Each task
    multiplies pairs of tiles and passes on short lists of the best, which are
    merged by anchor; labels play no part in how rows are dealt, so a label
    that a third of them share is no burden.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("v"))
    rows = rows.where("vec_id is not null and label is not null and v is not null").where(~F.exists("v", bad))
    rows = keep(rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("x")).select("vec_id", "x.label", "x.v"), "vectors")
    anchors = rows.where(is_anchor)
    size = rows.agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("v")).alias("width")).first()
    anchor_tiles = 1 + size["anchors"] // anchor_rows
    folder, width = f"{run_dir(spark, 'llm')}/tiles", size["width"] or 0
    left = _store_tiles(anchors, "vec_id", anchor_tiles, folder, width)
    right = [x for x in _store_tiles(rows, "vec_id", 1 + size["n"] // tile_rows, folder, width) if x]
    cells = len(left) * len(right)
    grid = spark.range(0, cells, 1, max(1, min(cells, 100_000)))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (x for batch in batches for x in batch.column("id").to_pylist()):
            if left[cell // len(right)]:
                yield from _positives(load_arrays(left[cell // len(right)]), load_arrays(right[cell % len(right)]), positives)

    found = keep(grid.mapInArrow(first, "anchor_id long, positive_id long, positive_score long"), "positives")
    best = first_rows(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives).drop("rank")
    pairs = _store_tiles(best, "anchor_id", anchor_tiles, folder)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (x for batch in batches for x in batch.column("id").to_pylist()):
            tile = cell // len(right)
            if pairs[tile]:
                yield from _negatives(load_arrays(left[tile]), load_arrays(right[cell % len(right)]), load_arrays(pairs[tile]), negatives, lowest, highest)

    found = keep(grid.mapInArrow(second, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"), "negatives")
    ranked = first_rows(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
