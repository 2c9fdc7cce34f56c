"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .storage import keep
from .suffix_array import maximal_repeats
from .tables import read_table
from .textbuffers import SLICE_BYTES, hash_stretches, mix, prefix_sums, text_blocks

GRAM = 16
TEXT_KEY = ["k1", "k2"]
BUCKET_CONTEXTS = 8_000


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, dtype=values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _contexts(data: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Rows ``anchor, context, row, first, last`` that cover every string of ``least`` bytes.

    The anchor of a string is the 16 bytes in it with the smallest hash, so
    equal strings have equal anchors. Neighbouring strings with one anchor
    form a context: they start from ``first`` to ``last`` in their row.
    """
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hash_stretches(sums, at, at + GRAM)
    low = np.uint64((1 << 32) - 1)
    place = (_window_minima(grams & ~low | at.astype(np.uint64), least - GRAM + 1) & low).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(place)), side="right") - 1
    starts = np.flatnonzero(np.arange(len(place)) + least <= offsets[row + 1])
    if not len(starts):
        return np.empty((5, 0), dtype=np.int64)
    anchor = place[starts]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    last = np.append(first[1:], len(starts)) - 1
    anchor, first, last = anchor[first], starts[first], starts[last]
    context = mix(hash_stretches(sums, first, last + least) + (anchor - first).astype(np.uint64))
    owner = row[first]
    return np.stack([grams[anchor].view(np.int64), context.view(np.int64), owner, first - offsets[owner], last - offsets[owner]])


def _all_contexts(texts: DataFrame, least: int) -> DataFrame:
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(x).to_numpy() for x in TEXT_KEY]
            parts = []
            for first, _, data, offsets in text_blocks(batch.column("text"), SLICE_BYTES):
                for at in range(0, max(len(data) - least + 1, 0), 4 * SLICE_BYTES):  # long only for a single long text
                    part = data[at : at + 4 * SLICE_BYTES + least - 1]
                    found = _contexts(part, offsets if len(part) == len(data) else np.array([0, len(part)]), least)
                    parts.append(found + np.array([[0], [0], [first], [at], [at]]))
            if parts:
                anchor, context, row, lo, hi = np.concatenate(parts, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, context, *(k[row] for k in keys), lo, hi)], ["anchor", "context", *TEXT_KEY, "lo", "hi"])

    return texts.mapInArrow(cover, "anchor long, context long, k1 long, k2 long, lo long, hi long")


def _spell_out(texts: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """The bytes of the ``wanted`` contexts; those in large groups string by string, as hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[k].as_buffer(), dtype=np.uint8)
                key = [batch.column(x)[k].as_py() for x in TEXT_KEY]
                rows = []
                for c in batch.column("contexts")[k].as_py():
                    part = data[c["lo"] : c["hi"] + least]
                    if not c["large"]:
                        rows.append((c["anchor"], *key, c["lo"], c["alone"], part.tobytes()))
                        continue
                    at = np.arange(len(part) - least + 1)
                    hashes = hash_stretches(prefix_sums(part), at, at + least).view(np.int64)
                    rows.extend((h, *key, c["lo"] + i, c["alone"], None) for i, h in enumerate(hashes.tolist()))
                kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["anchor", *TEXT_KEY, "lo", "alone", "bytes"])

    grouped = wanted.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("anchor", "lo", "hi", "alone", "large")).alias("contexts"))
    joined = texts.join(keep(grouped, "wanted"), TEXT_KEY)
    return joined.mapInArrow(read, "anchor long, k1 long, k2 long, lo long, alone boolean, bytes binary").distinct()


def _repeats_in_bucket(least: int):
    def find(table: pa.Table) -> pa.Table:
        held = table.column("bytes").combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(held.buffers()[1], dtype=np.int64)[held.offset : held.offset + len(held) + 1]
        data, bounds = np.frombuffer(held.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        repeats = maximal_repeats(data, bounds, least)
        starts = np.concatenate([np.empty(0, dtype=np.int64), *(r.starts for r in repeats)])
        ends = starts + np.repeat(np.array([r.length for r in repeats], dtype=np.int64), [len(r.starts) for r in repeats])
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        own = np.searchsorted(bounds, starts, side="right") - 1
        # Repeats nest and overlap: pass on what they cover together in each context.
        first = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (starts > np.concatenate([[-1], ends])[: len(starts)]))
        own, starts, ends = own[first], starts[first], ends[np.append(first[1:], len(ends))[: len(first)] - 1]
        lo = table.column("lo").to_numpy()[own] - bounds[own]
        out = pa.table([*(pa.array(table.column(x).to_numpy()[own]) for x in TEXT_KEY), pa.array(lo + starts), pa.array(lo + ends)], [*TEXT_KEY, "lo", "hi"])
        return out.filter(pa.array(table.column("alone").to_numpy(zero_copy_only=False)[own]))

    return find


def repeated_spans(texts: DataFrame, least: int = 200, large_group: int = 20_000) -> DataFrame:
    """Every stretch of the texts that is made of repeated strings of ``least`` bytes.

    ``texts`` has a 128-bit key ``k1, k2`` of each text and the ``text``, with
    a row for every copy. Returns ``k1, k2, lo, hi``; stretches may overlap.

    Strings can only be equal if their anchors are, so each anchor's contexts
    are compared apart. Contexts that occur several times in the same form are
    repeated as a whole, and are counted before they are shuffled. The distinct
    contexts under one anchor go through a suffix array, whose maximal repeats
    say which parts recur. An anchor with over ``large_group`` distinct
    contexts isn't gathered: its strings are counted one by one.
    """
    contexts = keep(_all_contexts(texts, least), "contexts")
    anchors = contexts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
    anchors = keep(anchors.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchors")
    shared = keep(contexts.join(anchors, "anchor"), "shared")
    place = F.struct(*TEXT_KEY, "lo", "hi")
    forms = keep(shared.where("mixed").groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("place")), "forms")
    whole = shared.where("not mixed").select(*TEXT_KEY, "lo", "hi")
    whole = whole.unionByName(shared.join(forms.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(*TEXT_KEY, "lo", "hi"))

    large = forms.groupBy("anchor").count().where(F.col("count") > large_group).select("anchor", F.lit(True).alias("large"))
    wanted = forms.join(keep(large, "large"), "anchor", "left").select("anchor", "place.*", (F.col("n") == 1).alias("alone"), F.coalesce("large", F.lit(False)).alias("large"))
    spelt = keep(_spell_out(texts, wanted, least), "spelt")
    buckets = max(1, forms.count() // BUCKET_CONTEXTS)
    small = spelt.where("bytes is not null").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
    parts = small.groupBy("bucket").applyInArrow(_repeats_in_bucket(least), "k1 long, k2 long, lo long, hi long")
    single = spelt.where("bytes is null")
    again = keep(single.groupBy("anchor").count().where("count > 1").select("anchor"), "again")
    parts = parts.unionByName(single.where("alone").join(again, "anchor").select(*TEXT_KEY, "lo", (F.col("lo") + least).alias("hi")))
    return whole.withColumn("hi", F.col("hi") + least).unionByName(parts).distinct()


def cut_repeats(docs: DataFrame, least: int = 200, large_group: int = 20_000, text_column: str = "text") -> DataFrame:
    """Remove every byte that a string of ``least`` bytes covers which also starts elsewhere.

    Texts are compared as UTF-8 bytes, null ones as empty; a string may recur in
    another document or in its own. Returns all columns of ``docs``, each row
    once, and in place of any of the same names ``kept`` (the bytes left, which
    may begin or end within a character), ``n_removed`` and ``n_spans``, the
    number of stretches cut out. Repeated rows are copies of each other, so
    nothing is left of them if they are long enough.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.struct(*docs.drop("kept", "n_removed", "n_spans").columns)
    keyed = docs.select(row.alias("row"), text.alias("text"), F.xxhash64(F.lit(1), text).alias("k1"), F.xxhash64(F.lit(2), text).alias("k2"))
    spans = repeated_spans(keyed.select(*TEXT_KEY, "text"), least, large_group)
    spans = keep(spans.groupBy(*TEXT_KEY).agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("spans")), "spans")

    @F.udf("struct<kept:binary,n_removed:long,n_spans:long>", useArrow=True)
    def cut(text, spans):
        data, kept, at, n = text.encode(), [], 0, 0
        for lo, hi in spans:
            if lo > at or not n:
                kept.append(data[at:lo])
                n += 1
            at = max(at, hi)
        kept = b"".join([*kept, data[at:]])
        return kept, len(data) - len(kept), n

    nothing = F.struct(F.encode("text", "UTF-8").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    joined = keyed.join(spans, TEXT_KEY, "left")
    done = joined.withColumn("done", F.when(F.col("spans").isNull(), nothing).otherwise(cut("text", F.coalesce("spans", F.array()))))
    return done.select("row.*", "done.*")


@F.udf(StringType(), useArrow=True)
def whole_characters(kept):
    """UTF-8 bytes as text, without the parts of characters that a cut went through."""
    return None if kept is None else bytes(kept).decode("utf-8", "ignore")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of ``documents`` without repeated strings of 200 bytes."""
    cut = cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    size = F.octet_length("kept").cast("long") + F.col("n_removed")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
