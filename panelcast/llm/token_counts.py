"""Token counts of documents by a broadcast table of frequent pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashtable import HashTable
from .pretokens import PreTokenCache, worker_cache
from .storage import keep
from .tables import read_table
from .textbuffers import hash_words, text_blocks

SUMMARY = "units array<binary>, counts array<long>"


def _frequent(units: pd.Series, top: int) -> pd.DataFrame:
    """The ``top`` most frequent units as one row; ties go by the bytes."""
    units = units.reset_index().set_axis(["unit", "n"], axis=1).sort_values(["n", "unit"], ascending=[False, True])[:top]
    return pd.DataFrame({"units": [units["unit"].tolist()], "counts": [units["n"].tolist()]})


def frequent_pretokens(docs: DataFrame, tokenizer_path: str, top: int) -> list[bytes]:
    """Up to ``top`` frequent pre-tokens of all texts.

    Each task sums up its own texts in one row of bounded size. Those rows are
    merged in groups, so that neither pre-tokens nor one row for every task
    reach the driver.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(tokenizer_path)
        hashes, counts, names = np.empty(0, np.uint64), np.empty(0, np.int64), {}
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                starts, ends, _ = cache.spans(data, offsets)
                new, first, n = np.unique(hash_words(data, starts, ends), return_index=True, return_counts=True)
                often = (n > 1) & (ends[first] - starts[first] <= 64)
                new, first, n = new[often], first[often], n[often]
                hashes, place = np.unique(np.concatenate([hashes, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(hashes)).astype(np.int64)
                if len(hashes) > 4 * top:
                    best = np.sort(np.argpartition(counts, -2 * top)[-2 * top :])
                    hashes, counts = hashes[best], counts[best]
                    held = set(hashes.tolist())
                    names = {k: v for k, v in names.items() if k in held}
                for k, s, e in zip(new.tolist(), starts[first].tolist(), ends[first].tolist()):
                    if k not in names:
                        names[k] = data[s:e].tobytes()
        if len(hashes):
            found = pd.Series(counts, index=[names.get(k, b"") for k in hashes.tolist()])
            yield pa.RecordBatch.from_pandas(_frequent(found[found.index != b""], top), schema=pa.schema([("units", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = pd.concat([pd.Series(list(n), index=list(u), dtype="int64") for u, n in zip(rows["units"], rows["counts"])])
        return _frequent(pairs.groupby(level=0).sum(), top)

    tasks = keep(docs.select("text").mapInArrow(summarise, SUMMARY), "summaries").withColumn("part", F.pmod(F.xxhash64("units"), F.lit(16)))
    rows = tasks.groupBy("part").applyInPandas(merge, SUMMARY).toPandas()
    return list(merge(rows)["units"][0]) if len(rows) else []


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, table_entries: int = 1 << 15, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without special begin or end tokens.

    Returns one row per input row: ``doc_id, n_bytes, n_tokens, over_limit``,
    the last telling whether ``n_tokens`` exceeds ``limit``. A null text counts
    as empty and has no tokens. Ids are passed on as they are, null and
    repeated ones too; other columns of ``docs`` are ignored.

    The lengths of up to ``table_entries`` frequent pre-tokens are broadcast,
    which bounds the broadcast whatever the corpus. Rarer pre-tokens are
    encoded where they occur and remembered by the Python worker. The table
    only saves time: the counts are the tokenizer's own in either case.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    units = frequent_pretokens(docs, tokenizer_path, table_entries)
    data = np.frombuffer(b"".join(units), dtype=np.uint8)
    ends = np.cumsum([len(u) for u in units], dtype=np.int64)
    hashes = hash_words(data, np.concatenate([[0], ends])[:-1].astype(np.int64), ends)
    cache = PreTokenCache(tokenizer_path)
    lengths = cache.lengths(cache.entries(data, np.concatenate([[0], ends])[:-1].astype(np.int64), ends, hashes))
    table = HashTable()
    table.add(hashes, lengths.astype(np.int32))
    shared = docs.sparkSession.sparkContext.broadcast((table.keys, table.values))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = HashTable()
        frequent.keys, frequent.values = shared.value
        cache = worker_cache(tokenizer_path)
        for batch in batches:
            n_bytes, n_tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for _, _, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first = cache.spans(data, offsets)
                hashes = hash_words(data, starts, ends)
                lengths = frequent.find(hashes)
                rare = np.flatnonzero(lengths < 0)
                lengths[rare] = cache.lengths(cache.entries(data, starts[rare], ends[rare], hashes[rare]))
                before = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                n_tokens.append(np.diff(before[first]))
                n_bytes.append(np.diff(offsets))
            columns = [batch.column("doc_id"), pa.array(np.concatenate(n_bytes)), pa.array(np.concatenate(n_tokens))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of ``documents`` with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
