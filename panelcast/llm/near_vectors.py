"""Links between near-equal embeddings, found with one navigable graph per shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_dir

from .components import connected_components
from .hnsw import Hnsw
from .storage import keep, load_arrays, store_arrays
from .tables import read_table

SLACK = 1e-4  # single-precision cosines within this of the limit are checked in double precision
MOST_CHECKED = 4096


def _links(graph: Hnsw, exact: np.ndarray, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a double-precision cosine of at least ``least``.

    Queries whose beam holds nothing but links are searched again with a beam
    four times as wide, until each beam reaches past its last link.
    """
    found, short, step = [], queries.astype(np.float32), graph.batch_size()
    left = np.arange(len(queries))
    while len(left):
        again = []
        for at in range(0, len(left), step):
            own = left[at : at + step]
            nodes, cosines = graph.search(short[own], min(width, len(exact)))
            near = cosines >= least - SLACK
            full = near.all(axis=1) & (width < len(exact))
            row, column = np.nonzero(near & ~full[:, None])
            found.append(np.stack([own[row], nodes[row, column]]))
            again.append(own[full])
        left, width = np.concatenate(again), width * 4
        step = max(1, step // 4)
    query, node = np.concatenate([np.empty((2, 0), dtype=np.int64), *found], axis=1)
    sure = np.concatenate([np.empty(0, dtype=bool), *(np.einsum("ij,ij->i", queries[query[a : a + 100_000]], exact[node[a : a + 100_000]]) >= least for a in range(0, len(query), 100_000))])
    return query[sure], node[sure]


def _audited_links(graph: Hnsw, exact: np.ndarray, queries: np.ndarray, least: float, audit: int, target: float) -> tuple[np.ndarray, np.ndarray]:
    """All links, with beams widened until a brute-force check finds few missing.

    The check takes queries, which come in random order, until ``audit`` of
    them have links, and averages the share found over these. Where links are
    so rare that ``MOST_CHECKED`` queries hold fewer, beams start wider.
    """
    true = np.empty(0, dtype=np.int64)
    while len(true) < min(len(queries), MOST_CHECKED) and np.count_nonzero(true) < audit:
        true = np.append(true, (queries[len(true) : len(true) + 64] @ exact.T >= least).sum(axis=1))
    linked = np.flatnonzero(true)
    width = 16 if len(linked) >= audit or len(true) == len(queries) else 128
    while True:
        query, node = _links(graph, exact, queries, least, width)
        found = np.bincount(query, minlength=len(queries))[linked]
        if not len(linked) or np.minimum(found / true[linked], 1).mean() >= target or width >= len(exact):
            return query, node
        width *= 4


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the given links, each with the smallest that it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, shards: int = 8, shard_rows: int = 250_000, audit: int = 64, target_recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reached over links, and the vector with that id is kept.

    Vectors that are null, empty, all zero, or that hold nulls or non-finite
    numbers link with nothing, nor do those without an id. Vectors link only with
    others of their length. Equal vectors are searched once. Rows that
    repeat an id are vectors of their own, which link if they are near.

    The distinct vectors are dealt by length and hash to shards of at most about
    ``shard_rows``. Each shard gets a graph, every shard's vectors are searched
    in every graph of their length, and beams widen until a brute-force audit agrees. A task
    passes on link counts and one edge per linked vector, never its pairs.
    """
    vectors = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("v"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce((F.size("v") > 0) & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = vectors.withColumns({"usable": usable, "k1": F.xxhash64(F.lit(1), "v"), "k2": F.xxhash64(F.lit(2), "v")})
    nodes = keyed.where("usable").groupBy("k1", "k2", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("members"))
    nodes = keep(nodes, "vectors")
    shards = max(shards, -(-nodes.count() // shard_rows))
    folder = f"{run_dir(vectors.sparkSession, 'llm')}/shards"

    def build(table: pa.Table) -> pa.Table:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        exact = flat.reshape(table.num_rows, -1).astype(np.float64)
        exact /= np.linalg.norm(exact, axis=1)[:, None]
        keys = table.column("k1").to_numpy()
        order = np.lexsort((table.column("k2").to_numpy(), keys))  # by hash, so in random order
        graph = Hnsw.build(exact[order].astype(np.float32))
        columns = {x: table.column(x).to_numpy()[order] for x in ("k1", "k2", "id", "members")}
        path = store_arrays(folder, exact=exact[order], **columns, **{f"layer{k}": layer for k, layer in enumerate(graph.layers)})
        return pa.table({"length": [exact.shape[1]], "path": [path]})

    dealt = nodes.withColumns({"length": F.size("v"), "shard": F.pmod("k1", F.lit(shards))})
    files = keep(dealt.groupBy("length", "shard").applyInArrow(build, "length long, path string"), "shards")
    files = sorted((row["length"], row["path"]) for row in files.collect())  # one for each shard
    pairs = [(a, b) for _, own in groupby(files, lambda x: x[0]) for a, b in product([path for _, path in own], repeat=2)]
    fields = ["k1", "k2", "links", "node", "root"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column("id").to_pylist():
                index, block = (load_arrays(path) for path in pairs[cell])
                layers = [index[f"layer{k}"] for k in range(len(index) - 5)]
                graph = Hnsw(index["exact"].astype(np.float32), layers)
                query, node = _audited_links(graph, index["exact"], block["exact"], least_cosine, audit, target_recall)
                if pairs[cell][0] == pairs[cell][1]:
                    query, node = query[query != node], node[query != node]
                linked = np.unique(query)
                links = np.bincount(query, index["members"][node], len(block["id"])).astype(np.int64)[linked]
                yield pa.RecordBatch.from_arrays([pa.array(block["k1"][linked]), pa.array(block["k2"][linked]), pa.array(links), *[pa.nulls(len(linked), pa.int64())] * 2], fields)
                ends, roots = _roots(block["id"][query], index["id"][node])
                yield pa.RecordBatch.from_arrays([*[pa.nulls(len(ends), pa.int64())] * 3, pa.array(ends), pa.array(roots)], fields)

    grid = vectors.sparkSession.range(0, len(pairs), 1, max(len(pairs), 1))
    found = keep(grid.mapInArrow(search, ", ".join(f"{x} long" for x in fields)), "found")
    groups = connected_components(found.where("node is not null").select("node", "root"))
    links = found.where("k1 is not null").groupBy("k1", "k2").agg(F.sum("links").alias("links"))
    facts = nodes.join(links, ["k1", "k2"], "left").join(groups, nodes.id == groups.node, "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("members") - 1
    facts = keep(facts.select("k1", "k2", n_links.alias("n_links"), F.coalesce("component", "id").alias("component")), "facts")
    out = keyed.join(facts.withColumn("usable", F.lit(True)), ["k1", "k2", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all ``embeddings``, whatever their labels."""
    return near_vectors(read_table(spark, root, "embeddings"))
