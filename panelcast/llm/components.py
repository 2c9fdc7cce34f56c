"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import keep


def _mark(edges: DataFrame) -> tuple[int, object]:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``edges`` has two columns of node ids, in any order and with repeats;
    rows with a null or with the same node twice count for nothing. Returns
    ``node, component`` for every node except the smallest of each component,
    so callers use the node itself where a left join finds no row.

    A large-star step moves each node's larger neighbours to the smallest
    node around it, a small-star step its smaller ones. They alternate until
    every edge points straight at a component's smallest node. A hub's edges
    are joined with a stored table, so that adaptive execution can split them
    over many tasks; no node's neighbours are ever gathered in one place.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b))
    edges = keep(edges.distinct(), "edges")
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        smallest = keep(smallest.select(F.col("u").alias("v"), F.least("u", "m").alias("m")), "smallest")
        large = edges.join(smallest, "v").select("u", F.col("m").alias("v"))
        small = large.withColumn("m", F.min("v").over(Window.partitionBy("u")))
        pairs = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = keep(small.select(F.inline(pairs)).where("u != v").distinct(), "edges")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
