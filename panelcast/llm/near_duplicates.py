"""Near-duplicate documents by min-wise hashing, banding and exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import MinHasher, shingle_sets
from .storage import keep
from .tables import read_table

BANDS, ROWS = 32, 5


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BANDS, ROWS)
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append([])
                    sketches.append([])
                    continue
                minima = hasher.minima(shingles)
                digest = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), dtype=np.int64)
                keys.append(hasher.band_keys(minima).view(np.int64))
                sketches.append(np.concatenate([digest, hasher.sketch(minima).view(np.int64)]))
            longs = pa.list_(pa.int64())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, longs), pa.array(sketches, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "keys", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, keys array<long>, sketch array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:  # a few rows at a time: sets are as long as their texts
                part = batch.slice(at, 500)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"), width)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "shingles"])
                at += 500

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def _agreement(a: str, b: str) -> Column:
    """Estimated similarity: a bit agrees if the minima do, or else by chance half the time."""
    words = range(2, 2 + -(-BANDS * ROWS // 64))
    differ = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in words), F.lit(0))
    return 1 - 2 * differ / F.lit(float(BANDS * ROWS))


def _may_link(a: str, b: str, percent: int) -> Column:
    """False where ``a`` has too many shingles of its own to be similar enough to any document of the size of ``b``."""
    return F.col(f"{a}.common") * 100 >= (F.col(f"{b}.size") + F.col(f"{a}.own")) * percent


def _bounds(sets: DataFrame) -> DataFrame:
    """Per document ``size``, ``own`` and ``common``: its shingles, those that no other document has, and the rest.

    An id with several texts has the smallest size, nothing of its own and the
    largest rest, so that no bound rules out a link of any of them.
    """
    once = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = once.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = sets.groupBy("doc_id").agg(F.min(F.size("shingles")).alias("size"), F.max(F.size("shingles")).alias("most"), F.count("*").alias("texts"))
    sizes = sizes.join(own, "doc_id", "left").withColumn("own", F.when(F.col("texts") == 1, F.coalesce("own", F.lit(0))).otherwise(0))
    return sizes.select("doc_id", F.struct("size", "own", (F.col("most") - F.col("own")).alias("common")).alias("bounds"))


def _rivals(keys: DataFrame, group: str, percent: int) -> DataFrame:
    """Rows of ``keys`` that may link with a row of the same key and another ``group``."""
    for _ in range(2):
        facts = keys.groupBy("key").agg(F.min(group).alias("low"), F.max(group).alias("high"), F.struct(F.min("bounds.size").alias("size")).alias("least"))
        facts = keep(facts.where("low < high").select("key", "least"), "facts")
        keys = keep(keys.join(facts, "key").where(_may_link("bounds", "least", percent)).drop("least"), "rivals")
    return keys


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shared shingles that come first in each set, with rarer ones before common ones.

    ``rest`` counts the set's shingles from there on. The first one that two
    sets share thus bounds their overlap, and sets that are similar enough
    share one within the rows returned. Shingles of one set alone come before
    all others, so they need no row. The texts of an id count one by one.
    """
    each = sets.select("doc_id", F.xxhash64("shingles").alias("part"), F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    each = keep(each, "shingles")
    shared = keep(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    ranked = each.join(shared, "shingle").groupBy("doc_id", "part", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    first = ranked.select("doc_id", "size", F.size("ranked").alias("all"), F.posexplode("ranked").alias("at", "one"))
    first = first.select("doc_id", "size", F.col("one.shingle").alias("shingle"), (F.col("all") - F.col("at")).alias("rest"))
    return first.where(F.col("rest") * 100 >= F.col("size") * percent)


def _confirm(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough.

    Sizes and signatures go first; what they leave is decided on the full
    sets. The signature test passes a pair unless its estimate is five
    standard deviations too low, so it costs no link.
    """
    share = percent / 100
    slack = 5 * 2 * ((1 + share) * (1 - share) / 4 / (BANDS * ROWS)) ** 0.5
    side = lambda x: signatures.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    fits = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (_agreement("s_a", "s_b") >= share - slack)
    likely = keep(pairs.join(side("a"), "a").join(side("b"), "b").where(fits).select("a", "b").distinct(), "likely")
    both = likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared * 100 >= (F.size("x") + F.size("y") - shared) * percent).select("a", "b")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose ends lie in different components."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.toDF(end, f"group_{end}"), end, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` of their word shingles.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id that the document reaches over links,
    and the document with that id is the one to keep.

    Documents with equal sets are linked first, and one of them stands for all.
    A shared band key proposes a pair, signatures and then the full sets
    confirm it. The smallest id under a key leads it. First every document is
    compared with the leader that it shares most keys with, which joins a large
    group of copies with as many pairs as it has members; then with those of
    its leaders that still lie in other components. Last, documents that share
    a key across two components are compared, so no link is lost. Shingles that
    no other document has bound every similarity of a document from above;
    whatever can't reach the limit under a key is left out of its comparisons.
    So are pairs whose rarest shingles differ too much: copies of one text that
    were each changed a lot share only its common shingles.

    A null or wordless text has no shingles and is linked with nothing. Rows
    that share an id count as one document; a row without an id is kept and
    has no component. An empty table gives an empty result. Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signatures = keep(_signatures(docs, width), "signatures")
    nodes = signatures.where("doc_id is not null and n_shingles > 0")
    equal = [F.col("sketch")[0].alias("d0"), F.col("sketch")[1].alias("d1")]
    first = keep(nodes.groupBy(*equal).agg(F.min("doc_id").alias("first")), "first")
    copies = nodes.select("doc_id", *equal).join(first, ["d0", "d1"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    copies = keep(copies, "copies")
    keys = nodes.join(first.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = keep(keys.join(keep(common.select("key"), "common"), "key"), "members")
    sets = keep(_sets(docs.join(keep(members.select("doc_id").distinct(), "ids"), "doc_id", "left_semi"), width), "sets")
    members = _rivals(members.join(keep(_bounds(sets), "bounds"), "doc_id"), "doc_id", percent)

    leaders = keep(members.groupBy("key").agg(F.min("doc_id").alias("leader")), "leaders")
    pairs = members.join(leaders, "key").where("doc_id <> leader").groupBy(F.col("doc_id").alias("a"), F.col("leader").alias("b")).agg(F.count("*").alias("n"))
    pairs = keep(pairs, "pairs")
    closest = pairs.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    links = keep(copies.unionByName(_confirm(closest, signatures, sets, percent)), "links")
    groups = keep(connected_components(links), "groups")
    links = keep(links.unionByName(_confirm(_apart(pairs, groups), signatures, sets, percent)), "links")
    groups = keep(connected_components(links), "groups")

    placed = members.join(groups, members.doc_id == groups.node, "left")
    apart = _rivals(placed.select("key", "doc_id", "bounds", F.coalesce("component", "doc_id").alias("component")), "component", percent)
    apart = keep(apart.groupBy("doc_id", "component").agg(F.collect_set("key").alias("keys")), "apart")
    rare = keep(_rare_shingles(sets.join(apart.select("doc_id"), "doc_id", "left_semi"), percent).join(apart, "doc_id"), "rare")
    left, right = (rare.select(*[F.col(c).alias(f"{c}_{x}") for c in rare.columns], F.col("doc_id").alias(x)) for x in ("a", "b"))
    enough = F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    across = left.join(right, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("component_a") < F.col("component_b")) & enough & F.arrays_overlap("keys_a", "keys_b"))
    more = keep(_confirm(across.select("a", "b").distinct(), signatures, sets, percent), "links")
    groups = connected_components(links.unionByName(more))

    out = signatures.join(groups, signatures.doc_id == groups.node, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)
