"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.benchmark_leaks import drop_leaks
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import KEPT_FROM, score_quality
from panelcast.llm.repeats import cut_repeats, whole_characters
from panelcast.llm.storage import keep
from panelcast.llm.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = score_quality(docs.select(*COLUMNS), read_table(spark, sf_dir, "labels"), score_column="quality_score")
    return scored.where(F.col("quality_score") >= KEPT_FROM).select(*COLUMNS)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and every document without one.

    Different texts that share an id are documents of their own. Of rows that
    repeat both, one stays; rows without an id all stay.
    """
    keyed = docs.where("doc_id is not null").select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))
    groups = near_duplicates(keyed, id_column="row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    members = keep(groups, "groups").join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    kept = keyed.join(keep(first, "first_of_copies"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.select(*COLUMNS).unionByName(docs.where("doc_id is null").select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur again.

    Characters that a cut went through are left out whole, and ``n_chars`` is
    counted anew. A document may end up empty.
    """
    text = F.when(F.col("n_removed") > 0, whole_characters(F.col("kept"))).otherwise(F.col("text"))
    return cut_repeats(docs.select(*COLUMNS)).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop_leaks(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
