"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import io
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import run_dir
from panelcast.sources.versioned import filesystem

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts the lineage with files that outlive any executor, so a lost
    executor repeats only its own tasks. It also lets a join that follows
    shuffle both of its sides, which adaptive execution needs to split a hot
    key. The shuffles of the write are deleted with it, not only when the driver
    collects garbage, so that a job of many steps holds the disk of one.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def store_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays to a new file in the shared ``folder``, from within a task."""
    store, base = filesystem(folder)
    store.create_dir(base, recursive=True)
    name = f"arrays-{uuid.uuid4().hex}.npz"
    held = io.BytesIO()
    np.savez(held, **arrays)
    with store.open_output_stream(f"{base}/{name}", compression=None) as out:
        out.write(held.getbuffer())
    return f"{folder}/{name}"


def load_arrays(path: str) -> dict[str, np.ndarray]:
    store, at = filesystem(path)
    with store.open_input_stream(at, compression=None) as stream:
        return dict(np.load(io.BytesIO(stream.read())))


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int, parts: int = 64) -> DataFrame:
    """The first ``count`` rows of each group, with their ``rank`` from 1.

    A group is first cut down in ``parts`` pieces, so that no task sorts all of
    a hot one. ``order`` must leave no ties but between equal rows.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    piece = Window.partitionBy(*keys, "_part").orderBy(*order)
    rows = rows.withColumn("_part", part).withColumn("rank", F.row_number().over(piece)).where(F.col("rank") <= count)
    whole = Window.partitionBy(*keys).orderBy(*order)
    return rows.drop("_part").withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= count)
