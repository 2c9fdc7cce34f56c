"""Cleaning the stored price table: validity and last-write-wins dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.prices import is_valid_store_row
from panelcast.session import read_in_small_tasks

PANEL_KEY = ("ds", "region", "item")
ROWS_PER_TASK = 250_000


def valid_store_rows(store: DataFrame) -> DataFrame:
    """Rows with a region and a finite price above zero, repeats kept.

    Filtering precedes deduplication, so an invalid later row never hides a
    valid earlier one. The predicate reaches the Parquet scan.
    """
    return store.where(is_valid_store_row(F.col("region"), F.col("price")))


def on_days_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``ds`` occurs in ``others``.

    Prices of other days then never leave the scan. The distinct days are
    bounded by the date span, so they may be broadcast."""
    return rows.join(F.broadcast(others.select("ds").distinct()), "ds", "left_semi")


def deal(rows: DataFrame, keys: Sequence[str] = KEYS, like: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to tasks of about ``ROWS_PER_TASK`` rows.

    A task then sorts its share, and the days that are filled in later, in
    memory however large the table is. Tables that give each core less than
    that stay as they are. ``like`` is a table of about as many rows that is
    quicker to count.
    """
    n = (rows if like is None else like).count() // ROWS_PER_TASK
    if n <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    read_in_small_tasks(rows.sparkSession)
    return rows.repartition(n, *keys)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``
    (the order must be unique within a key).

    Few keys repeat in a price table, so combining rows ahead of the shuffle
    would sort and spill nearly all of them for nothing. Rows are dealt by
    series instead and sorted by day and ``order``; a row stays if the next one
    has another key. Windows over the series that follow find the rows dealt
    and sorted as they need them.
    """
    series = [k for k in KEYS if k in key]
    rest = [k for k in key if k not in series]
    this = F.struct(*rest)
    following = F.lead(this).over(Window.partitionBy(*series).orderBy(*rest, *order))
    rows = df.select("*", following.alias("_following"))
    return rows.where(F.col("_following").isNull() | ~F.col("_following").eqNullSafe(this)).select(*key, *values)


def clean_panel(store: DataFrame, keep_row_no: bool = False) -> DataFrame:
    """Valid rows, then one price per (ds, region, item): the greatest row_no."""
    values = ["price", "row_no"] if keep_row_no else ["price"]
    out = latest_per_key(valid_store_rows(store), PANEL_KEY, ["row_no"], values)
    return out.select("ds", "region", "item", *values)
