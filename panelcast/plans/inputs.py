"""Shared inputs of the jobs: the clean panel and its series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast import KEYS
from panelcast.operators import cleaning, series
from panelcast.sources.tables import read_table


def store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_store")


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.valid_store_rows(store(spark, root))


def panel(spark: SparkSession, root: str, deal_by: Sequence[str] = KEYS) -> DataFrame:
    """Valid store rows, one price per (ds, region, item), last write wins.

    A large store is dealt by ``deal_by``; a job that goes on to group by region
    names that alone, and so deals the rows once."""
    return cleaning.clean_panel(cleaning.deal(store(spark, root), deal_by))


def national(spark: SparkSession, root: str) -> DataFrame:
    return series.national_series(panel(spark, root))


def regional(spark: SparkSession, root: str) -> DataFrame:
    return series.regional_series(panel(spark, root))


def every_series(spark: SparkSession, root: str) -> DataFrame:
    observed = series.all_observations(panel(spark, root))
    return series.fill_daily(cleaning.deal(observed, like=store(spark, root)))


def over_every_series(spark: SparkSession, root: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to the regional and to the national series, for steps
    that treat each series by itself. The regional ones stay where the clean
    panel was dealt to, while a union of both would be shuffled again."""
    pnl = panel(spark, root)
    return step(series.regional_series(pnl)).unionByName(step(series.national_series(pnl)))
