"""Daily series: national means, gap filling and per-series windows.

A series is keyed by ``(item, region)``; the national series of an item
uses the region label ``National``. Every window here is partitioned by the
series key, so one task holds one series, whose size is bounded by its day
span rather than by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS, NATIONAL


def series_window(keys=KEYS):
    return Window.partitionBy(*keys).orderBy("ds")


def national_daily_mean(panel: DataFrame) -> DataFrame:
    """Per (item, ds): the unweighted mean price over the reporting regions.

    Averages observed prices only, before any gap filling, so a region that
    did not report that day does not count.
    """
    return panel.groupBy("item", "ds").agg(
        F.avg("price").alias("y"), F.count(F.lit(1)).alias("n_regions")
    )


def fill_daily(obs: DataFrame, keys=KEYS) -> DataFrame:
    """One row per day from each series' first to last observation.

    ``obs`` has ``keys``, ``ds`` and ``y`` with unique ``(keys, ds)``. A day
    between observed days a and b gets y(a) + (y(b) - y(a)) * (day - a) /
    (b - a) and ``is_filled`` true. Each observed row spawns its own gap
    days, so the work is one window pass and one generator, with no join.
    """
    w = series_window(keys)
    nxt = obs.select(
        *keys, "ds", "y",
        F.lead("ds").over(w).alias("_next_ds"),
        F.lead("y").over(w).alias("_next_y"),
    )
    gap = F.coalesce(F.datediff("_next_ds", "ds"), F.lit(1))
    exploded = nxt.select(
        *keys, "ds", "y", "_next_y", gap.alias("_gap"),
        F.explode(F.sequence(F.lit(0), gap - 1)).alias("_k"),
    )
    y = F.when(F.col("_k") == 0, F.col("y")).otherwise(
        F.col("y") + (F.col("_next_y") - F.col("y")) * F.col("_k") / F.col("_gap")
    )
    return exploded.select(
        *keys,
        F.date_add("ds", F.col("_k")).alias("ds"),
        y.alias("y"),
        (F.col("_k") > 0).alias("is_filled"),
    )


def regional_observations(panel: DataFrame) -> DataFrame:
    return panel.select("item", "region", "ds", F.col("price").alias("y"))


def national_observations(panel: DataFrame, label: str = NATIONAL) -> DataFrame:
    return national_daily_mean(panel).select("item", F.lit(label).alias("region"), "ds", "y")


def regional_series(panel: DataFrame) -> DataFrame:
    """Gap-free daily series of every (item, region) of the clean panel."""
    return fill_daily(regional_observations(panel))


def national_series(panel: DataFrame, label: str = NATIONAL) -> DataFrame:
    """Gap-free national series per item: mean first, then filling."""
    return fill_daily(national_observations(panel, label))


def all_observations(panel: DataFrame, label: str = NATIONAL) -> DataFrame:
    """Observed (not yet filled) rows of every regional and national series.

    Both halves read the same deduplicated panel, so Spark computes its
    shuffle once and reuses it. The national label is reserved: the ingest
    rejects sheet rows that use it as a region, so a clean store never
    carries it.
    """
    return regional_observations(panel).unionByName(national_observations(panel, label))


def all_series(panel: DataFrame, label: str = NATIONAL) -> DataFrame:
    """Every regional and national series, filled daily, in one plan."""
    return fill_daily(all_observations(panel, label))


def requested_series(panel: DataFrame, pairs: DataFrame, label: str = NATIONAL) -> DataFrame:
    """Filled series of the (item, region) in ``pairs``: national ones as the
    mean over reporting regions, others as the exact region."""
    pairs = pairs.select("item", "region").distinct()
    regional = panel.join(pairs.where(F.col("region") != F.lit(label)), ["item", "region"], "left_semi")
    national = panel.join(pairs.where(F.col("region") == F.lit(label)).select("item"), "item", "left_semi")
    return regional_series(regional).unionByName(national_series(national, label))


def with_position(series: DataFrame, keys=KEYS) -> DataFrame:
    """Adds ``i`` (0-based row index by ds), ``n`` (rows) and ``rn_desc``
    (1 for the last row) per series."""
    w = series_window(keys)
    wk = Window.partitionBy(*keys)
    return series.select(
        "*",
        (F.row_number().over(w) - 1).alias("i"),
        F.count(F.lit(1)).over(wk).alias("n"),
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ds"))).alias("rn_desc"),
    )


def series_tail(series: DataFrame, n_rows: int, keys=KEYS) -> DataFrame:
    """The last ``n_rows`` rows of each series (all if it is shorter)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    return series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_rows).drop("_rn")


def min_history(series: DataFrame, n_rows: int, keys=KEYS) -> DataFrame:
    """Series with at least ``n_rows`` rows; filled days count."""
    wk = Window.partitionBy(*keys)
    return series.withColumn("_n", F.count(F.lit(1)).over(wk)).where(F.col("_n") >= n_rows).drop("_n")


def recent_history(series: DataFrame, days: int, keys=KEYS) -> DataFrame:
    """Rows with ds >= the series' last day minus ``days`` days."""
    wk = Window.partitionBy(*keys)
    with_last = series.withColumn("_last", F.max("ds").over(wk))
    return with_last.where(F.col("ds") >= F.date_sub("_last", days)).drop("_last")


def holdout_split(series: DataFrame, horizon: int, keys=KEYS) -> DataFrame:
    """Adds ``is_test``: true for the last ``horizon`` rows of each series."""
    w = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    return series.withColumn("is_test", F.row_number().over(w) <= horizon)


def last_actual(series: DataFrame, keys=KEYS) -> DataFrame:
    """Per series: last value ``last_y``, last day ``last_ds``, row count ``n``."""
    return series.groupBy(*keys).agg(
        F.max_by("y", "ds").alias("last_y"),
        F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("n"),
    )
