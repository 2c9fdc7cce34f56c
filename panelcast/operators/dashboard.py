"""What a dashboard shows of each series, and its publication as JSON pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import KEYS, NATIONAL
from panelcast.operators.series import fill_daily, national_observations, regional_observations, series_window

CARD = """item string, last_y double, change_pct double, volatility_pct double,
    history array<struct<ds: date, y: double>>,
    forecast array<struct<step: int, ds: date, yhat: double, lower: double, upper: double>>"""
PAGE = f"region string, items array<struct<{CARD}>>"


def recent_observations(panel: DataFrame, days: int) -> DataFrame:
    """Observed rows that the last ``days`` days of each filled series depend
    on, with the length ``n_days`` of the whole series.

    That includes the last observation before those days, since a gap may
    reach into them. National series are always means over the regions.
    """
    obs = regional_observations(panel).where(F.col("region") != NATIONAL).unionByName(national_observations(panel))
    whole = Window.partitionBy(*KEYS)
    obs = obs.select("*", F.lead("ds").over(series_window()).alias("next_ds"), F.min("ds").over(whole).alias("first_ds"),
                     F.max("ds").over(whole).alias("last_ds"))
    needed = F.coalesce("next_ds", "last_ds") > F.date_sub("last_ds", days)
    return obs.where(needed).select(*KEYS, "ds", "y", "last_ds", (F.datediff("last_ds", "first_ds") + 1).alias("n_days"))


def series_cards(panel: DataFrame, forecasts: DataFrame, history_days: int = 180, card_days: int = 90) -> DataFrame:
    """One row per series: price card, recent history and stored forecast.

    Change and volatility cover the last ``card_days`` days and are null for
    shorter series. The arrays hold at most ``history_days`` days and the
    steps stored for one series.
    """
    days = fill_daily(recent_observations(panel, history_days), (*KEYS, "last_ds", "n_days"))
    days = days.where(F.col("ds") > F.date_sub("last_ds", history_days))
    in_card = (F.col("n_days") >= card_days) & (F.col("ds") > F.date_sub("last_ds", card_days))
    y = F.when(in_card, F.col("y"))
    first, last = F.min_by(y, F.when(in_card, F.col("ds"))), F.max_by("y", "ds")
    cards = days.groupBy(*KEYS).agg(
        last.alias("last_y"), (100.0 * (last - first) / first).alias("change_pct"),
        (100.0 * F.stddev_samp(y) / F.avg(y)).alias("volatility_pct"),
        F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("history"))
    step = F.struct("step", "ds", "yhat", F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"))
    paths = forecasts.distinct().groupBy(*KEYS).agg(F.sort_array(F.collect_list(step)).alias("forecast"))
    out = cards.join(paths, list(KEYS), "left")
    nothing = F.array().cast("array<struct<step: int, ds: date, yhat: double, lower: double, upper: double>>")
    return out.withColumn("forecast", F.coalesce("forecast", nothing))


def write_pages(cards: DataFrame, site: str) -> None:
    """Write ``regions/``, one JSON file per region with all its items, and
    ``index/``, one JSON file that lists the items and each region's file.

    A page holds the columns of a price workbook for one region, which a
    browser loads at once. Folders carry a hash of the region, as names may
    hold characters that paths can't; the names themselves stand in the files.
    """
    item = F.struct("item", "last_y", "change_pct", "volatility_pct", "history", "forecast")
    pages = cards.groupBy("region").agg(F.sort_array(F.collect_list(item)).alias("items"))
    pages.withColumn("page", F.md5("region")).write.partitionBy("page").option("ignoreNullFields", False).json(f"{site}/regions")

    names = cards.sparkSession.read.schema("region string, items array<struct<item: string>>").json(f"{site}/regions")
    place = F.concat(F.lit("regions/"), F.substring_index("_metadata.file_path", "/regions/", -1))
    regions = names.select("region", place.alias("file"), F.col("items.item").alias("items"))
    index = regions.agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                        F.sort_array(F.collect_list(F.struct("region", "file"))).alias("regions"))
    index.coalesce(1).write.json(f"{site}/index")


def read_pages(spark: SparkSession, site: str) -> DataFrame:
    """The published cards, one row per series."""
    pages = spark.read.schema(PAGE).json(f"{site}/regions")
    return pages.select("region", F.inline("items")).select(
        "item", "region", "last_y", "change_pct", "volatility_pct", "history", "forecast")
