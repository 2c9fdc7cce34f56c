"""Jobs over the cleaned price panel and its filled series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import NATIONAL
from panelcast.operators import analytics, series
from panelcast.plans import inputs
from panelcast.sources.tables import read_table


def dashboard_trend_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per item: latest national price, 90-day change, volatility, points."""
    cards = analytics.trend_cards(inputs.national(spark, root), 90)
    return cards.select("item", "region", "last_y", "change_pct", "volatility_pct", "points")


def regional_trend_cards(spark: SparkSession, root: str) -> DataFrame:
    """The same card for every regional series."""
    return analytics.trend_cards(inputs.regional(spark, root), 90)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dataset_summary(inputs.panel(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_dataset_summary(inputs.valid_rows(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_price_quantiles(inputs.panel(spark, root))


def item_list(spark: SparkSession, root: str) -> DataFrame:
    return analytics.item_list(inputs.valid_rows(spark, root))


def region_list(spark: SparkSession, root: str) -> DataFrame:
    return analytics.region_list(inputs.valid_rows(spark, root))


def data_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return analytics.data_fingerprint(inputs.panel(spark, root))


def valid_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return inputs.valid_rows(spark, root).select("row_no", "ds", "region", "item", "price")


def canonical_price_order(spark: SparkSession, root: str) -> DataFrame:
    return analytics.canonical_order(inputs.panel(spark, root))


def national_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    return series.national_daily_mean(inputs.panel(spark, root))


def regional_series_filled(spark: SparkSession, root: str) -> DataFrame:
    return inputs.regional(spark, root)


def national_series_filled(spark: SparkSession, root: str) -> DataFrame:
    return inputs.national(spark, root).select("item", "region", "ds", "y", "is_filled")


def series_for_key(spark: SparkSession, root: str) -> DataFrame:
    """Filled series for the distinct (item, region) pairs users asked for.

    The requested pairs filter the clean panel before any series is built:
    regional pairs by a semi-join on (item, region), national ones by a
    semi-join on item, so only the series asked for are filled.
    """
    reqs = read_table(spark, root, "forecast_requests").where(
        F.col("item").isNotNull() & F.col("region").isNotNull()).select("item", "region").distinct()
    pnl = inputs.panel(spark, root)
    reg_pairs = reqs.where(F.col("region") != F.lit(NATIONAL))
    nat_items = reqs.where(F.col("region") == F.lit(NATIONAL)).select("item").distinct()
    regional = series.regional_series(pnl.join(reg_pairs, ["item", "region"], "left_semi"))
    national = series.national_series(pnl.join(nat_items, ["item"], "left_semi"))
    return regional.unionByName(national)


def series_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Length checks per series: forecast, backtest and card all need 90."""
    obs = series.all_observations(inputs.panel(spark, root))
    agg = obs.groupBy("item", "region").agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.count(F.lit(1)).alias("n_observed"))
    n_days = (F.datediff("last_ds", "first_ds") + 1).cast("long")
    return agg.select(
        "item", "region", "first_ds", "last_ds", n_days.alias("n_days"), "n_observed",
        (n_days >= 90).alias("can_forecast"), (n_days >= 90).alias("can_backtest"),
        (n_days >= 90).alias("can_card"))


def series_tail(spark: SparkSession, root: str) -> DataFrame:
    return series.series_tail(inputs.every_series(spark, root), 90)


def recent_history(spark: SparkSession, root: str) -> DataFrame:
    return series.recent_history(inputs.national(spark, root), 180).select("item", "ds", "y")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return series.holdout_split(inputs.national(spark, root), 30).select("item", "ds", "y", "is_test")


def asof_price_snapshot(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    return analytics.latest_observed(inputs.panel(spark, root), as_of)


def snapshot_scale(spark: SparkSession, root: str) -> DataFrame:
    snap = analytics.latest_observed(inputs.panel(spark, root))
    return analytics.snapshot_scale(snap).select("item", "region", "price", "size")


def price_map_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Located regions' latest price per item, with a relative marker size
    computed over the located rows only."""
    snap = analytics.latest_observed(inputs.panel(spark, root))
    located = analytics.geo_enrich(snap, read_table(spark, root, "region_coords"))
    return analytics.snapshot_scale(located).select("item", "region", "ds", "price", "lat", "lon", "size")


def regions_without_coords(spark: SparkSession, root: str) -> DataFrame:
    return analytics.regions_without_coords(inputs.valid_rows(spark, root), read_table(spark, root, "region_coords"))


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return analytics.seasonal_decompose(inputs.national(spark, root), 365)


def price_slip_flags(spark: SparkSession, root: str) -> DataFrame:
    """Clean-panel prices five or more times off the median of the 15
    observations around them in their series (typing slips to review)."""
    return analytics.price_slips(inputs.panel(spark, root), 7, 5.0)
