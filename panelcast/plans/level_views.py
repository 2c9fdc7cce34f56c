"""Views of price levels and of the batch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import levels
from panelcast.plans import inputs
from panelcast.sources.tables import read_table


def event_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """How national prices move around each recurring event."""
    return levels.event_profile(inputs.national(spark, root), read_table(spark, root, "event_calendar"))


def regional_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Where food is dear or cheap: monthly price level of each region and item against the nation."""
    return levels.regional_index(inputs.panel(spark, root))


def slip_adjusted_national_mean(spark: SparkSession, root: str) -> DataFrame:
    """National daily mean without typing slips, and what they did to it."""
    return levels.adjusted_national_mean(inputs.panel(spark, root))


def forecast_run_status(spark: SparkSession, root: str) -> DataFrame:
    """How each batch forecast run went, by series."""
    return levels.run_status(read_table(spark, root, "forecast_status"))
