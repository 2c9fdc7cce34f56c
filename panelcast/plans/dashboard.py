"""The dashboard as a static web page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import dashboard
from panelcast.plans import inputs
from panelcast.session import run_dir
from panelcast.sources.tables import read_table


def publish_dashboard_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish every series' price card, history and stored forecast as JSON
    pages, so that a web page needs no server; returns what was published."""
    site = run_dir(spark, "dashboard")
    dashboard.write_pages(dashboard.series_cards(inputs.panel(spark, root), read_table(spark, root, "forecast_store")), site)
    return dashboard.read_pages(spark, site)
