"""Audits of the uploads: what each changed, which forecasts it outdated, what its withdrawal would undo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import region_names, revisions, sheets
from panelcast.plans import ingest, inputs
from panelcast.session import run_dir
from panelcast.sources.tables import read_table


def written_prices(spark: SparkSession, root: str) -> DataFrame:
    return revisions.writes(inputs.panel(spark, root), sheets.candidates(read_table(spark, root, "price_sheets")))


def stale_series_by_upload(spark: SparkSession, root: str) -> DataFrame:
    """For each upload the stored forecasts that need a new fit because of it."""
    return revisions.outdated_series(written_prices(spark, root), read_table(spark, root, "forecast_store"))


def upload_rollback_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each upload the prices that would change if it were withdrawn."""
    return revisions.rollback(written_prices(spark, root))


def unify_region_names(spark: SparkSession, root: str) -> DataFrame:
    """Find regions typed in several spellings and publish the merged store under one name each."""
    base = run_dir(spark, "region_names")
    cands = sheets.candidates(read_table(spark, root, "price_sheets"))
    merged = sheets.merge_into_store(inputs.valid_rows(spark, root), cands, keep_order=True).persist()
    names = region_names.spellings(merged, read_table(spark, root, "region_coords"))
    names.write.parquet(f"{base}/spellings")
    names = spark.read.schema(names.schema).parquet(f"{base}/spellings")
    unified = region_names.under_one_name(merged, names).withColumn("row_no", F.monotonically_increasing_id())
    ingest.publish_store(unified.select("row_no", "ds", "region", "item", "price"), f"{base}/price_store")
    merged.unpersist()
    return names
