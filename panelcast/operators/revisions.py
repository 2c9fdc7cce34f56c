"""What each upload changed, from one window over every key's writes in upload order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import NATIONAL
from panelcast.operators.cleaning import PANEL_KEY, latest_per_key


def writes(panel: DataFrame, cands: DataFrame) -> DataFrame:
    """Every price that a key ever had, with the upload that set it and its neighbours in time.

    One row per key and upload with a valid cell, and one per key of the clean
    ``panel``, whose ``batch_no`` is NULL. ``before`` is the price that the key
    had until then, ``is_last`` tells whether the price still holds. Within an
    upload the later sheet and row win. The history of all uploads takes one
    pass; no state of the store is built again.
    """
    valid = cands.where(F.col("reason").isNull())
    own = latest_per_key(valid, (*PANEL_KEY, "batch_no"), ["sheet_idx", "row_idx"], ["price"])
    both = panel.select(*PANEL_KEY, F.lit(None).cast("int").alias("batch_no"), "price").unionByName(own)
    turn = Window.partitionBy(*PANEL_KEY).orderBy(F.asc_nulls_first("batch_no"))
    return both.select("*", F.lag("price").over(turn).alias("before"), F.lead("price").over(turn).isNull().alias("is_last"))


def true_changes(written: DataFrame) -> DataFrame:
    """The writes of uploads that gave a key its first price or another one."""
    return written.where(F.col("batch_no").isNotNull() & (F.col("before").isNull() | (F.col("before") != F.col("price"))))


def rollback(written: DataFrame) -> DataFrame:
    """The prices that withdrawing an upload would restore or remove.

    Only prices that still hold can change: what a later upload has
    overwritten stays as it is.
    """
    change = F.when(F.col("before").isNull(), F.lit("removed")).otherwise(F.lit("restored"))
    return true_changes(written).where("is_last").select(
        "batch_no", *PANEL_KEY, "price", F.col("before").alias("restored_price"), change.alias("change"))


def outdated_series(written: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per upload, the stored forecasts whose price history it corrected or extended.

    ``n_corrected`` counts the prices up to the forecast's last day that the
    upload set or changed, ``n_new_days`` the later days that it was the first
    to report. A national series depends on the prices of all regions.
    """
    stored = forecasts.groupBy("item", "region").agg(F.max("last_ds").alias("last_ds"))
    # A national day is new if no region had a price before.
    first = F.first("batch_no").over(Window.partitionBy("item", "ds").orderBy(F.asc_nulls_first("batch_no")))
    changes = true_changes(written.withColumn("first", first))
    own = F.when(F.col("region") != F.lit(NATIONAL), F.struct("region", F.col("before").isNull().alias("is_new")))
    national = F.struct(F.lit(NATIONAL).alias("region"), F.col("first").eqNullSafe(F.col("batch_no")).alias("is_new"))
    touched = changes.select("batch_no", "item", "ds", F.explode(F.array(own, national)).alias("series"))
    rows = touched.select("batch_no", "item", "ds", "series.*").join(stored, ["item", "region"])
    counts = rows.groupBy("batch_no", "item", "region", "last_ds").agg(
        F.count_if(F.col("ds") <= F.col("last_ds")).alias("n_corrected"),
        F.count_distinct(F.when((F.col("ds") > F.col("last_ds")) & F.col("is_new"), F.col("ds"))).alias("n_new_days"))
    return counts.where("n_corrected > 0 or n_new_days > 0")
