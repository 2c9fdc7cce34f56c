"""Upload sheets: wide rows to long candidates, rejection reasons, merge.

Every non-null item cell of a sheet row is a candidate price for
(ds, region, item). Candidates are either valid or carry the first reason
they were rejected; valid ones then compete with the stored prices under a
total write order, so the merge is deterministic and idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import NATIONAL
from panelcast.functions.prices import INF, PLAIN_NUMBER, parse_price_text
from panelcast.operators.cleaning import deal, latest_per_key
from panelcast.schemas import ITEM_COLUMNS

SHEET_IDS = ("sheet_row_id", "batch_no", "file_name", "sheet_idx", "row_idx", "region", "ds_raw")

# Rejection reasons, in the order they are tested.
REASONS = ("null_date", "null_region", "national_label", "unparseable", "not_finite", "not_positive")


def unpivot_cells(sheets: DataFrame, items: Sequence[str] = ITEM_COLUMNS, ids: Sequence[str] = SHEET_IDS) -> DataFrame:
    """One row per sheet row and non-null item cell, text unchanged.

    ``unpivot`` is a narrow Expand: no shuffle, one pass over the sheets.
    """
    present = [c for c in ids if c in sheets.columns]
    long = sheets.unpivot(list(present), list(items), "item", "price_text")
    return long.where(F.col("price_text").isNotNull())


def sheet_day(ds_raw) -> F.Column:
    """The calendar day of a wall-clock timestamp, with no zone shift."""
    return F.to_date(ds_raw)


def had_time(ds_raw) -> F.Column:
    return F.when(ds_raw.isNotNull(), ds_raw != F.to_date(ds_raw).cast("timestamp_ntz"))


def rejection_reason(ds_raw, region, text) -> F.Column:
    """The first reason a candidate cell is rejected, or NULL if valid."""
    value = parse_price_text(text)
    return (
        F.when(ds_raw.isNull(), F.lit("null_date"))
        .when(region.isNull(), F.lit("null_region"))
        .when(region == F.lit(NATIONAL), F.lit("national_label"))
        .when(~text.rlike(PLAIN_NUMBER) | value.isNull(), F.lit("unparseable"))
        .when((value == F.lit(INF)) | (value == F.lit(-INF)), F.lit("not_finite"))
        .when(value <= F.lit(0.0), F.lit("not_positive"))
    )


def candidates(sheets: DataFrame) -> DataFrame:
    """Candidates of wide sheet rows."""
    return judged_cells(unpivot_cells(sheets))


def judged_cells(cells: DataFrame) -> DataFrame:
    """Long cells with their day, parsed price and rejection reason."""
    return cells.select(
        "*",
        sheet_day(F.col("ds_raw")).alias("ds"),
        parse_price_text(F.col("price_text")).alias("price"),
        rejection_reason(F.col("ds_raw"), F.col("region"), F.col("price_text")).alias("reason"),
    )


def quarantine(cands: DataFrame) -> DataFrame:
    return cands.where(F.col("reason").isNotNull()).select(
        "sheet_row_id", "item", "file_name", "row_idx", "price_text", "reason")


def sheet_winners(cands: DataFrame) -> DataFrame:
    """Per (ds, region, item): the valid cell latest in upload order
    (batch_no, sheet_idx, row_idx)."""
    valid = cands.where(F.col("reason").isNull())
    return latest_per_key(valid, ("ds", "region", "item"), ["batch_no", "sheet_idx", "row_idx"], ["price", "batch_no"])


def write_order_of_store() -> F.Column:
    """Write order of a stored row: before every sheet cell, by row_no."""
    return F.struct(F.lit(0).alias("src"), F.col("row_no").cast("long").alias("a"),
                    F.lit(0).alias("b"), F.lit(0).alias("c"))


def write_order_of_sheet() -> F.Column:
    return F.struct(F.lit(1).alias("src"), F.col("batch_no").cast("long").alias("a"),
                    F.col("sheet_idx").alias("b"), F.col("row_idx").alias("c"))


def merge_into_store(valid_store: DataFrame, cands: DataFrame, keep_order: bool = False) -> DataFrame:
    """Last write wins per (ds, region, item) across store and sheets.

    Both inputs must already be valid-only, so an invalid newer value never
    replaces a valid older one. Sheet cells beat stored rows; among sheets
    the greater (batch_no, sheet_idx, row_idx) wins; among stored rows the
    greater row_no. One pass over each series does it all.
    With ``keep_order``, the column ``written`` tells when a price was written.
    """
    store_side = valid_store.select("ds", "region", "item", "price", write_order_of_store().alias("_order"))
    sheet_side = cands.where(F.col("reason").isNull()).select(
        "ds", "region", "item", "price", write_order_of_sheet().alias("_order"))
    both = deal(store_side.unionByName(sheet_side), like=valid_store)
    if keep_order:
        both = both.withColumn("written", F.col("_order"))
    return latest_per_key(both, ("ds", "region", "item"), ["_order"], ["price", "written"] if keep_order else ["price"])


def revisions(old_panel: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys the sheets add or change: old and new price and the batch."""
    old = old_panel.select("ds", "region", "item", F.col("price").alias("old_price"))
    j = winners.join(old, ["ds", "region", "item"], "left")
    changed = j.where(F.col("old_price").isNull() | (F.col("old_price") != F.col("price")))
    return changed.select(
        "ds", "region", "item", "old_price", F.col("price").alias("new_price"),
        F.when(F.col("old_price").isNull(), F.lit("added")).otherwise(F.lit("revised")).alias("change"),
        "batch_no",
    )
