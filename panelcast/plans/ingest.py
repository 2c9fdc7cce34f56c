"""Upload ingest: sheets to long cells, quarantine, merge, publish."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cleaning, sheets
from panelcast.plans import inputs
from panelcast.schemas import PRICE_STORE
from panelcast.session import run_dir
from panelcast.sources import forecast_store, versioned
from panelcast.sources.tables import read_table


def unpivot_sheets(spark: SparkSession, root: str) -> DataFrame:
    cells = sheets.unpivot_cells(read_table(spark, root, "price_sheets"))
    return cells.select("sheet_row_id", "batch_no", "sheet_idx", "row_idx", "region", "ds_raw", "item", "price_text")


def normalize_sheet_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "price_sheets").select("sheet_row_id", "ds_raw")
    return raw.select("sheet_row_id", sheets.sheet_day(F.col("ds_raw")).alias("ds"),
                      sheets.had_time(F.col("ds_raw")).alias("had_time"))


def coerce_sheet_prices(spark: SparkSession, root: str) -> DataFrame:
    cells = sheets.unpivot_cells(read_table(spark, root, "price_sheets"), ids=("sheet_row_id",))
    return cells.select("sheet_row_id", "item", "price_text",
                        sheets.parse_price_text(F.col("price_text")).alias("price"))


def sheet_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return sheets.quarantine(sheets.candidates(read_table(spark, root, "price_sheets")))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    winners = sheets.sheet_winners(sheets.candidates(read_table(spark, root, "price_sheets")))
    return sheets.revisions(inputs.panel(spark, root), winners)


def ingest(spark: SparkSession, root: str, store_root: str, forecasts_root: str | None = None) -> str:
    """Merge the upload sheets of ``root`` into the price store.

    The store is the latest version under ``store_root``, so that uploads add
    up; the first ingest starts from the price store of ``root``.

    Writes the quarantine and the merged store as new versions under
    ``store_root``, then marks the forecasts under ``forecasts_root`` stale.
    The store read by others stays the previous complete version until the
    new one commits. Returns the new version's path.
    """
    cands = sheets.candidates(read_table(spark, root, "price_sheets")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        versioned.publish(sheets.quarantine(cands), f"{store_root}/quarantine")
        before = read_store(spark, store_root)
        before = inputs.store(spark, root) if before is None else before
        merged = sheets.merge_into_store(cleaning.valid_store_rows(before), cands)
        # Keys are unique in the merged table, so row_no only needs to be
        # unique; it orders nothing within one version.
        out = merged.select(F.monotonically_increasing_id().alias("row_no"), "ds", "region", "item", "price")
        path = publish_store(out, f"{store_root}/price_store")
    finally:
        cands.unpersist()
    if forecasts_root is not None:
        forecast_store.mark_stale(spark, forecasts_root, "price data ingested", path)
    return path


def publish_store(rows: DataFrame, root: str) -> str:
    """Publish a price-store version partitioned by item, so readers of a
    few items prune the rest. Rows are sorted within each task rather than
    shuffled by item, so an item holding a large share of the rows never
    lands in one task; each task writes at most one file per item."""
    return versioned.publish(rows.sortWithinPartitions("item", "region", "ds"), root, partition_by=["item"])


def read_store(spark: SparkSession, store_root: str) -> DataFrame | None:
    return versioned.read_current(spark, f"{store_root}/price_store", PRICE_STORE)


def ingest_price_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest into a fresh folder and return the published store."""
    base = run_dir(spark, "ingest")
    ingest(spark, root, base, f"{base}/forecast_store")
    return read_store(spark, base).select("ds", "region", "item", "price")


def deduplicate_price_store(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored table and publish the result as a new version."""
    base = run_dir(spark, "dedup")
    repaired = cleaning.clean_panel(cleaning.deal(inputs.store(spark, root)), keep_row_no=True)
    path = publish_store(repaired.select("row_no", "ds", "region", "item", "price"), f"{base}/price_store")
    return spark.read.schema(PRICE_STORE).parquet(path).select("ds", "region", "item", "price", "row_no")
