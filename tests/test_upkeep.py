"""Stores that carry over from run to run, and parsing and band cases at the edge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.prices import parse_price_text
from panelcast.operators import  cleaning
from panelcast.operators.analytics import data_fingerprint
from panelcast.plans import ingest
from panelcast.session import SCAN_BYTES
from panelcast.sources.workbooks import date_cell


def test_a_line_break_behind_a_number_is_no_price(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(parse_price_text(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [12.0, None]


def test_dates_as_serials_and_as_text(spark):
    rows = spark.createDataFrame([("45292",), ("2024-01-01",), ("soon",)], "t string").select(date_cell(F.col("t")).alias("d")).collect()
    assert [r.d for r in rows] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None]


def test_two_uploads_add_up(spark, sf001, tmp_path):
    """The second upload holds other batches than the first; the store keeps both."""
    sheets = spark.read.parquet(f"{sf001}/price_sheets.parquet")
    cut = sheets.agg(F.max("batch_no")).first()[0]
    for name, part in (("first", sheets.where(F.col("batch_no") < cut)), ("second", sheets.where(F.col("batch_no") == cut))):
        part.write.parquet(f"{tmp_path}/{name}/price_sheets.parquet")
        spark.read.parquet(f"{sf001}/price_store.parquet").write.parquet(f"{tmp_path}/{name}/price_store.parquet")
        ingest.ingest(spark, f"{tmp_path}/{name}", f"{tmp_path}/store")
    ingest.ingest(spark, sf001, f"{tmp_path}/at_once")
    columns = ["ds", "region", "item", "price"]
    apart, at_once = (ingest.read_store(spark, f"{tmp_path}/{x}").select(columns) for x in ("store", "at_once"))
    assert apart.exceptAll(at_once).count() == 0 and at_once.exceptAll(apart).count() == 0


@pytest.mark.parametrize("chosen, then", [(None, "16m"), ("64m", "64m")])
def test_tasks_that_deal_a_large_table_read_little_each(spark, monkeypatch, chosen, then):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    before = spark.conf.get(SCAN_BYTES)
    spark.conf.unset(SCAN_BYTES) if chosen is None else spark.conf.set(SCAN_BYTES, chosen)
    try:
        dealt = cleaning.deal(spark.range(100).select(F.lit("rice").alias("item"), F.col("id").cast("string").alias("region")))
        assert dealt.count() == 100 and dealt.rdd.getNumPartitions() == 10
        assert spark.conf.get(SCAN_BYTES) == then
    finally:
        spark.conf.set(SCAN_BYTES, before)
