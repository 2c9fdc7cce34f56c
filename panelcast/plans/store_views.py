"""Jobs over the forecast store: serving, reports, audits and manifests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import NATIONAL
from panelcast.functions import formatting as fmt
from panelcast.functions.models import resolve_model
from panelcast.operators import analytics, evaluation, requests, series, sheets
from panelcast.operators.cleaning import on_days_of, valid_store_rows
from panelcast.plans import inputs
from panelcast.session import run_dir
from panelcast.sources import forecast_store
from panelcast.sources.tables import read_table

FORECAST_VALUES = ["item", "region", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper"]


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast rows, exact repeats once."""
    return read_table(spark, root, "forecast_store").distinct()


def current_run(manifests: DataFrame):
    """Scalar subquery: the manifest row with the highest run_id as a
    struct, or NULL when there is none."""
    return manifests.agg(F.max_by(F.struct("run_id", "model", "data_fingerprint", "last_data_date"),
                                  "run_id")).scalar()


def forecast_lookup(spark: SparkSession, root: str) -> DataFrame:
    reqs = requests.servable(requests.distinct_requests(read_table(spark, root, "forecast_requests")))
    got = requests.lookup(reqs.select("request_id", "item", "region", "horizon"), read_table(spark, root, "forecast_store"))
    return got.select("request_id", *FORECAST_VALUES)


def load_forecast_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts with the current run attached; empty if either the
    run record or the forecasts are missing."""
    run = current_run(read_table(spark, root, "run_manifests"))
    rows = stored(spark, root).select("*", run.alias("_run")).where(F.col("_run").isNotNull())
    return rows.select(*FORECAST_VALUES, "last_y", "last_ds", F.col("_run.run_id").alias("run_id"),
                       F.col("_run.model").alias("run_model"), F.col("_run.last_data_date").alias("last_data_date"))


def forecast_headlines(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    final = stored(spark, root).where(F.col("step") <= horizon).groupBy("item", "region").agg(
        F.max_by(F.struct("ds", "yhat", "yhat_lower", "yhat_upper", "last_y", "last_ds"), "step").alias("f"))
    delta = F.col("f.yhat") - F.col("f.last_y")
    change = F.when(F.col("f.last_y") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * delta / F.col("f.last_y"))
    direction = F.when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down")).otherwise(F.lit("flat"))
    return final.select(
        "item", "region", F.col("f.last_y").alias("last_y"), F.col("f.last_ds").alias("last_ds"),
        F.col("f.ds").alias("final_ds"), F.col("f.yhat").alias("final_yhat"),
        F.col("f.yhat_lower").alias("final_lower"), F.col("f.yhat_upper").alias("final_upper"),
        delta.alias("delta"), change.alias("change_pct"), direction.alias("direction"))


def report_rows(rows: DataFrame) -> DataFrame:
    return rows.select("item", "region", "step", fmt.date_text(F.col("ds")).alias("date_text"),
                       fmt.whole(F.col("yhat")).alias("forecast"), fmt.whole(F.col("yhat_lower")).alias("lower"),
                       fmt.whole(F.col("yhat_upper")).alias("upper"))


def forecast_report_table(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    return report_rows(stored(spark, root).where(F.col("step") <= horizon))


def export_csv(rows: DataFrame, path: str) -> None:
    """One headed UTF-8 CSV per (item, region), rows in date order.

    Hash-partitioning by series puts each series in exactly one task, so
    each writes one file per series folder; sorting within the partition
    orders the rows without a global sort.
    """
    out = rows.repartition("item", "region").sortWithinPartitions("item", "region", "step")
    out.select("item", "region", "date_text", "forecast", "lower", "upper").write.mode("errorifexists").partitionBy(
        "item", "region").option("header", True).option("encoding", "UTF-8").csv(path)


def export_forecast_csv(spark: SparkSession, root: str) -> DataFrame:
    rows = report_rows(stored(spark, root))
    export_csv(rows, run_dir(spark, "forecast_csv"))
    return rows


def history_forecast_overlay(spark: SparkSession, root: str) -> DataFrame:
    nat = inputs.national(spark, root)
    hist = series.series_tail(nat, 180).select(
        "item", F.lit("actual").alias("kind"), "ds", F.col("y").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    fc = stored(spark, root).where(F.col("region") == F.lit(NATIONAL)).select(
        "item", F.lit("forecast").alias("kind"), "ds", F.col("yhat").alias("value"),
        F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"))
    fc = fc.join(nat.select("item").distinct(), "item", "left_semi")
    return hist.unionByName(fc)


def current_last_actuals(panel: DataFrame) -> DataFrame:
    """Per series (regional and national): the latest actual and its day."""
    reg = panel.groupBy("item", "region").agg(F.max_by("price", "ds").alias("current_last_y"),
                                               F.max("ds").alias("current_last_ds"))
    nat = series.national_daily_mean(panel).groupBy("item").agg(
        F.max_by("y", "ds").alias("current_last_y"), F.max("ds").alias("current_last_ds"))
    return reg.where(F.col("region") != F.lit(NATIONAL)).unionByName(nat.withColumn("region", F.lit(NATIONAL)))


def forecast_with_last_actual(spark: SparkSession, root: str) -> DataFrame:
    cur = current_last_actuals(inputs.panel(spark, root))
    j = stored(spark, root).join(cur, ["item", "region"], "left")
    return j.select("item", "region", "step", "ds", "yhat", "last_ds", "current_last_y", "current_last_ds",
                    (F.col("last_ds") < F.col("current_last_ds")).alias("is_behind"))


def national_regional_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    rows = stored(spark, root)
    nat = rows.where(F.col("region") == F.lit(NATIONAL)).select("item", "ds", F.col("yhat").alias("_nat"))
    reg = rows.where(F.col("region") != F.lit(NATIONAL)).select("item", "region", "ds", "yhat")
    j = reg.join(nat, ["item", "ds"], "inner")
    m = F.avg("yhat").over(Window.partitionBy("item", "ds"))
    factor = F.when(m == 0, F.lit(1.0)).otherwise(F.col("_nat") / m)
    j = j.withColumn("factor", factor)
    return j.select("item", "region", "ds", "yhat", "factor", (F.col("yhat") * F.col("factor")).alias("reconciled"))


def forecast_manifest_build(spark: SparkSession, root: str, model: str = "LightGBM",
                            generated_at: dt.datetime = dt.datetime(2026, 3, 1, 6, 0, 0)) -> DataFrame:
    """Manifest of the store as it stands; written next to a store copy."""
    fp = analytics.data_fingerprint(inputs.panel(spark, root))
    row = forecast_store.manifest_row(stored(spark, root), model, fp, generated_at)
    path = forecast_store.write_manifest(row, run_dir(spark, "forecast_store"))
    back = spark.read.schema(forecast_store.MANIFEST).json(path)
    return back.select("model", "data_fingerprint", "last_data_date", "generated_at", "n_rows", "n_items", "n_regions")


def check_forecast_freshness(spark: SparkSession, root: str) -> DataFrame:
    run = current_run(read_table(spark, root, "run_manifests"))
    fp = analytics.data_fingerprint(inputs.panel(spark, root)).select("fingerprint", run.alias("_run"))
    return fp.select(
        F.col("_run.run_id").alias("run_id"), F.col("_run.model").alias("model"),
        F.col("_run.data_fingerprint").alias("stored_fingerprint"), F.col("fingerprint").alias("current_fingerprint"),
        F.coalesce(F.col("_run.data_fingerprint") == F.col("fingerprint"), F.lit(False)).alias("is_fresh"))


def merged_actuals(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """The prices that the store would have on ``days`` after the sheet ingest, without writing it."""
    cands = sheets.candidates(read_table(spark, root, "price_sheets"))
    return sheets.merge_into_store(on_days_of(valid_store_rows(inputs.store(spark, root)), days), on_days_of(cands, days))


def stored_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    merged = merged_actuals(spark, root, read_table(spark, root, "forecast_store"))
    actual = merged.select("item", "region", "ds", F.col("price").alias("y")).unionByName(
        series.national_daily_mean(merged).select("item", F.lit(NATIONAL).alias("region"), "ds", "y"))
    j = stored(spark, root).join(actual, ["item", "region", "ds"], "inner")
    scored = evaluation.score(j, ["item", "region", "model"])
    return scored.select("item", "region", "model", F.col("n_days").cast("long"), "mape", "rmse", "mae", "coverage")


def resolve_model_names(spark: SparkSession, root: str) -> DataFrame:
    reqs = requests.distinct_requests(read_table(spark, root, "forecast_requests"))
    resolved = resolve_model(F.col("model"))
    return reqs.select("request_id", F.col("model").alias("raw"), resolved.alias("resolved"),
                       F.when(resolved.isNull(), F.lit("unknown model")).alias("error"))


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    reqs = requests.distinct_requests(read_table(spark, root, "forecast_requests"))
    return requests.validate(reqs, inputs.valid_rows(spark, root)).select("request_id", "is_valid", "reason")
