"""Fitted-model jobs: batch forecasts, backtests, auto mode, serving."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS, NATIONAL
from panelcast.functions.models import MODEL_ORDER, normalized_name, resolve_model
from panelcast.operators import analytics, backtest, evaluation, forecasting, requests, series
from panelcast.operators.baselines import floor_zero
from panelcast.plans import inputs
from panelcast.session import run_dir
from panelcast.sources import forecast_store, versioned
from panelcast.sources.tables import read_table

MIN_ROWS = 90
HORIZON = 180
HOLDOUT = 30
STORE_COLUMNS = ["item", "region", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper", "last_y", "last_ds"]


def _calendar(spark, root):
    return read_table(spark, root, "event_calendar")


def _holidays(spark, root):
    return read_table(spark, root, "public_holidays")


def _eligible(series_df: DataFrame) -> DataFrame:
    n = series_df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    return n.where(F.col("n") >= MIN_ROWS)


def _with_last(fc: DataFrame, series_df: DataFrame) -> DataFrame:
    last = series.last_actual(series_df).select(*KEYS, "last_y", "last_ds")
    return fc.join(last, list(KEYS)).select(*STORE_COLUMNS)


def _status(series_df: DataFrame, out: DataFrame, model: str) -> DataFrame:
    """One row per series: ok, skipped (too short) or failed, with error."""
    n = series_df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    errs = forecasting.errors_only(out).select(*KEYS, "error")
    j = n.join(errs, list(KEYS), "left")
    status = (F.when(F.col("n") < MIN_ROWS, F.lit("skipped"))
              .when(F.col("error").isNotNull(), F.lit("failed")).otherwise(F.lit("ok")))
    err = F.when(F.col("n") < MIN_ROWS, F.lit(f"fewer than {MIN_ROWS} days")).otherwise(F.col("error"))
    return j.select(*KEYS, F.lit(model).alias("model"), status.alias("status"), err.alias("error"))


def forecast_store_run(spark: SparkSession, root: str, series_df: DataFrame, model: str, job: str,
                       holidays: bool = False) -> tuple[DataFrame, str]:
    """Fit ``model`` on every series of at least 90 days, publish the
    forecasts, a status table and a manifest. Returns (forecasts, folder)."""
    base = run_dir(spark, job)
    series_df = series_df.persist()
    plan = forecasting.plan_for(_eligible(series_df), [model], HORIZON)
    out = forecasting.run(series_df, plan, _calendar(spark, root), _holidays(spark, root) if holidays else None)
    out = out.persist()
    fc = _with_last(forecasting.forecasts_only(out), series_df)
    path = forecast_store.write_forecasts(fc, base)
    versioned.publish(_status(series_df, out, model), f"{base}/status")
    written = spark.read.schema(forecast_store.FORECAST_STORE).parquet(path)
    fp = analytics.data_fingerprint(inputs.panel(spark, root), with_content=True)
    generated = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    forecast_store.write_manifest(forecast_store.manifest_row(written, model, fp, generated), base)
    out.unpersist()
    series_df.unpersist()
    return written, base


def precompute_national_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: 180-day LightGBM forecasts of every national series,
    stored with a status table and a run manifest."""
    fc, _ = forecast_store_run(spark, root, inputs.national(spark, root), "LightGBM", "precompute")
    return fc


def forecast_all_regions(spark: SparkSession, root: str) -> DataFrame:
    """Batch job: 180-day LightGBM forecasts of every regional series."""
    fc, _ = forecast_store_run(spark, root, inputs.regional(spark, root), "LightGBM", "forecast_all_regions")
    return fc


def _fit(spark, root, series_df, model, holidays=False):
    plan = forecasting.plan_for(_eligible(series_df), [model], HORIZON)
    out = forecasting.run(series_df, plan, _calendar(spark, root), _holidays(spark, root) if holidays else None)
    return forecasting.forecasts_only(out)


def forecast_gbt_leafwise(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root, inputs.every_series(spark, root), "LightGBM")


def forecast_gbt_depthwise(spark: SparkSession, root: str) -> DataFrame:
    fc = _fit(spark, root, inputs.national(spark, root), "XGBoost")
    return fc.select("item", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_additive(spark: SparkSession, root: str) -> DataFrame:
    fc = _fit(spark, root, inputs.national(spark, root), "Prophet", holidays=True)
    return fc.select("item", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def quantile_band_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The 10% and 90% quantile models' raw one-step predictions along the
    point path of the leaf-wise model, before ordering and flooring."""
    nat = inputs.national(spark, root)
    plan = forecasting.plan_for(_eligible(nat), ["LightGBM"], HORIZON)
    out = forecasting.run(nat, plan, _calendar(spark, root), None).where(F.col("error").isNull())
    return out.select("item", "region", "step", "ds", F.col("yhat").alias("point"),
                      F.col("q_lower").alias("q10"), F.col("q_upper").alias("q90"),
                      (F.col("q_lower") > F.col("q_upper")).alias("crossed"))


def _compare(spark, root, series_df, keys_out):
    scores = backtest.backtest(series_df, MODEL_ORDER, _calendar(spark, root), _holidays(spark, root), HOLDOUT, MIN_ROWS)
    board = evaluation.leaderboard(scores, KEYS, MODEL_ORDER)
    return board.select(*keys_out, "model", "rank", "mape", "rmse", "mae", "coverage", "error")


def backtest_compare_national(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, inputs.national(spark, root), ["item", "region"])


def backtest_compare_regional(spark: SparkSession, root: str) -> DataFrame:
    return _compare(spark, root, inputs.regional(spark, root), ["item", "region"])


def backtest_single_model(spark: SparkSession, root: str) -> DataFrame:
    scores = backtest.backtest(inputs.every_series(spark, root), ["LightGBM"], _calendar(spark, root), None,
                               HOLDOUT, MIN_ROWS)
    return scores.select("item", "region", "model", "mape", "rmse", "mae", "coverage", "error")


def choose_and_forecast(spark, root, series_df: DataFrame, horizons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Auto mode for the series in ``horizons`` (keys, horizon): backtest the
    four models on 30 days, pick the lowest MAPE (ties by model order,
    'Prophet' when none scores), refit the choice on the whole series.
    The selection backtest skips the quantile models, which cannot change
    a point path or its MAPE; the refit produces the full band.
    Returns (forecasts, leaderboard)."""
    sel = series_df.join(horizons.select(*KEYS), list(KEYS), "left_semi").persist()
    scores = backtest.backtest(sel, MODEL_ORDER, _calendar(spark, root), _holidays(spark, root), HOLDOUT, MIN_ROWS,
                               bands=False)
    board = evaluation.leaderboard(scores, KEYS, MODEL_ORDER).persist()
    best = evaluation.best_model(board, KEYS, default="Prophet")
    plan = best.join(horizons, list(KEYS)).select(*KEYS, F.array("best_model").alias("models"), "horizon",
                                                  F.lit(True).alias("bands"))
    out = forecasting.run(sel, plan, _calendar(spark, root), _holidays(spark, root))
    return forecasting.forecasts_only(out), board


def auto_model_selection_national(spark: SparkSession, root: str) -> DataFrame:
    """Batch auto mode over national series; stores leaderboard, forecasts
    and a manifest."""
    nat = inputs.national(spark, root).persist()
    horizons = nat.select(*KEYS).distinct().withColumn("horizon", F.lit(HORIZON))
    fc, board = choose_and_forecast(spark, root, nat, horizons)
    fc = _with_last(fc, nat)
    base = run_dir(spark, "auto_national")
    versioned.publish(board, f"{base}/leaderboard")
    path = forecast_store.write_forecasts(fc, base)
    nat.unpersist()
    written = spark.read.schema(forecast_store.FORECAST_STORE).parquet(path)
    fp = analytics.data_fingerprint(inputs.panel(spark, root), with_content=True)
    generated = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    forecast_store.write_manifest(forecast_store.manifest_row(written, "auto", fp, generated), base)
    return written.select("item", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper", "last_y", "last_ds")


def _requested_series(spark, root, reqs: DataFrame) -> DataFrame:
    return series.requested_series(inputs.panel(spark, root), reqs)


def _valid_requests(spark, root) -> DataFrame:
    reqs = requests.distinct_requests(read_table(spark, root, "forecast_requests"))
    return requests.servable(reqs)


def auto_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    reqs = _valid_requests(spark, root).where(normalized_name(F.col("model")) == F.lit("auto"))
    ser = _requested_series(spark, root, reqs)
    horizons = reqs.groupBy("item", "region").agg(F.max("horizon").alias("horizon"))
    fc, _ = choose_and_forecast(spark, root, ser, horizons)
    got = requests.request_steps(reqs.select("request_id", "item", "region", "horizon")).join(
        fc, ["item", "region", "step"])
    return got.select("request_id", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def named_model_requests(spark: SparkSession, root: str) -> DataFrame:
    """Fit the model each request names on its series (not stored). A
    series is fitted once per model, for the longest horizon asked."""
    reqs = _valid_requests(spark, root).withColumn("resolved", resolve_model(F.col("model")))
    reqs = reqs.where(F.col("resolved").isNotNull() & (F.col("resolved") != F.lit("auto")))
    ser = _requested_series(spark, root, reqs)
    plan = reqs.groupBy("item", "region").agg(F.sort_array(F.collect_set("resolved")).alias("models"),
                                               F.max("horizon").alias("horizon"))
    plan = plan.join(_eligible(ser), list(KEYS), "left_semi")
    out = forecasting.forecasts_only(forecasting.run(ser, plan, _calendar(spark, root), _holidays(spark, root)))
    got = requests.request_steps(reqs.select("request_id", "item", "region", "horizon", F.col("resolved").alias("model")))
    got = got.join(out, ["item", "region", "model", "step"])
    return got.select("request_id", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper")


def custom_forecaster_apply(spark: SparkSession, root: str) -> DataFrame:
    """Example of a user-supplied forecaster run on every series: the mean
    of the last 28 days, with a band of 1.28 standard deviations."""

    def seasonal_mean(history: pd.DataFrame, future: pd.DataFrame) -> pd.DataFrame:
        tail = history["y"].to_numpy()[-28:]
        m, s = float(np.mean(tail)), float(np.std(tail, ddof=1)) if len(tail) > 1 else 0.0
        n = len(future)
        return pd.DataFrame({"yhat": np.full(n, m), "yhat_lower": np.full(n, max(m - 1.28 * s, 0.0)),
                             "yhat_upper": np.full(n, m + 1.28 * s)})

    out = forecasting.apply_forecaster(inputs.every_series(spark, root), seasonal_mean, HORIZON, "TrailingMean")
    return out.select("item", "region", "model", "step", "ds", "yhat", "yhat_lower", "yhat_upper", "error")


def direct_multistep_forecast(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Direct multi-step forecast: one linear model per series and horizon.

    For each h, y(t + h) is regressed on y(t) over every pair of days h
    apart in the series; the fit uses Spark's stable covariance aggregates,
    so training is one join and one grouped aggregation, with no Python.
    The forecast for T + h is a_h + b_h * y(T) with an 80% band from the
    residual variance; values are floored at 0.
    """
    nat = series.min_history(inputs.national(spark, root), MIN_ROWS).select("item", "region", "ds", "y")
    pairs = nat.select("item", "region", "ds", F.col("y").alias("x"),
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    target = nat.select("item", "region", F.col("ds").alias("tds"), F.col("y").alias("t"))
    pairs = pairs.join(target, (pairs["item"] == target["item"]) & (pairs["region"] == target["region"])
                       & (F.date_add(pairs["ds"], pairs["h"]) == target["tds"])).select(
        pairs["item"], pairs["region"], "h", "x", "t")
    fit = pairs.groupBy("item", "region", "h").agg(
        F.covar_samp("x", "t").alias("cxy"), F.var_samp("x").alias("vx"), F.var_samp("t").alias("vt"),
        F.avg("x").alias("mx"), F.avg("t").alias("mt"), F.count(F.lit(1)).alias("n"))
    b = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    fit = fit.select("item", "region", "h", "n", b.alias("b"), (F.col("mt") - b * F.col("mx")).alias("a"),
                     "cxy", "vx", "vt")
    resid_var = F.greatest(F.col("vt") - F.col("b") * F.col("cxy"), F.lit(0.0)) * (F.col("n") - 1) / F.greatest(
        F.col("n") - 2, F.lit(1))
    last = series.last_actual(nat).drop("n")
    fc = fit.join(last, ["item", "region"])
    yhat = F.col("a") + F.col("b") * F.col("last_y")
    half = F.lit(1.2815515655446004) * F.sqrt(resid_var)
    return fc.select("item", "region", F.lit("DirectOLS").alias("model"), F.col("h").cast("int").alias("step"),
                     F.date_add("last_ds", F.col("h")).alias("ds"), floor_zero(yhat).alias("yhat"),
                     floor_zero(yhat - half).alias("yhat_lower"), floor_zero(yhat + half).alias("yhat_upper"),
                     F.col("n").alias("n_train"))


def cost_pressure(panel: DataFrame) -> DataFrame:
    """Outside-driver stand-in derived from the prices themselves: per
    (region, ds), the mean over reported items of price / the item's
    long-run mean price. It moves with region-wide cost pressure (fuel,
    transport, weather shocks) that hits many items at once."""
    item_mean = panel.groupBy("item").agg(F.avg("price").alias("_m"))
    rel = panel.join(F.broadcast(item_mean), "item").select("region", "ds", (F.col("price") / F.col("_m")).alias("_r"))
    return rel.groupBy("region", "ds").agg(F.avg("_r").alias("driver"))


MOMENTS = ("syy", "sdd", "syd", "sty", "std", "stt", "my", "md", "mt")


def lead_moments(y: np.ndarray, driver: np.ndarray, horizon: int) -> list[tuple]:
    """For each h up to ``horizon``: h, the number of pairs of rows h apart, and
    the sample (co)variances and means of y, the driver and the later y."""
    out = []
    for h in range(1, min(horizon, len(y) - 1) + 1):
        n = len(y) - h
        held = np.stack([y[:-h], driver[:-h], y[h:]])
        means = held.mean(axis=1)
        held = held - means[:, None]
        s = held @ held.T / max(n - 1, 1)
        out.append((h, n, s[0, 0], s[1, 1], s[0, 1], s[2, 0], s[2, 1], s[2, 2], *means))
    return out


def driver_regression_forecast(series_df: DataFrame, drivers: DataFrame, horizon: int,
                               model: str = "DriverOLS") -> DataFrame:
    """Direct forecast y(T + h) = a_h + b_h y(T) + c_h driver(T), one fit
    per (series, h), over the days on which the region has a driver value.

    A task holds one region at a time, joins its drivers to its series by day
    and sums up the pairs of days h apart; the fits are solved in closed form.
    A degenerate driver falls back to y(T) alone."""
    days = series_df.select(*KEYS, F.unix_date("ds").alias("day"), "y")
    known = drivers.where(F.col("driver").isNotNull()).select(
        F.col("region").alias("place"), F.unix_date("ds").alias("day"), "driver")

    def sum_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        rows = rows.merge(known[["day", "driver"]], on="day").sort_values("day")
        for _, one in rows.groupby("item", dropna=False):
            y, driver = one["y"].to_numpy(), one["driver"].to_numpy()
            last = (one["item"].iloc[0], one["region"].iloc[0], one["day"].iloc[-1], y[-1], driver[-1])
            out += [(*last, *moments) for moments in lead_moments(y, driver, horizon)]
        return pd.DataFrame(out, columns=[*KEYS, "last_day", "last_y", "last_driver", "h", "n", *MOMENTS])

    s = days.groupBy("region").cogroup(known.groupBy("place")).applyInPandas(
        sum_up, "item string, region string, last_day int, last_y double, last_driver double, h int, n long, "
        + ", ".join(f"{name} double" for name in MOMENTS))
    det = F.col("syy") * F.col("sdd") - F.col("syd") * F.col("syd")
    ok = det > F.lit(1e-12) * F.col("syy") * F.col("sdd")
    b = F.when(ok, (F.col("sty") * F.col("sdd") - F.col("std") * F.col("syd")) / det).otherwise(
        F.when(F.col("syy") > 0, F.col("sty") / F.col("syy")).otherwise(F.lit(0.0)))
    c = F.when(ok, (F.col("std") * F.col("syy") - F.col("sty") * F.col("syd")) / det).otherwise(F.lit(0.0))
    s = s.select("*", b.alias("b"), c.alias("c"))
    s = s.select("*", (F.col("mt") - F.col("b") * F.col("my") - F.col("c") * F.col("md")).alias("a"),
                 (F.greatest(F.col("stt") - F.col("b") * F.col("sty") - F.col("c") * F.col("std"), F.lit(0.0))
                  * (F.col("n") - 1) / F.greatest(F.col("n") - 3, F.lit(1))).alias("rv"))
    yhat = F.col("a") + F.col("b") * F.col("last_y") + F.col("c") * F.col("last_driver")
    half = F.lit(1.2815515655446004) * F.sqrt("rv")
    return s.select(*KEYS, F.lit(model).alias("model"), F.col("h").alias("step"),
                    F.date_from_unix_date(F.col("last_day") + F.col("h")).alias("ds"), floor_zero(yhat).alias("yhat"),
                    floor_zero(yhat - half).alias("yhat_lower"), floor_zero(yhat + half).alias("yhat_upper"),
                    F.col("c").alias("driver_coef"))


def external_regressor_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Regional forecasts with an outside driver joined by day and region.

    The tables carry no weather or fuel series, so the driver is the
    regional price index derived from the panel itself; any table with the
    same (region, ds, driver) shape can be passed to
    :func:`driver_regression_forecast` instead."""
    pnl = inputs.panel(spark, root, deal_by=["region"])
    reg = series.min_history(series.regional_series(pnl), MIN_ROWS)
    return driver_regression_forecast(reg, cost_pressure(pnl), horizon)
