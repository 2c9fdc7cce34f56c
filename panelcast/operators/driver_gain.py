"""Whether outside drivers, such as weather or fuel prices, help to forecast a series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import KEYS

DRIVERS = ("rainfall_mm", "fuel_price", "usd_rate")
MEMORY_DAYS = 365  # a day this old counts half in the fit
GAP_WEIGHT = 0.1  # a filled day against an observed one
RECENT_DAYS = 7  # the forecast starts from the level of these last days


def daily_drivers(values: DataFrame, drivers: Sequence[str] = DRIVERS) -> DataFrame:
    """Per (region, ds): the ``drivers`` as an array, null where a value is
    missing, for days with any value. Repeated rows count once."""
    held = values.where(F.col("value").isNotNull() & F.col("driver").isin(*drivers))
    each = [F.max(F.when(F.col("driver") == name, F.col("value"))) for name in drivers]
    return held.groupBy("region", "ds").agg(F.array(*each).alias("drivers"))


def event_closeness(calendar: DataFrame) -> DataFrame:
    """Per day inside any event's window: each event's closeness, from 1 on
    its day down to 0 beyond its window."""
    days = calendar.select("*", F.explode(F.sequence("lower_window", "upper_window")).alias("offset"))
    reach = 1 + F.abs(F.when(F.col("offset") < 0, F.col("lower_window")).otherwise(F.col("upper_window")))
    near = days.select("event", F.expr("date_add(event_ds, offset)").alias("ds"), (1 - F.abs("offset") / reach).alias("near"))
    per_event = near.groupBy("ds", "event").agg(F.max("near").alias("near"))
    return per_event.groupBy("ds").agg(F.map_from_entries(F.collect_list(F.struct("event", "near"))).alias("events"))


def date_columns(t: np.ndarray, events: Sequence, n_train: int) -> np.ndarray:
    """Trend, weekday and event columns of the days ``t``; the time of the year once a full year is known."""
    columns = [(t - t[0]) / 365.25, *(t % 7 == k for k in range(6))]
    if n_train > 365:
        angle = 2 * np.pi * t / 365.25
        columns += [f(k * angle) for k in (1, 2) for f in (np.sin, np.cos)]
    near: dict[str, np.ndarray] = {}
    for i, of_day in enumerate(events):
        for name, value in dict(of_day).items() if of_day is not None else ():
            near.setdefault(name, np.zeros(len(t)))[i] = value
    return np.column_stack(columns + [near[name] for name in sorted(near)]).astype(float)


def driver_columns(values: np.ndarray) -> np.ndarray:
    """Three columns per driver: its value on days that have one, the last
    value on days that lack it, and which days lack it. The days without a
    value thus blur nothing that the others show."""
    columns = []
    for value in values.T:
        known = np.isfinite(value)
        if known.any():
            carried = pd.Series(np.where(known, value, np.nan)).ffill().bfill().to_numpy()
            carried = carried - value[known].mean()
            columns += [carried * known, carried * ~known, ~known]
    return np.column_stack(columns).astype(float)


def held_out_error(y: np.ndarray, columns: np.ndarray, weights: np.ndarray, horizon: int) -> float:
    """MAPE over the last ``horizon`` days of a ridge regression on the days before."""
    n = len(y) - horizon
    w = weights[:n] / weights[:n].mean()
    mean, level = np.average(columns[:n], axis=0, weights=w), np.average(y[:n], weights=w)
    centred = columns - mean
    scale = np.sqrt(np.average(centred[:n] ** 2, axis=0, weights=w))
    centred = centred[:, scale > 1e-9] / scale[scale > 1e-9]
    root = np.sqrt(w)[:, None]
    design = centred[:n] * root
    squares = design.T @ design + np.eye(centred.shape[1])
    fitted = level + centred @ np.linalg.solve(squares, design.T @ ((y[:n] - level) * root[:, 0]))
    recent = slice(n - RECENT_DAYS, n)
    fitted += np.average(y[recent] - fitted[recent], weights=w[recent])
    return float(100 * np.mean(np.abs((y[n:] - np.maximum(fitted[n:], 0)) / y[n:])))


def driver_gain(series: DataFrame, values: DataFrame, calendar: DataFrame, horizon: int = 30, min_days: int = 90,
                drivers: Sequence[str] = DRIVERS) -> DataFrame:
    """Per filled series of at least ``min_days`` days: the error of the last
    ``horizon`` days forecast without and with the region's drivers.

    Drivers of held-out days count as known, prices don't. Without any driver
    value on the series' days both errors are equal. A task holds one region at
    a time: its drivers once, and the days of each of its items.
    """
    days = series.join(F.broadcast(event_closeness(calendar)), "ds", "left")
    days = days.select(*KEYS, F.unix_date("ds").alias("day"), "y", "is_filled", "events")
    by_day = daily_drivers(values, drivers).select("region", F.unix_date("ds").alias("day"), "drivers")

    def compare(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = pd.DataFrame(np.array(known["drivers"].tolist(), dtype=float).reshape(-1, len(drivers)), index=known["day"])
        out = []
        for _, one in rows.groupby("item", dropna=False):
            if len(one) < min_days:
                continue
            one = one.sort_values("day")
            y, t, age = one["y"].to_numpy(), one["day"].to_numpy(), np.arange(len(one))[::-1]
            weights = 0.5 ** (age / MEMORY_DAYS) * np.where(one["is_filled"], GAP_WEIGHT, 1.0)
            dates = date_columns(t, one["events"], len(one) - horizon)
            without = with_drivers = held_out_error(y, dates, weights, horizon)
            held = known.reindex(t).to_numpy()
            if np.isfinite(held).any():
                with_drivers = held_out_error(y, np.hstack([dates, driver_columns(held)]), weights, horizon)
            out.append((one["item"].iloc[0], one["region"].iloc[0], without, with_drivers, int(np.isin(t, known.index).sum())))
        return pd.DataFrame(out, columns=["item", "region", "mape_without", "mape_with", "n_driver_days"])

    return days.groupBy("region").cogroup(by_day.groupBy("region")).applyInPandas(
        compare, "item string, region string, mape_without double, mape_with double, n_driver_days long")
