"""Fitted forecasters on a synthetic panel built here: output contract,
determinism across partitionings and buckets, recovery of structure."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

START = dt.date(2022, 1, 1)
N_DAYS = 400


def panel(spark):
    """Made-up series: constant, strong weekly pattern with AR noise, and a
    trend with a yearly wave."""
    rng = np.random.default_rng(7)
    rows = []
    ar = 0.0
    for i in range(N_DAYS):
        d = START + dt.timedelta(days=i)
        ar = 0.6 * ar + rng.normal() * 50
        rows.append(("flat", "R1", d, 5000.0))
        rows.append(("volatile", "R1", d, 10000.0 + [0, 300, 600, 900, 600, 300, -200][i % 7] * 3 + ar))
        rows.append(("stable", "R2", d, 8000.0 + 2.0 * i + 400 * math.sin(2 * math.pi * i / 365.25) + rng.normal() * 20))
    return spark.createDataFrame(rows, "item string, region string, ds date, y double")


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([("feast", dt.date(2022, 5, 2), -30, 7), ("feast", dt.date(2023, 4, 22), -30, 7)],
                                 "event string, event_ds date, lower_window int, upper_window int")


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([("new_year", dt.date(2022, 1, 1)), ("new_year", dt.date(2023, 1, 1))],
                                 "holiday string, ds date")


def test_driver_regression_recovers_exact_relation(spark):
    """Made-up series with y(t+1) = 0.5 y(t) + 2 d(t) + 10 exactly."""
    from panelcast.plans.models import driver_regression_forecast

    rng = np.random.default_rng(3)
    d = rng.normal(size=200) * 5 + 50
    y = [100.0]
    for i in range(199):
        y.append(0.5 * y[-1] + 2 * d[i] + 10)
    days = [START + dt.timedelta(days=i) for i in range(200)]
    ser = spark.createDataFrame([("x", "R", days[i], float(y[i])) for i in range(200)],
                                "item string, region string, ds date, y double")
    drv = spark.createDataFrame([("R", days[i], float(d[i])) for i in range(200)], "region string, ds date, driver double")
    r = driver_regression_forecast(ser, drv, 3).where(F.col("step") == 1).first()
    assert r.yhat == pytest.approx(0.5 * y[-1] + 2 * d[-1] + 10, rel=1e-9)
    assert r.driver_coef == pytest.approx(2.0, rel=1e-9)
    assert r.yhat_upper - r.yhat_lower == pytest.approx(0.0, abs=1e-6)
