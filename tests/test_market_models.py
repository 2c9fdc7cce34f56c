"""New markets follow the item's other markets; outside drivers count where prices depend on them."""

import datetime as dt
import math
import random

import pytest
from panelcast.operators import driver_gain
from panelcast.schemas import EVENT_CALENDAR

START = dt.date(2021, 1, 1)
SERIES = "item string, region string, ds date, y double, is_filled boolean"


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def feasts(spark):
    """A feast that comes 11 days earlier every year, entered twice in one year."""
    rows = [("feast", dt.date(2021 + k, 8, 1) - dt.timedelta(days=11 * k), -5, 3) for k in range(5)]
    return spark.createDataFrame([*rows, rows[0]], EVENT_CALENDAR)


def season(n):
    return math.exp(0.3 * math.sin(2 * math.pi * day(n).timetuple().tm_yday / 365))


def test_drivers_help_where_prices_follow_them(spark, feasts):
    rng = random.Random(4)
    rain = [rng.uniform(0, 60) for _ in range(120)]
    rows = [("chili", region, day(n), 500 + 9 * rain[n], False) for region in ("wet", "dry", "dark") for n in range(120)]
    rows += [("chili", "short", day(n), 5.0, False) for n in range(89)]
    values = [(day(n), "wet", "rainfall_mm", None if n % 10 == 3 else rain[n]) for n in range(120)]
    values += [(day(n), "dry", "usd_rate", 15000.0) for n in range(0, 120, 2)]
    values += [(day(n), "dark", "rainfall_mm", rain[0]) for n in range(200, 210)]
    values = spark.createDataFrame(values + values[:5], "ds date, region string, driver string, value double")
    got = {r.region: r for r in driver_gain.driver_gain(spark.createDataFrame(rows, SERIES), values, feasts).collect()}
    assert set(got) == {"wet", "dry", "dark"}
    assert got["wet"].mape_with < got["wet"].mape_without / 2 and got["wet"].n_driver_days == 108
    assert got["dry"].n_driver_days == 60
    assert got["dark"].n_driver_days == 0 and got["dark"].mape_with == got["dark"].mape_without


def test_held_out_prices_do_not_enter_the_forecast(spark, feasts):
    rng = random.Random(5)
    known = [100 + rng.uniform(-5, 5) for _ in range(90)]
    rows = [("rice", f"x{k}", day(n), known[n] if n < 90 else 100.0 * k, False) for k in (1, 2) for n in range(120)]
    none = spark.createDataFrame([], "ds date, region string, driver string, value double")
    one, two = sorted(driver_gain.driver_gain(spark.createDataFrame(rows, SERIES), none, feasts).collect())
    # The same forecast f: mean |100 - f| / 100, and mean (200 - f) / 200 with f near 100.
    assert one.mape_without < 10 and two.mape_without == pytest.approx(50, abs=one.mape_without / 2 + 1e-9)
