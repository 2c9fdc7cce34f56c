"""Dashboard pages: what a browser finds in the published files."""

import datetime as dt
import glob
import json

from panelcast.operators import dashboard
from panelcast.schemas import FORECAST_STORE

START = dt.date(2024, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_pages_hold_every_series_under_its_own_name(spark, tmp_path):
    regions = ['North/"East" =1', "007", "Łódź %41 ", "national"]
    prices = [(day(n), r, "rice", float(10 + k)) for k, r in enumerate(regions) for n in (0, 100)]
    prices += [(day(3), "007", "salt", 0.1 + 0.2)]
    panel = spark.createDataFrame(prices, "ds date, region string, item string, price double")
    step = ("rice", "007", "m", 1, day(101), 1 / 3, 0.0, 1.0, 11.0, day(100))
    stored = spark.createDataFrame([step, step], FORECAST_STORE)
    site = str(tmp_path / "site")
    dashboard.write_pages(dashboard.series_cards(panel, stored), site)

    (index_file,) = glob.glob(f"{site}/index/*.json")
    index = json.load(open(index_file))
    assert index["items"] == ["rice", "salt"]
    assert sorted(r["region"] for r in index["regions"]) == sorted([*regions, "National"])
    assert len(glob.glob(f"{site}/regions/*/*.json")) == 5
    pages = {r["region"]: json.load(open(f"{site}/{r['file']}")) for r in index["regions"]}
    assert all(page["region"] == region for region, page in pages.items())

    rice, salt = pages["007"]["items"]
    assert rice["forecast"] == [{"step": 1, "ds": str(day(101)), "yhat": 1 / 3, "lower": 0.0, "upper": 1.0}]
    assert len(rice["history"]) == 101 and rice["change_pct"] == 0.0
    assert salt == {"item": "salt", "last_y": 0.1 + 0.2, "change_pct": None, "volatility_pct": None,
                    "history": [{"ds": str(day(3)), "y": 0.1 + 0.2}], "forecast": []}
    assert dashboard.read_pages(spark, site).count() == 7


def test_gap_that_reaches_into_the_recent_days_is_filled(spark):
    panel = spark.createDataFrame([(day(n), "A", "rice", float(n + 1)) for n in (0, 50, 250)],
                                  "ds date, region string, item string, price double")
    rows = dashboard.series_cards(panel, spark.createDataFrame([], FORECAST_STORE)).collect()
    assert [r.region for r in sorted(rows)] == ["A", "National"]
    for row in rows:
        assert [p.ds for p in row.history] == [day(n) for n in range(71, 251)]
        assert all(abs(p.y - (p.ds - START).days - 1) < 1e-9 for p in row.history)


def test_no_prices_give_an_empty_index(spark, tmp_path):
    panel = spark.createDataFrame([], "ds date, region string, item string, price double")
    site = str(tmp_path / "site")
    dashboard.write_pages(dashboard.series_cards(panel, spark.createDataFrame([], FORECAST_STORE)), site)
    (index_file,) = glob.glob(f"{site}/index/*.json")
    assert json.load(open(index_file)) == {"items": [], "regions": []}
    assert dashboard.read_pages(spark, site).count() == 0
