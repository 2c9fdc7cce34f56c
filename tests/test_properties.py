"""Property tests on small made-up panels generated by Hypothesis."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import analytics, cleaning, features, series, sheets
from panelcast.functions.prices import parse_price_text

START = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None)

observed = st.lists(st.tuples(st.integers(0, 60), st.integers(1, 500)), min_size=1, max_size=25,
                    unique_by=lambda t: t[0])


def series_df(spark, pts):
    return spark.createDataFrame([("x", "R", START + dt.timedelta(days=d), float(v)) for d, v in pts],
                                 "item string, region string, ds date, y double")


@SETTINGS
@given(observed)
def test_fill_keeps_observations_and_is_gap_free(spark, pts):
    filled = sorted(series.fill_daily(series_df(spark, pts)).collect(), key=lambda r: r.ds)
    days = sorted(d for d, _ in pts)
    assert len(filled) == days[-1] - days[0] + 1
    obs = {START + dt.timedelta(days=d): float(v) for d, v in pts}
    for r in filled:
        assert (r.ds in obs) == (not r.is_filled)
        if r.ds in obs:
            assert r.y == obs[r.ds]


@SETTINGS
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=40))
def test_decomposition_components_sum_to_y(spark, ys):
    df = series_df(spark, list(enumerate(ys))).select("item", "ds", "y")
    for r in analytics.seasonal_decompose(df, period=7, keys=("item",)).collect():
        if r.trend is not None:
            assert abs(r.trend + r.seasonal + r.residual - r.y) < 1e-6


@SETTINGS
@given(st.lists(st.integers(1, 1000), min_size=40, max_size=60), st.integers(1, 30))
def test_features_ignore_future_rows(spark, ys, cut):
    full = series_df(spark, list(enumerate(ys)))
    head = series_df(spark, list(enumerate(ys[: len(ys) - cut])))
    cols = [*features.lag_columns(), *features.rolling_columns()]
    a = {r.ds: r for r in full.select("ds", *cols).collect()}
    for r in head.select("ds", *cols).collect():
        assert r.asDict() == a[r.ds].asDict()


cells = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["A", "B", "National", None]),
                           st.sampled_from(["100", "0", "-5", "12,500", "n/a", "250.5", "1e3", ""])),
                 min_size=1, max_size=12)


@SETTINGS
@given(cells)
def test_upsert_is_idempotent(spark, rows):
    store = spark.createDataFrame([(1, START, "A", "x", 90.0)], "row_no long, ds date, region string, item string, price double")
    sheet = spark.createDataFrame(
        [(i, 1, "f", "s", 0, i, region, dt.datetime(2024, 1, 1 + d), text) for i, (d, region, text) in enumerate(rows)],
        "sheet_row_id long, batch_no int, file_name string, sheet_name string, sheet_idx int, row_idx int, "
        "region string, ds_raw timestamp_ntz, x string")
    cands = sheets.unpivot_cells(sheet, items=["x"]).select(
        "*", sheets.sheet_day(F.col("ds_raw")).alias("ds"), parse_price_text(F.col("price_text")).alias("price"),
        sheets.rejection_reason(F.col("ds_raw"), F.col("region"), F.col("price_text")).alias("reason"))
    once = sheets.merge_into_store(cleaning.valid_store_rows(store), cands)
    as_store = once.select(F.monotonically_increasing_id().alias("row_no"), "ds", "region", "item", "price")
    twice = sheets.merge_into_store(cleaning.valid_store_rows(as_store), cands)
    assert sorted(once.collect()) == sorted(twice.collect())
