"""Golden cases: small inputs built here, expected values worked out by
hand from the definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.functions.prices import parse_price_text
from panelcast.operators import analytics, cleaning, features, series, sheets

D = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]


def obs(spark, rows, cols="item string, region string, ds date, y double"):
    return spark.createDataFrame(rows, cols)


def test_price_text_parsing(spark):
    texts = ["12112", "0", "-5", "-", "12,500", "NaN", None, "15d", "inf", "1.55e4", "37450.0", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price_text(F.col("t")).alias("p"))
    got = {r.t: r.p for r in df.collect()}
    assert got["12112"] == 12112 and got["0"] == 0 and got["-5"] == -5
    assert got["1.55e4"] == 15500 and got["37450.0"] == 37450
    for bad in ["-", "12,500", "NaN", None, "15d", "inf", ""]:
        assert got[bad] is None


def test_clean_panel_invalid_later_row_never_hides_valid(spark):
    rows = [(1, D[0], "A", "x", 100.0), (2, D[0], "A", "x", float("inf")), (3, D[0], None, "x", 5.0),
            (4, D[1], "A", "x", 110.0), (5, D[1], "A", "x", 120.0), (6, D[2], "A", "x", float("nan")),
            (7, D[2], "A", "x", -1.0)]
    store = spark.createDataFrame(rows, "row_no long, ds date, region string, item string, price double")
    got = sorted((r.ds, r.price) for r in cleaning.clean_panel(store).collect())
    assert got == [(D[0], 100.0), (D[1], 120.0)]


def test_upsert_last_write_wins_and_cleaning_first(spark):
    store = spark.createDataFrame([(1, D[0], "A", "x", 100.0), (2, D[1], "A", "x", 110.0)],
                                  "row_no long, ds date, region string, item string, price double")
    sheet = spark.createDataFrame(
        [(1, 1, "f", "s", 0, 1, "A", dt.datetime(2024, 1, 1), "0"),
         (2, 1, "f", "s", 0, 2, "A", dt.datetime(2024, 1, 2), "120"),
         (3, 1, "f", "s", 0, 3, "A", dt.datetime(2024, 1, 2, 9, 30), "125"),
         (4, 1, "f", "s", 0, 4, "A", dt.datetime(2024, 1, 3), "130")],
        "sheet_row_id long, batch_no int, file_name string, sheet_name string, sheet_idx int, row_idx int, "
        "region string, ds_raw timestamp_ntz, x string")
    cells = sheets.unpivot_cells(sheet, items=["x"]).select(
        "*", sheets.sheet_day(F.col("ds_raw")).alias("ds"), parse_price_text(F.col("price_text")).alias("price"),
        sheets.rejection_reason(F.col("ds_raw"), F.col("region"), F.col("price_text")).alias("reason"))
    merged = sheets.merge_into_store(cleaning.valid_store_rows(store), cells)
    got = sorted((r.ds, r.price) for r in merged.collect())
    assert got == [(D[0], 100.0), (D[1], 125.0), (D[2], 130.0)]


def test_fill_is_linear_and_marked(spark):
    df = series.fill_daily(obs(spark, [("x", "A", D[0], 100.0), ("x", "A", D[3], 130.0)]))
    got = sorted((r.ds, r.y, r.is_filled) for r in df.collect())
    assert got == [(D[0], 100.0, False), (D[1], 110.0, True), (D[2], 120.0, True), (D[3], 130.0, False)]


def test_national_mean_before_fill(spark):
    panel = spark.createDataFrame(
        [(D[0], "A", "x", 100.0), (D[2], "A", "x", 300.0), (D[0], "B", "x", 200.0), (D[1], "B", "x", 400.0),
         (D[2], "B", "x", 500.0)], "ds date, region string, item string, price double")
    got = sorted((r.ds, r.y) for r in series.national_series(panel).collect())
    assert got == [(D[0], 150.0), (D[1], 400.0), (D[2], 400.0)]


def test_calendar_and_event_distance(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 10, 16),), (dt.date(2023, 10, 17),),
                                  (dt.date(2024, 4, 9),)], "ds date")
    cal = spark.createDataFrame([("e", dt.date(2023, 4, 22), -30, 7), ("e", dt.date(2024, 4, 10), -30, 7)],
                                "event string, event_ds date, lower_window int, upper_window int")
    from panelcast.functions.calendar import calendar_columns
    c = days.select("ds", *calendar_columns(F.col("ds"))).where(F.col("ds") == dt.date(2023, 1, 1)).first()
    assert (c.dayofweek, c.weekofyear, c.year) == (6, 52, 2023)
    got = {r.ds: r.event_distance for r in features.day_features(days, cal).collect()}
    assert got[dt.date(2023, 10, 16)] == 177
    assert got[dt.date(2023, 10, 17)] == -176
    assert got[dt.date(2024, 4, 9)] == -1


def test_decomposition_shrunken_period(spark):
    ys = [10, 20, 30, 40, 14, 24, 34, 44, 18]
    df = obs(spark, [("x", "N", D[i], float(v)) for i, v in enumerate(ys)])
    rows = sorted(analytics.seasonal_decompose(df, period=365, keys=("item",)).collect(), key=lambda r: r.ds)
    trend = [r.trend for r in rows]
    assert trend[:2] == [None, None] and trend[-1] is None
    assert trend[2:8] == pytest.approx([25, 26, 27, 28, 29, 30])
    assert [r.seasonal for r in rows] == pytest.approx([-12, -3, 6, 15, -12, -3, 6, 15, -12])
    assert all(r.residual == pytest.approx(-1) for r in rows if r.trend is not None)


def test_card_golden(spark):
    df = obs(spark, [("x", "N", D[i], v) for i, v in enumerate([100.0, 110.0, 120.0])])
    r = analytics.trend_cards(df, 3).first()
    assert r.last_y == 120 and r.change_pct == pytest.approx(20) and r.volatility_pct == pytest.approx(9.090909)


def test_snapshot_and_scale(spark):
    panel = spark.createDataFrame([(D[0], "A", "x", 100.0), (D[3], "A", "x", 130.0), (D[3], "B", "x", 200.0)],
                                  "ds date, region string, item string, price double")
    got = {r.region: r.price for r in analytics.latest_observed(panel, D[2]).collect()}
    assert got == {"A": 100.0}
    snap = spark.createDataFrame([("x", "A", 100.0), ("x", "B", 400.0), ("x", "C", 900.0), ("y", "A", 5.0), ("y", "B", 5.0)],
                                 "item string, region string, price double")
    sizes = {(r.item, r.region): r.size for r in analytics.snapshot_scale(snap).collect()}
    assert sizes[("x", "A")] == pytest.approx(10, abs=1e-8) and sizes[("x", "B")] == pytest.approx(25, abs=1e-6)
    assert sizes[("x", "C")] == pytest.approx(40, abs=1e-6) and sizes[("y", "A")] == 10


def baselines_floor(v):
    return max(v, 0.0)


def test_fingerprint_ignores_prices(spark):
    import hashlib
    panel = spark.createDataFrame([(D[0], "A", "x", 1.0), (D[3], "A", "x", 999.0)],
                                  "ds date, region string, item string, price double")
    want = hashlib.md5(b"2024-01-01 00:00:002024-01-04 00:00:0021").hexdigest()[:12]
    assert analytics.data_fingerprint(panel).first().fingerprint == want


def test_workbook_decoding_of_shared_inline_and_numeric_cells():
    """A made-up two-sheet workbook with shared strings, inline strings, a
    number, a date serial, a gap in the rows and a blank cell."""
    import io
    import zipfile

    from panelcast.sources.workbooks import decode_workbook

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="2024" sheetId="1" r:id="rId1"/>'
                                        f'<sheet name="2025" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/a.xml"/><Relationship Id="rId2" Target="/xl/worksheets/b.xml"/>'
                    '</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>region</t></si><si><t>rice</t></si><si><t>Aceh</t></si></sst>')
        zf.writestr("xl/worksheets/a.xml", f'<worksheet {ns}><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>12112</v></c></row>'
                    '<row r="4"><c r="A4" t="inlineStr"><is><t>Bali</t></is></c><c r="B4" t="inlineStr"><is><t></t></is></c></row>'
                    '</sheetData></worksheet>')
        zf.writestr("xl/worksheets/b.xml", f'<worksheet {ns}><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>region</t></is></c></row>'
                    '<row r="2"><c r="A2" t="inlineStr"><is><t>Papua</t></is></c></row></sheetData></worksheet>')
    rows = list(decode_workbook(buf.getvalue()))
    assert rows == [("2024", 0, 1, {"region": "Aceh", "rice": "12112"}), ("2024", 0, 3, {"region": "Bali", "rice": ""}),
                    ("2025", 1, 1, {"region": "Papua"})]
