"""Uploads into the layered store, audits of uploads, and region names, on small invented rows."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from panelcast.operators import levels, region_names, revisions

DAY = dt.date(2024, 1, 1)


def day(k):
    return DAY + dt.timedelta(days=k)


def workbook(path, header, rows):
    """A workbook of one sheet; numbers are day numbers or prices, the rest is text."""
    def cell(row, column, value):
        at = f'{"ABCDEFGH"[column]}{row}'
        return f'<c r="{at}"><v>{value}</v></c>' if isinstance(value, float) else f'<c r="{at}" t="inlineStr"><is><t>{value}</t></is></c>'

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    body = "".join(f'<row r="{r}">' + "".join(cell(r, c, v) for c, v in enumerate(row) if v is not None) + "</row>" for r, row in enumerate([header, *rows], 1))
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}"><sheets><sheet name="s" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(held.getvalue())


def store_rows(df):
    return {(r.ds, r.region, r.item): (r.price, r.batch_no) for r in df.collect()}


def test_what_uploads_changed(spark):
    panel = spark.createDataFrame([(day(0), "A", "rice", 10.0), (day(0), "B", "rice", 20.0)], "ds date, region string, item string, price double")
    cells = [(1, 0, 1, day(0), "A", 11.0), (1, 0, 2, day(0), "A", 10.0), (2, 0, 1, day(0), "A", 12.0), (2, 0, 2, day(5), "A", 1.0), (3, 0, 1, day(5), "B", 1.0), (3, 0, 2, day(0), "A", 12.0)]
    cands = spark.createDataFrame([(b, s, r, d, g, "rice", p, None) for b, s, r, d, g, p in cells], "batch_no int, sheet_idx int, row_idx int, ds date, region string, item string, price double, reason string")
    written = revisions.writes(panel, cands)
    forecasts = spark.createDataFrame([("rice", r, day(2)) for r in ("A", "B", "National", "National")], "item string, region string, last_ds date")
    found = {(r.batch_no, r.region): (r.n_corrected, r.n_new_days) for r in revisions.outdated_series(written, forecasts).collect()}
    assert found == {(2, "A"): (1, 1), (2, "National"): (1, 1), (3, "B"): (0, 1)}
    undone = {(r.batch_no, r.region, r.ds): (r.price, r.restored_price, r.change) for r in revisions.rollback(written).collect()}
    assert undone == {(2, "A", day(5)): (1.0, None, "removed"), (3, "B", day(5)): (1.0, None, "removed")}


def test_spellings_of_a_region_become_one(spark):
    rows = [(day(0), "East  Side", 1.0, 1), (day(0), "east side", 2.0, 2), (day(1), "east side", 3.0, 3), (day(0), "West", 4.0, 4), (day(0), "  ", 5.0, 5)]
    prices = spark.createDataFrame([(d, r, "rice", p, w) for d, r, p, w in rows], "ds date, region string, item string, price double, written int")
    coords = spark.createDataFrame([("EAST SIDE ", 0.0, 0.0), ("national", 0.0, 0.0)], "region string, lat double, lon double")
    names = region_names.spellings(prices, coords)
    assert {tuple(r) for r in names.collect()} == {
        ("East  Side", "east side", 1, 1, True), ("east side", "east side", 2, 1, True), ("EAST SIDE ", "east side", 0, 0, True), ("West", "West", 1, 0, False)}
    unified = {(r.ds, r.region): r.price for r in region_names.under_one_name(prices, names).collect()}
    assert unified == {(day(0), "east side"): 2.0, (day(1), "east side"): 3.0, (day(0), "West"): 4.0, (day(0), "  "): 5.0}


def test_a_lone_price_is_no_slip(spark):
    rows = [(day(0), "A", 9.0)] + [(day(k), "B", p) for k, p in enumerate([10.0, 11.0, 100.0, 12.0, 10.0])]
    panel = spark.createDataFrame([(d, r, "rice", p) for d, r, p in rows], "ds date, region string, item string, price double")
    found = {(r.region, r.ds): r.adjusted for r in levels.without_slips(panel).where(F.col("is_slip")).collect()}
    assert found == {("B", day(2)): 10.5}
