"""Workbooks are decoded a row at a time, whatever their length."""

import io
import tracemalloc
import zipfile

from panelcast.sources.workbooks import decode_workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def test_a_long_sheet_is_never_held_whole():
    cells = "".join(f'<c r="{chr(65 + k)}{{0}}"><v>{{0}}</v></c>' for k in range(26))
    rows = "".join(f'<row r="{r}">{cells.format(r)}</row>' for r in range(1, 3002))
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {MAIN}><sheets><sheet name="2025" sheetId="1"/></sheets></workbook>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    tracemalloc.start()
    try:
        n = sum(1 for _ in decode_workbook(held.getvalue()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 3000 and peak < 3_000_000
