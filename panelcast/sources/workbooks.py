"""Distributed scan of uploaded ``.xlsx`` workbooks.

An ``.xlsx`` file is a zip of XML parts. Spark lists and reads the files
(``binaryFile``); each task decodes its own files with the standard
library, a row at a time, and emits one row per data row of every sheet: file path, sheet
name and position, row position (1 for the first row below the header)
and a map from header text to the cell's text. Only cell values are read: shared and
inline strings, numbers and booleans; styles and formulas are ignored.
Parallelism is per file, so one file is decoded by one task.

:func:`sheet_rows` then turns the scan into the wide sheet table the
ingest expects, converting the date column's serial day numbers to
timestamps.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
LAST_SERIAL = 2958465.99  # the evening of 9999-12-31

SCAN = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])


def _col_index(ref: str) -> int:
    """'C7' -> 2 (0-based column of a cell reference)."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _each(part, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML part, each dropped when the next is asked for."""
    above = []
    for event, node in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == f"{{{NS['m']}}}{tag}":
            yield node
            above[-1].clear()


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, int, dict]]:
    """(sheet name, sheet position, row position, {header: text}) rows."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        with zf.open("xl/sharedStrings.xml") as part:
            shared = [_text(si) for si in _each(part, "si")]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")):
            target = rel.get("Target").lstrip("/")
            rels[rel.get("Id")] = target if target.startswith("xl/") else f"xl/{target}"
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    for idx, sheet in enumerate(book.find("m:sheets", NS)):
        header = None
        for row in _each(zf.open(rels.get(sheet.get(REL_NS), f"xl/worksheets/sheet{idx + 1}.xml")), "row"):
            values = {}
            for c in row.findall("m:c", NS):
                kind = c.get("t")
                v = c.find("m:v", NS)
                if kind == "s" and v is not None:
                    val = shared[int(v.text)]
                elif kind == "inlineStr":
                    val = _text(c.find("m:is", NS))
                elif v is not None:
                    val = v.text or ""
                else:
                    continue
                values[_col_index(c.get("r"))] = val
            r = int(row.get("r"))
            if header is None:
                header, header_r = values, r
                continue
            yield sheet.get("name"), idx, r - header_r, {header[k]: val for k, val in values.items() if k in header}


CHUNK_ROWS = 5_000


def scan(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of every sheet of every workbook under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                for sheet_name, sheet_idx, row_idx, cells in decode_workbook(bytes(content)):
                    out.append((p, sheet_name, sheet_idx, row_idx, cells))
                    if len(out) == CHUNK_ROWS:
                        yield pd.DataFrame(out, columns=SCAN.fieldNames())
                        out = []
            yield pd.DataFrame(out, columns=SCAN.fieldNames())

    return files.mapInPandas(decode, SCAN)


def date_cell(text: F.Column) -> F.Column:
    """A date cell's wall-clock time: an Excel serial number, or a date typed as text."""
    return F.coalesce(serial_to_timestamp(text), F.try_to_timestamp(text).cast("timestamp_ntz"))


def serial_to_timestamp(text: F.Column) -> F.Column:
    """Excel serial day number (text) to a wall-clock timestamp, rounded to
    the millisecond, the precision a day fraction in a double (and Excel
    itself) carries. NULL for text that is no day number of the years 1900 to 9999."""
    days = text.try_cast("double")
    millis = F.round(F.when(days.between(0.0, LAST_SERIAL), days) * F.lit(86400.0 * 1e3)).cast("long")
    return F.timestamp_add("MILLISECOND", millis, F.lit(EXCEL_EPOCH).cast("timestamp_ntz"))


def sheet_rows(scanned: DataFrame, items: Sequence[str], region_col: str = "region",
               date_col: str = "ds_raw") -> DataFrame:
    """Wide sheet rows: positions, region, date and one text column per
    item (NULL where the cell is absent)."""
    return scanned.select(
        F.col("path").alias("file_name"), "sheet_name", "sheet_idx", "row_idx",
        F.col("cells")[region_col].alias("region"),
        date_cell(F.col("cells")[date_col]).alias("ds_raw"),
        *[F.col("cells")[c].alias(c) for c in items],
    )


def sheet_cells(scanned: DataFrame, region_col: str = "region", date_col: str = "date") -> DataFrame:
    """One row per filled item cell, with its positions, region and date.

    Every column but those of region and date is an item, so items that a
    workbook introduces come through under their own headers, and sheets of
    one upload may differ in their columns.
    """
    items = F.map_filter("cells", lambda name, _: ~name.isin(region_col, date_col))
    return scanned.select(
        F.col("path").alias("file_name"), "sheet_name", "sheet_idx", "row_idx",
        F.col("cells")[region_col].alias("region"), date_cell(F.col("cells")[date_col]).alias("ds_raw"),
        F.explode(items).alias("item", "price_text"))
