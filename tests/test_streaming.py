"""Streams over files the test writes: restarts neither skip nor reapply,
late and old corrections land, and the result equals the batch merge."""

import datetime as dt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from panelcast.schemas import ITEM_COLUMNS, PRICE_SHEETS
from panelcast.sources import versioned


def sheet_file(path, rows):
    """Write made-up sheet rows (batch, row, region, day, rice_medium text)."""
    recs = []
    for i, (batch, row_idx, region, day, text) in enumerate(rows):
        rec = {"sheet_row_id": batch * 1000 + row_idx, "batch_no": batch, "file_name": f"upload-{batch}.xlsx",
               "sheet_name": "2024", "sheet_idx": 0, "row_idx": row_idx, "region": region,
               "ds_raw": pd.Timestamp(day) if day else None}
        for c in ITEM_COLUMNS:
            rec[c] = text if c == "rice_medium" else None
        recs.append(rec)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()])
                        for f in PRICE_SHEETS.fields])
    pq.write_table(pa.Table.from_pylist(recs, schema=schema), path)


def test_incomplete_version_is_ignored(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.range(5)
    first = versioned.publish(df, root)
    assert versioned.current_version(root) == first
    partial = versioned.new_version_path(root)
    df.write.parquet(partial)
    (tmp_path / "t" / partial.rsplit("/", 1)[1] / "_SUCCESS").unlink()
    assert versioned.current_version(root) == first
    second = versioned.publish(df.where(F.col("id") > 2), root)
    assert versioned.current_version(root) == second
