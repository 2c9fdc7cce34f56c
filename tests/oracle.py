"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 4):.4f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_, int_slack=0):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, int) and isinstance(b, int) and not isinstance(a, bool):
        return abs(a - b) <= int_slack
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_, int_slack) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    out = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in out]


def assert_matches(df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-6, int_slack: int = 0) -> int:
    """Assert the rows of ``df`` equal the SQL's rows as a multiset.

    ``int_slack`` admits whole numbers rounded from values both engines
    compute a hair apart (a sum in another order lands on either side of
    a half)."""
    cols = df.columns
    got = sorted(spark_rows(df), key=_sort_key)
    want = sorted(duck_rows(duck(root), sql, cols), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_, int_slack), f"mismatch:\n spark {g}\n duck  {w}"
    return len(got)
