"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_on(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            if math.isinf(v) or not v.is_integer():
                return ("n", f"{v:.9g}")
            return ("n", f"{int(v):+021d}")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", "" if v is None else str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-7) -> None:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in rel_.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n sql   {w}"
