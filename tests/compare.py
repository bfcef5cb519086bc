"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, expected: pd.DataFrame, key=None, tol=1e-6):
    """Rows of ``spark_df`` equal ``expected`` up to order and float noise."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _key([r[i] for i in idx]))
        b.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        a.sort(key=_key)
        b.sort(key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"row differs:\n spark {x}\n duck  {y}"
