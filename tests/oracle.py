"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a)[:19], str(b)[:19]
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and (sa[10:] in ("", " 00:00:00")) and (sb[10:] in ("", " 00:00:00"))
        return sa == sb
    return a == b


def assert_matches_sql(spark_df, sql: str, folder: str, tol: float = 1e-6, ordered: bool = False):
    """Spark result and DuckDB result hold the same rows (column names from Spark)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        g = sorted(g, key=_key)
        w = sorted(w, key=_key)
    bad = [(x, y) for x, y in zip(g, w) if not all(_same(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"
