"""Compare a Spark job's result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("stations", "monitors", "reading_feed", "export_files", "export_lines")


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    import datetime as dt
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, expected: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(expected, cols), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y and not _close(x, y, tol):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, (float, int)) and not isinstance(q, bool):
            if abs(p - q) > tol * max(1.0, abs(q)):
                return False
        elif p != q:
            return False
    return True
