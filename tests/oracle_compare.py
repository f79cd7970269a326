"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "positions", "positions_alt", "segment_map", "segment_map_alt", "bad_segments",
    "spatial_measures", "elevation_cells", "ssvid_watchlist", "raw_history", "segment_map_history",
]


def duckdb_result(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 5)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-5, abs_=1e-8):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] if not hasattr(a, "hour") or not hasattr(b, "hour") else a == b
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf[cols]
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def compare(df, sql: str, sf_dir: str) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols, got = rows_of_spark(df)
    exp_pdf = duckdb_result(sql, sf_dir)
    missing = [c for c in cols if c not in exp_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    exp = rows_of_pandas(exp_pdf, cols)
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    bad = 0
    for g, e in zip(got_s, exp_s):
        if not _close(g, e):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark {g}\n  duck  {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
