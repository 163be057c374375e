"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import numbers
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["registrations", "gym_logins", "envelopes", "date_lookup", "flow_nodes", "flow_history",
          "daily_flow", "node_links", "graph_paths", "node_status", "metric_readings", "node_rules"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Number):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _missing(x) -> bool:
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "tolist"):
        return False
    return bool(pd.isna(x))


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _missing(x) else x, digits) for x in rec))
    return sorted(out, key=_sort_key)


def assert_same(spark_df, root: str, sql: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame equals the DuckDB query as a bag of rows."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
    return len(a)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y
