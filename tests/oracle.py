"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        # pandas turns nullable integer columns into floats.
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        # Dates arrive as datetimes from one engine and as dates from the other.
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, sql: str, base_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Same columns, same row multiset (floats within tolerance); returns the row count."""
    expected = duckdb_result(sql, base_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: spark {x!r} vs duckdb {y!r}\n{ra}\n{re_}"
    return len(a)
