"""Comparison helpers for tests: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``data_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(spark_df) -> tuple[list[str], list[tuple]]:
    return spark_df.columns, [tuple(_norm_value(v) for v in r) for r in spark_df.collect()]


def assert_rows_equal(columns, got, exp_columns, expected, tol: float = 1e-9) -> None:
    assert list(columns) == list(exp_columns), (columns, exp_columns)
    got_s = sorted(got, key=_sort_key)
    exp_s = sorted(expected, key=_sort_key)
    assert len(got_s) == len(exp_s), f"row count {len(got_s)} != {len(exp_s)}"
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        for name, a, b in zip(columns, g, e):
            assert _close(a, b, tol), f"{name}: {a!r} != {b!r}\n got {g}\n exp {e}"


def assert_matches_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> int:
    """Compare a Spark frame with DuckDB's answer to ``sql``; returns the row count."""
    columns, got = rows_of(spark_df)
    res = con.execute(sql)
    exp_columns = [d[0] for d in res.description]
    expected = [tuple(_norm_value(v) for v in r) for r in res.fetchall()]
    assert_rows_equal(columns, got, exp_columns, expected, tol)
    return len(got)
