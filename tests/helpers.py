"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["rx_obs", "rx_obs_test", "fleet_obs", "holdout_scores", "log_scores", "saved_codes", "saved_features"]
REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if isinstance(x, float) and not math.isinf(x):
            x = float(f"{x:.9e}")
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def rows(df: pd.DataFrame) -> list[tuple]:
    """Order-free form of a result: sorted normalised tuples."""
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=_sort_key)


def same_value(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return x == y


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows(got), rows(expected)
    diffs = [(x, y) for x, y in zip(a, b) if not all(same_value(u, v) for u, v in zip(x, y))]
    assert not diffs, diffs[:3]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of a data folder as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con
