"""Helpers to compare Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def canon(v):
    """Canonical form of a cell: numbers as float, temporal values as text, arrays as tuples."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        return str(pd.Timestamp(v).tz_localize(None) if getattr(pd.Timestamp(v), "tz", None) else pd.Timestamp(v))
    return v


def rows(df: pd.DataFrame, keys: list[str]) -> list[tuple]:
    out = [tuple(canon(v) for v in r) for r in df.itertuples(index=False, name=None)]
    idx = [list(df.columns).index(k) for k in keys]

    def sort_key(r):
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx)

    return sorted(out, key=sort_key)


def _equal(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = rows(actual, keys), rows(expected, keys)
    cols = list(actual.columns)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _equal(x, y, tol), (c, dict(zip(cols, ra)), dict(zip(cols, re_)))
