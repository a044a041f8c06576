"""Comparison of result tables from Spark and DuckDB."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, cols=None):
    cols = cols or list(expected.columns)
    assert list(got.columns)[:len(cols)] == cols or set(cols) <= set(got.columns), \
        f"columns {list(got.columns)} vs {cols}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
