"""Order-insensitive comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        # DuckDB hands dates to pandas as midnight timestamps.
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 3)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6, key=None):
    """Assert equal column names and the same multiset of rows (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual)
    b = rows_of(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key is not None:
        idx = [list(actual.columns).index(k) for k in key]
        def sk(r):
            return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
    else:
        sk = _sort_key
    a.sort(key=sk)
    b.sort(key=sk)
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
