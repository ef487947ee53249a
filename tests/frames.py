"""Comparing result tables independent of row order, with a tolerance for floating point."""

from __future__ import annotations

import math

import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return v + 0.0
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
