"""Compare a Spark result with expected rows as a multiset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain(df: DataFrame) -> DataFrame:
    """Timestamps as epoch microseconds and dates as day numbers, so rows
    collect safely whatever their range."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def rows_of(df: DataFrame, cols) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in plain(df).select(*cols).collect()]


def _norm(v, tol):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v / tol) * tol if tol else v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:032.6f}")
                 for v in row)


def assert_same(df: DataFrame, expected: list[dict], cols, tol: float = 1e-6) -> None:
    got = sorted((tuple(_norm(v, tol) for v in row) for row in rows_of(df, cols)), key=_sort_key)
    exp = sorted((tuple(_norm(e.get(c), tol) for c in cols) for e in expected), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        for c, gv, ev in zip(cols, g, e):
            if isinstance(gv, float) and isinstance(ev, float):
                assert abs(gv - ev) <= max(tol, 1e-9 * abs(ev)) * 2, (c, g, e)
            else:
                assert gv == ev, (c, g, e)
