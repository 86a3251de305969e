"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        cells = []
        for v in rec:
            c = _cell(v)
            if isinstance(c, float) and c == int(c) and abs(c) < 2**53:
                c = int(c)
            cells.append(c)
        out.append(tuple(cells))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    a, b = rows(spark_df), rows(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert x == y, (ra, rb)
