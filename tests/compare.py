"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (np.floating,)):
        return _norm(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str):
    return normalise(con.execute(sql).fetchall())


def assert_same(got, want, label=""):
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{label}: row {i} differs:\n got  {g}\n want {w}"


def has_aware_timestamps(rows) -> bool:
    return any(isinstance(v, dt.datetime) and v.tzinfo is not None for row in rows for v in row)
