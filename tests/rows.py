"""Comparing results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(got: Counter, exp: Counter) -> None:
    missing = list((exp - got).elements())[:5]
    extra = list((got - exp).elements())[:5]
    assert got == exp, f"missing {missing}; extra {extra}; sizes {sum(got.values())} vs {sum(exp.values())}"
