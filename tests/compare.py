"""Value normalization for comparing Spark rows with DuckDB rows."""

import datetime
import decimal
import math

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(values):
    return [tuple(norm(x) for x in r) for r in values]


def same_multiset(a, b):
    key = repr
    return sorted(rows(a), key=key) == sorted(rows(b), key=key)
