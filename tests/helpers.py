"""Helpers shared by the tests: building log lines and comparing rows."""

from __future__ import annotations

import datetime as dt
import math

from bidlens.sources.ad_log import AD_LOG_FIELDS, FIELD_INDEX, LOG_LINE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def record(**fields) -> str:
    """One 85-field log record; unnamed fields are empty."""
    parts = [""] * len(AD_LOG_FIELDS)
    for name, value in fields.items():
        parts[FIELD_INDEX[name]] = str(value)
    return ",".join(parts)


def lines_df(spark, values, received=None):
    rows = [(i, received[i] if received else T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
