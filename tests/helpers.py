"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import types as T

from wayline.schema import TRIP_LINE_SCHEMA


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalized(rows, digits: int = 9):
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=_key)


def lines_frame(spark, rows):
    """A trip_lines-shaped DataFrame from (region, origin, destination, datetime, datasource[, file, line])."""
    full = []
    for i, r in enumerate(rows, start=1):
        if len(r) == 5:
            r = tuple(r) + ("landing/test/2024-01-01/f.csv", i)
        full.append(tuple(r))
    return spark.createDataFrame(full, TRIP_LINE_SCHEMA)


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


TRIP_LINE_TYPES = T.StructType(TRIP_LINE_SCHEMA.fields)
