"""Spark's point and time parsing against a direct Python rendering of the same rules.

Texts are generated: well-formed points and times, and variants with spaces,
case, signs, exponents, commas, extra numbers, offsets, fractions and
impossible dates mixed in (all made up for the test).
"""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayline.functions import parse_trip_datetime, point_lon_lat

_NUM = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_POINT = re.compile(r"\s*(?:POINT\s*\()?\s*" + _NUM + r"\s+" + _NUM + r"\s*\)?\s*", re.ASCII)
_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:([+-])(\d{2}):(\d{2}))?", re.ASCII)


def python_point(text):
    if text is None:
        return (None, None)
    m = _POINT.fullmatch(text)
    if not m:
        return (None, None)
    lon, lat = float(m.group(1)), float(m.group(2))
    if not (math.isfinite(lon) and math.isfinite(lat)) or abs(lon) > 180 or abs(lat) > 90:
        return (None, None)
    return (lon, lat)


def python_time(text):
    if text is None:
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or ".")[1:].ljust(6, "0") or 0)
    try:
        value = datetime.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    if m.group(8):
        oh, om = int(m.group(9)), int(m.group(10))
        if oh > 23 or om > 59:
            return None
        shift = datetime.timedelta(hours=oh, minutes=om)
        value = value - shift if m.group(8) == "+" else value + shift
    return value


spaces = st.sampled_from(["", " ", "  ", "\t"])
numbers = st.one_of(
    st.floats(min_value=-250, max_value=250, allow_nan=False).map(repr),
    st.integers(-200, 200).map(str),
    st.builds(lambda m, e: f"{m}e{e}", st.floats(0.001, 9.99).map(lambda v: f"{v:.4f}"), st.integers(-3, 3)),
    st.sampled_from(["nan", "inf", "-inf", ".5", "+.5", "5.", "1d", "1e400", "--1", "0x1"]),
)
points = st.one_of(
    st.builds(lambda a, b, c, x, y, d, e: f"{a}POINT{b}({c}{x} {y}{d}){e}", spaces, spaces, spaces, numbers, numbers, spaces, spaces),
    st.builds(lambda x, y, sep: f"{x}{sep}{y}", numbers, numbers, st.sampled_from([" ", "  ", ",", " , ", "\n"])),
    st.builds(lambda x, y, z: f"POINT ({x} {y} {z})", numbers, numbers, numbers),
    st.builds(lambda x, y: f"point ({x} {y})", numbers, numbers),
    st.builds(lambda x, y: f"POINT ({x} {y}", numbers, numbers),
    st.sampled_from(["POINT EMPTY", "", "POINT ()", "POINT (1 2))"]),
    st.text(max_size=30),
    st.none(),
)

two = st.integers(0, 99).map(lambda v: f"{v:02d}")
times = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, off: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{off}",
        st.integers(1990, 2030), st.integers(0, 14).map(lambda v: f"{v:02d}"),
        st.integers(0, 32).map(lambda v: f"{v:02d}"), st.sampled_from([" ", "T", "  "]),
        st.integers(0, 25).map(lambda v: f"{v:02d}"), st.integers(0, 61).map(lambda v: f"{v:02d}"),
        st.integers(0, 61).map(lambda v: f"{v:02d}"),
        st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
        st.one_of(st.just(""), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from(["+", "-"]), two, two)),
    ),
    st.sampled_from(["n/a", "yesterday", "31/01/2025 07:44", "", "2024-02-30 08:15:00"]),
    st.text(max_size=25),
    st.none(),
)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(points, min_size=1, max_size=60))
def test_points_match_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lon, lat = point_lon_lat(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got == [python_point(t) for t in texts]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(times, min_size=1, max_size=60))
def test_times_match_python_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_trip_datetime(F.col("t"))).collect()]
    assert got == [python_time(t) for t in texts]
