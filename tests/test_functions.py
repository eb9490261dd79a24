"""Column functions: point and time parsing, grid cells, time of day, weeks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from wayline.functions import cell, parse_trip_datetime, point_lon_lat, time_of_day, week_start

POINT_CASES = [
    ("POINT (14.5 50.1)", (14.5, 50.1)),
    ("14.5 50.1", (14.5, 50.1)),
    ("POINT (14.5 50.1", (14.5, 50.1)),
    ("POINT(14.5 50.1)", (14.5, 50.1)),
    ("POINT (-77.03  -12.04)", (-77.03, -12.04)),
    ("POINT (1e1 +.5)", (10.0, 0.5)),
    ("  POINT ( 36.886160   -0.110164 )  ", (36.88616, -0.110164)),
    ("POINT (0.857659e1 4.524914e1)", (8.57659, 45.24914)),
    ("POINT (180 -90)", (180.0, -90.0)),
    ("POINT (nan inf)", (None, None)),
    ("POINT (-inf nan)", (None, None)),
    ("POINT (inf 45.1)", (None, None)),
    ("POINT (200 95)", (None, None)),
    ("POINT (10 95)", (None, None)),
    ("POINT (1e400 1)", (None, None)),
    ("POINT (1 2 3)", (None, None)),
    ("POINT (1,2)", (None, None)),
    ("POINT (-6.3604,53.9666)", (None, None)),
    ("POINT (1d 2)", (None, None)),
    ("POINT EMPTY", (None, None)),
    ("point (1 2)", (None, None)),
    ("", (None, None)),
    (None, (None, None)),
    # Made-up junk text, as a provider sometimes sends.
    ("#wuf)7woi_s2daz-o_j5uri5g&oi8npo&)0%uo3zti)7yaqn/djpo", (None, None)),
    ("x" * 4000, (None, None)),
]


def test_point_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in POINT_CASES], "t string")
    lon, lat = point_lon_lat(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got == [want for _, want in POINT_CASES]


DATETIME_CASES = [
    ("2024-05-07 19:24:09", datetime.datetime(2024, 5, 7, 19, 24, 9)),
    ("2024-05-07T19:24:09+02:00", datetime.datetime(2024, 5, 7, 17, 24, 9)),
    ("2024-05-07T00:30:00+02:00", datetime.datetime(2024, 5, 6, 22, 30, 0)),
    ("2024-05-07T23:30:00-03:30", datetime.datetime(2024, 5, 8, 3, 0, 0)),
    ("2024-05-16 00:32:21.720797", datetime.datetime(2024, 5, 16, 0, 32, 21, 720797)),
    ("2024-05-16 00:32:21.5", datetime.datetime(2024, 5, 16, 0, 32, 21, 500000)),
    ("2024-05-16T00:32:21.25+01:00", datetime.datetime(2024, 5, 15, 23, 32, 21, 250000)),
    ("2024-02-29 10:00:00", datetime.datetime(2024, 2, 29, 10, 0, 0)),
    ("2024-02-30 08:15:00", None),
    ("2024-13-01 00:00:00", None),
    ("2024-01-31 24:00:00", None),
    ("2024-01-31 23:59:60", None),
    ("2024-05-16 00:32:21.1234567", None),
    ("31/01/2025 07:44", None),
    ("n/a", None),
    ("yesterday", None),
    (" 2024-05-07 19:24:09", None),
    ("2024-05-07 19:24", None),
    ("", None),
    (None, None),
]


def test_datetime_parsing_ignores_session_zone(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATETIME_CASES], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(parse_trip_datetime(F.col("t"))).collect()]
            assert got == [want for _, want in DATETIME_CASES], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "value, expected",
    [(7.55, 7.6), (45.25, 45.3), (-0.25, -0.3), (-0.04, 0.0), (8.65, 8.7), (0.45, 0.5), (-0.0, 0.0), (None, None)],
)
def test_cell_rounds_half_away_from_zero_on_shortest_decimal(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(cell(F.col("x"))).first()[0]
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


def test_time_of_day_boundaries(spark):
    times = ["04:59:59", "05:00:00", "11:59:59", "12:00:00", "18:59:59", "19:00:00", None]
    rows = [(datetime.datetime.fromisoformat(f"2024-01-01T{t}") if t else None,) for t in times]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(time_of_day(F.col("t"))).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Night", "Night"]


def test_week_is_monday(spark):
    rows = [(datetime.datetime(2018, 5, 6, 23, 0),), (datetime.datetime(2018, 5, 7, 0, 0),),
            (datetime.datetime(2019, 1, 1, 12, 0),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(week_start(F.col("t"))).collect()]
    assert got == [datetime.date(2018, 4, 30), datetime.date(2018, 5, 7), datetime.date(2018, 12, 31), None]


def test_point_cleaning_is_idempotent(spark):
    from wayline.functions import clean_point_text

    df = spark.createDataFrame([(t,) for t, _ in POINT_CASES], "t string")
    once = df.select(clean_point_text(F.col("t")).alias("c"))
    twice = once.select(F.col("c"), clean_point_text(F.col("c")).alias("cc"))
    for row, (_, want) in zip(twice.collect(), POINT_CASES):
        assert row.c == row.cc
        if want[0] is None:
            assert row.c is None
    lon, lat = point_lon_lat(F.col("c"))
    assert [tuple(r) for r in once.select(lon, lat).collect()] == [w for _, w in POINT_CASES]
