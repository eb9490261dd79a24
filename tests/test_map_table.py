"""The place-ordered trip table: digits of the curve, whole answers, and fewer files than a table sorted by day."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalized
from wayline.operators.filters import bbox_origin
from wayline.plans import reports
from wayline.schema import BoundingBox
from wayline.sources.map_table import BITS, curve_place, read_near_box, write_map_table
from wayline.sources.store import read_fact_table, write_fact_table


def test_the_curve_takes_digits_of_both_axes_in_turn(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(50)] + [(-180.0, -90.0), (180.0, 90.0), (0.0, 0.0), (None, 1.0)]
    rows = spark.createDataFrame(points, "lon double, lat double").select("*", curve_place(F.col("lon"), F.col("lat")).alias("place"))
    for lon, lat, place in rows.collect():
        if lon is None:
            assert place is None
            continue
        x, y = (min(int((v - low) * (2**BITS / length)), 2**BITS - 1) for v, low, length in ((lon, -180, 360), (lat, -90, 180)))
        assert f"{place:0{2 * BITS}b}" == "".join(a + b for a, b in zip(f"{x:0{BITS}b}", f"{y:0{BITS}b}"))


def test_boxes_are_answered_whole_from_few_files(spark, data_root, scratch):
    trips = reports.clean_trips(spark, f"{data_root}/sf0.01")
    write_map_table(trips, f"{scratch}/map", 64)
    write_fact_table(trips, f"{scratch}/days")
    by_day, files = read_fact_table(spark, f"{scratch}/days"), len(spark.read.parquet(f"{scratch}/map/trips").inputFiles())
    busiest = by_day.groupBy(F.round("origin_lat", 1).alias("lat"), F.round("origin_lon", 1).alias("lon")).count().dropna().orderBy(F.desc("count")).first()
    boxes = [
        BoundingBox(min_lat=busiest.lat, max_lat=busiest.lat, min_lon=busiest.lon, max_lon=busiest.lon),
        BoundingBox(min_lat=44, max_lat=48, min_lon=7.5, max_lon=13),
        BoundingBox(min_lat=-90, max_lat=90, min_lon=-180, max_lon=180),
        BoundingBox(min_lat=-90, max_lat=-89, min_lon=0, max_lon=1),
    ]
    opened = []
    for box in boxes:
        near = read_near_box(spark, f"{scratch}/map", box)
        assert normalized(bbox_origin(near, box).collect()) == normalized(bbox_origin(by_day, box).collect())
        opened.append(len(near.inputFiles()))
    assert files > 40 and opened[0] <= files / 4 and opened[1] <= files / 2 and opened[3] == 0


def test_trips_of_one_origin_are_split_over_files(spark, small_dir, scratch):
    trips = reports.clean_trips(spark, small_dir).withColumns({"origin_lon": F.lit(9.0), "origin_lat": F.lit(45.0)})
    write_map_table(trips, f"{scratch}/map", 8)
    assert spark.read.parquet(f"{scratch}/map/bounds").count() > 4


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_without_places_can_be_read(spark, small_dir, scratch, rows):
    trips = reports.clean_trips(spark, small_dir).where("origin_lon IS NULL").limit(rows)
    write_map_table(trips, f"{scratch}/map", 4)
    box = BoundingBox(min_lat=-90, max_lat=90, min_lon=-180, max_lon=180)
    assert read_near_box(spark, f"{scratch}/map", box).count() == 0
