"""Double reports, density cells and stored route sketches on small rows, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wayline.operators import approx, density_map, handover
from wayline.plans import etl, reports

REPORT = "file_name string, line_no long, provider string, datetime timestamp_ntz, " + ", ".join(f"{c} double" for c in handover.ENDS)


@pytest.mark.parametrize("minutes", [0, 5, 30])
def test_each_double_report_is_found_once(spark, minutes):
    rng, start = random.Random(minutes), dt.datetime(2024, 3, 30, 23, 40)
    rows = [
        (f"f{i % 7}", i, rng.choice("abc"), start + dt.timedelta(seconds=rng.choice([0, 60, 300, rng.randrange(9000)])), 1.0, 2.0, 3.0, rng.choice([4.0, 4.1]))
        for i in range(250)
    ]
    expected = set()
    for a in rows:
        for b in rows:
            if a[2] != b[2] and a[4:] == b[4:] and (a[3], a[2]) < (b[3], b[2]) and b[3] - a[3] <= dt.timedelta(minutes=minutes):
                expected.add(a[:4] + b[:4])
    found = [tuple(r) for r in handover.double_reports(spark.createDataFrame(rows, REPORT), minutes).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_dense_cells_are_split_and_borders_belong_east_and_north(spark):
    points = [(0.0, 0.0), (-1e-17, 0.0), (-1e-17, -1e-17), (180.0, 90.0), (-180.0, -90.0), (90.0, 45.0), (None, 1.0)] + [(10.0, 10.0)] * 5
    trips = spark.createDataFrame(points, "origin_lon double, origin_lat double")
    cells = density_map.adaptive_trip_map(trips, max_trips=2, max_level=6).collect()
    assert sum(c.trip_count for c in cells) == len(points) - 1
    assert all(c.trip_count <= 2 or c.level == 6 for c in cells)
    for lon, lat in points[:-6] + points[-1:]:
        inside = [c for c in cells if (c.min_lon <= lon < c.max_lon or lon == 180 == c.max_lon) and (c.min_lat <= lat < c.max_lat or lat == 90 == c.max_lat)]
        assert len(inside) == 1
    assert len(density_map.adaptive_trip_map(trips, max_trips=100).collect()) == 1
    assert density_map.adaptive_trip_map(trips.where("false")).collect() == []


def test_periods_are_answered_from_stored_days(spark, small_dir, scratch):
    found = {r.region: r for r in etl.approx_routes_in_period(spark, small_dir, table_path=f"{scratch}/days").collect()}
    ends = ", ".join(f"round({c}, 1)" for c in handover.ENDS)
    trips = reports.clean_trips(spark, small_dir).where("trip_date BETWEEN '2024-06-15' AND '2024-09-02'")
    trips = trips.where("region IS NOT NULL AND origin_lon IS NOT NULL AND destination_lon IS NOT NULL")
    exact = trips.selectExpr("region", f"struct({ends}) AS route").groupBy("region")
    exact = exact.agg(F.count("route"), F.collect_set("route")).collect()
    assert len(exact) == len(found)
    for region, n, routes in exact:
        assert found[region].trip_count == n
        assert abs(found[region].approx_routes - len(routes)) <= max(2, 0.05 * len(routes))
    with pytest.raises(ValueError):
        approx.approx_routes_in_period(trips, "2024-02-01", "2024-01-31")
