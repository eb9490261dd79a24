"""Edge cases of the operators on small rows built here (all values made up)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from wayline.operators import aggregates, ranking, weekly
from wayline.operators.cleaning import clean_trip_lines, quarantine_bad_lines
from wayline.operators.filters import bbox_destination, bbox_either, bbox_origin
from wayline.schema import BoundingBox


def trips(spark, rows):
    return clean_trip_lines(lines_frame(spark, rows))


def test_resent_lines_count_once_but_in_file_copies_twice(spark):
    rows = [
        ("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s", "f1", 1),
        ("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s", "f1", 1),  # resent copy
        ("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s", "f1", 2),  # same trip, new line
    ]
    groups = aggregates.group_similar_trips(trips(spark, rows)).collect()
    assert [(g.trip_count, g.datasources) for g in groups] == [(2, "s")]


def test_datasource_list_sorted_distinct_and_null_when_empty(spark):
    rows = [
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", "b"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", "a"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", "b"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", None),
        ("B", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", None),
    ]
    got = {r.region: (r.trip_count, r.datasources) for r in aggregates.group_similar_trips(trips(spark, rows)).collect()}
    assert got == {"A": (4, "a, b"), "B": (1, None)}


def test_null_keys_group_in_full_report_and_drop_in_complete_one(spark):
    rows = [
        (None, "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", "s"),
        ("A", "POINT EMPTY", "POINT (3 4)", "2024-01-01 10:00:00", "s"),
        ("A", "POINT (1 2)", "POINT (3 4)", None, None),
    ]
    t = trips(spark, rows)
    full = aggregates.group_similar_trips(t).collect()
    assert len(full) == 3
    complete = aggregates.group_similar_trips_complete(t).collect()
    assert [(r.region, r.time_of_day, r.trip_count, r.datasources) for r in complete] == [("A", "Night", 0, None)]


def test_weekly_average_skips_empty_weeks(spark):
    rows = [("A", "POINT (1 2)", "POINT (1 2)", f"2024-01-0{d} 10:00:00", "s") for d in (1, 2, 3, 4)]
    rows += [("A", "POINT (1 2)", "POINT (1 2)", f"2024-01-{d} 10:00:00", "s") for d in (15, 16)]
    t = trips(spark, rows)
    assert weekly.weekly_avg_area(t, region="A").first()[0] == 3.0
    assert weekly.weekly_avg_region(t, "A").first()[0] == 3.0
    assert [r.week for r in weekly.empty_weeks_by_region(t).collect()] == [datetime.date(2024, 1, 8)]


def test_two_box_averages_differ(spark):
    rows = [("A", "POINT (10.01 45.01)", "POINT (0 0)", "2024-01-01 10:00:00", "s", "f", i) for i in range(3)]
    rows += [("A", "POINT (10.51 45.01)", "POINT (0 0)", "2024-01-01 10:00:00", "s", "f", 9)]
    t = trips(spark, rows)
    box = BoundingBox(min_lat=40, max_lat=50, min_lon=7, max_lon=11)
    assert weekly.weekly_avg_bbox_per_cell(t, box).first()[0] == 2.0
    assert weekly.weekly_avg_area(t, box=box, mode="origin").first()[0] == 4.0


def test_unknown_region_gives_null_and_zero(spark):
    t = trips(spark, [("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s")])
    assert weekly.weekly_avg_region(t, "Nowhere").first()[0] is None
    assert weekly.weekly_avg_area(t, region="Nowhere").first()[0] == 0.0
    assert weekly.weekly_counts(t, "Nowhere").count() == 0


def test_box_is_tested_on_cells_and_rejects_bad_bounds(spark):
    rows = [
        ("A", "POINT (14.5 50.04)", "POINT (0 0)", "2024-01-01 10:00:00", "s"),
        ("A", "POINT (14.5 50.06)", "POINT (0 0)", "2024-01-01 10:00:00", "s"),
    ]
    t = trips(spark, rows)
    box = BoundingBox(min_lat=49, max_lat=50, min_lon=14, max_lon=15)
    assert [r.origin_lat for r in bbox_origin(t, box).collect()] == [50.04]
    with pytest.raises(ValueError):
        BoundingBox(min_lat=51, max_lat=50, min_lon=14, max_lon=15)
    with pytest.raises(TypeError):
        BoundingBox(49, 50, 14, 15)


def test_axis_order_longitude_first(spark):
    t = trips(spark, [("A", "POINT (14.5 50.1)", "POINT (0 0)", "2024-01-01 10:00:00", "s")])
    assert bbox_origin(t, BoundingBox(min_lat=50, max_lat=51, min_lon=14, max_lon=15)).count() == 1
    assert bbox_origin(t, BoundingBox(min_lat=14, max_lat=15, min_lon=50, max_lon=51)).count() == 0


def test_either_end_keeps_each_trip_once(spark):
    inside, outside = "POINT (8 45)", "POINT (100 10)"
    rows = [
        ("A", inside, outside, "2024-01-01 10:00:00", "s"),
        ("A", outside, inside, "2024-01-01 10:00:00", "s"),
        ("A", inside, inside, "2024-01-01 10:00:00", "s"),
        ("A", outside, outside, "2024-01-01 10:00:00", "s"),
        ("A", None, inside, "2024-01-01 10:00:00", "s"),
    ]
    t = trips(spark, rows)
    box = BoundingBox(min_lat=40, max_lat=50, min_lon=7, max_lon=11)
    assert bbox_origin(t, box).count() == 2
    assert bbox_destination(t, box).count() == 3
    either = bbox_either(t, box).collect()
    assert len(either) == 4
    assert sorted((r.origin_inside, r.destination_inside) for r in either) == [
        (False, True), (False, True), (True, False), (True, True)]
    with pytest.raises(ValueError):
        weekly.weekly_avg_area(t, box=box, mode="sideways")
    assert weekly.weekly_avg_area(t, box=box, mode="both").first()[0] == 4.0


def test_ties_are_deterministic(spark):
    rows = [
        ("B", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "z"),
        ("B", "POINT (1 2)", "POINT (1 2)", "2024-01-02 10:00:00", "y"),
        ("B", "POINT (1 2)", "POINT (1 2)", "2024-01-02 10:00:00", "x"),
        ("B", "POINT (1 2)", "POINT (1 2)", "2024-01-02 10:00:00", None),
        ("C", "POINT (1 2)", "POINT (1 2)", None, "a"),
        ("C", "POINT (1 2)", "POINT (1 2)", "2023-01-02 10:00:00", "b"),
        ("A", "POINT (1 2)", "POINT (1 2)", None, "q"),
        ("A", "POINT (1 2)", "POINT (1 2)", None, None),
        ("D", "POINT (1 2)", "POINT (1 2)", None, None),
        ("D", "POINT (1 2)", "POINT (1 2)", None, None),
    ]
    t = trips(spark, rows)
    top = [(r.region, r.number_of_trips) for r in ranking.top_regions(t, 3).collect()]
    assert top == [("B", 4), ("A", 2), ("C", 2)]
    latest = {r.region: (r.datasource, r.datetime) for r in ranking.latest_per_region(t).collect()}
    assert latest["B"] == ("x", datetime.datetime(2024, 1, 2, 10, 0))
    assert latest["C"] == ("b", datetime.datetime(2023, 1, 2, 10, 0))
    assert latest["A"] == ("q", None)
    assert latest["D"] == (None, None)


def test_null_region_takes_a_top_slot_but_matches_nothing(spark):
    rows = [(None, "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s", "f", i) for i in range(3)]
    rows += [("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s", "f", 10)]
    t = trips(spark, rows)
    assert [r.region for r in ranking.top_regions(t, 2).collect()] == [None, "A"]
    assert [r.region for r in ranking.latest_datasource_top_regions(t, 2).collect()] == ["A"]
    assert ranking.trips_in_top_regions(t, 1).count() == 0


def test_quarantine_reasons(spark):
    rows = [
        ("A", "POINT EMPTY", "POINT (1 2)", "yesterday", "s"),
        ("A", None, "POINT (1 2)", None, "s"),
        ("A", "POINT (1 2)", "POINT (1,2)", "2024-01-01 10:00:00", "s"),
        ("A", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
    ]
    got = [(r.line_no, r.reasons) for r in quarantine_bad_lines(lines_frame(spark, rows)).orderBy("line_no").collect()]
    assert got == [(1, "bad_datetime,bad_origin"), (3, "bad_destination")]


def test_na_is_a_region_and_case_matters(spark):
    rows = [
        ("NA", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
        ("Velmora", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
        (" velmora ", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
        ("VELMORA", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
        ("Nørreby", "POINT (1 2)", "POINT (1 2)", "2024-01-01 10:00:00", "s"),
    ]
    t = trips(spark, rows)
    per_region = {r.region: r.trip_count for r in aggregates.trips_per_region(t).collect()}
    assert per_region == {"NA": 1, "Velmora": 1, " velmora ": 1, "VELMORA": 1, "Nørreby": 1}
    variants = aggregates.region_name_variants(t).collect()
    assert [(v.canonical, v.variants, v.trip_count) for v in variants] == [
        ("velmora", [" velmora ", "VELMORA", "Velmora"], 3)]


def test_distribution_report_equals_single_counts(spark, small_dir):
    from wayline.plans import reports

    t = reports.clean_trips(spark, small_dir)
    combined = {(r.dimension, r.value): r.trip_count for r in aggregates.trip_distribution_report(t).collect()}
    singles = {}
    for dim, fn, key in [("region", aggregates.trips_per_region, "region"),
                         ("datasource", aggregates.trips_per_datasource, "datasource"),
                         ("hour", aggregates.trips_per_hour, "hour"),
                         ("weekday", aggregates.trips_per_weekday, "day_of_week"),
                         ("month", aggregates.trips_per_month, "month")]:
        for r in fn(t).collect():
            singles[(dim, str(r[key]))] = r.trip_count
    assert combined == singles


def test_counts_sum_to_input_and_either_is_union(spark, small_dir):
    from wayline.plans import reports

    t = reports.clean_trips(spark, small_dir).cache()
    total = t.count()
    assert aggregates.group_similar_trips(t).agg(F.sum("trip_count")).first()[0] == total
    box = BoundingBox(min_lat=45.0, max_lat=45.3, min_lon=8.5, max_lon=8.7)
    o = {(r.file_name, r.line_no) for r in bbox_origin(t, box).collect()}
    d = {(r.file_name, r.line_no) for r in bbox_destination(t, box).collect()}
    e = {(r.file_name, r.line_no) for r in bbox_either(t, box).collect()}
    assert e == o | d
    per_cell = weekly.weekly_cell_counts(t, box).agg(F.avg("weekly_trips")).first()[0]
    per_week = weekly.weekly_avg_area(t, box=box).first()[0]
    assert per_cell <= per_week
    t.unpersist()


def test_results_ignore_input_partitioning(spark, small_dir):
    from wayline.plans import reports
    from wayline.sources.tables import read_trip_lines
    from tests.helpers import normalized

    lines = read_trip_lines(spark, small_dir)
    a = aggregates.group_similar_trips(clean_trip_lines(lines)).collect()
    b = aggregates.group_similar_trips(clean_trip_lines(lines.repartition(13))).collect()
    assert normalized(a) == normalized(b)


def test_provider_silence_gaps_against_brute_force(spark, data_root):
    import datetime as dt
    from collections import defaultdict

    from wayline.operators.landing import file_landings, provider_silence_gaps
    from wayline.plans import reports
    from wayline.sources.tables import read_landed_files

    data_dir = f"{data_root}/sf0.01"
    trips = reports.clean_trips(spark, data_dir)
    landed = read_landed_files(spark, data_dir)
    got = sorted((r.datasource, r.gap_start, r.gap_end, r.silent_days)
                 for r in provider_silence_gaps(trips, landed).collect())
    provider = {r.file_name: r.provider for r in file_landings(landed).collect()}
    days = defaultdict(set)
    for r in trips.select("file_name", "trip_date").collect():
        if r.trip_date is not None:
            days[provider[r.file_name]].add(r.trip_date)
    want = []
    for name, ds in days.items():
        d, last = min(ds), max(ds)
        while d <= last:
            if d not in ds:
                start = d
                while d not in ds:
                    d += dt.timedelta(days=1)
                want.append((name, start, d - dt.timedelta(days=1), (d - start).days))
            d += dt.timedelta(days=1)
    assert got == sorted(want)
