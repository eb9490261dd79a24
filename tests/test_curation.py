"""Corrected trips, withdrawn providers, restated files, ride pools and CSV folders, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.helpers import lines_frame, ts
from wayline.operators import pools, restated
from wayline.plans import curation as jobs
from wayline.plans import etl
from wayline.schema import ARRIVAL_LINE_SCHEMA, FILE_ARRIVAL_SCHEMA, LANDED_FILE_SCHEMA
from wayline.sources.store import read_fact_table

FILE = "landing/p/2024-03-04/f.csv"
NOON = "2024-03-04 12:00:00"


def test_a_withdrawn_provider_leaves_no_trip_and_no_empty_group(spark, scratch):
    rows = [("A", "POINT (1 1)", "POINT (2 2)", NOON, "gone", "stays.csv", 1),
            ("A", "POINT (1 1)", "POINT (2 2)", NOON, "kept", "goes.csv", 1),
            ("B", "POINT (1 1)", "POINT (2 2)", "2024-03-09 12:00:00", "kept", "goes.csv", 2),
            ("B", "POINT (1 1)", "POINT (2 2)", "n/a", "kept", "goes.csv", 3)]
    landed = spark.createDataFrame(
        [("stays.csv", "kept", ts("2024-03-05"), 1), ("goes.csv", "gone", ts("2024-03-05"), 3), ("goes.csv", "kept", ts("2024-03-06"), 3)],
        LANDED_FILE_SCHEMA,
    )
    trips, summary = f"{scratch}/trips", f"{scratch}/summary"
    etl.ingest_lines(lines_frame(spark, rows), trips)
    for provider, left in (("nobody", 4), ("gone", 1), ("gone", 1)):
        groups = jobs.withdraw_provider(spark, landed, provider, trips, summary).collect()
        assert read_fact_table(spark, trips).count() == left
        assert sum(g.trip_count for g in groups) == left
    assert [(g.region, g.datasources) for g in groups] == [("A", "gone")]


def restated_tables(spark):
    arrivals = [(7, "f", ts("2024-01-01"), 10, "a"), (3, "f", ts("2024-01-02"), 12, None), (9, "f", ts("2024-01-03"), 0, "e"),
                (1, "f", ts("2024-01-04"), 10, "a"), (2, "f", ts("2024-01-04"), None, "a"), (5, "g", ts("2024-01-01"), None, None)]
    one, other = ("A", "POINT (1 2)", None, NOON, "p"), ("A", "POINT (1 2)", None, "n/a", "p")
    lines = [(7, 1, *one), (7, 1, *one), (7, 2, *one), (3, 1, *one), (3, 2, *other), (3, 3, *one),
             (1, 1, *one), (1, 2, *one), (2, 2, *one), (2, 1, *one)]
    return spark.createDataFrame(arrivals, FILE_ARRIVAL_SCHEMA), spark.createDataFrame(lines, ARRIVAL_LINE_SCHEMA)


def test_what_each_restated_copy_changes(spark):
    found = restated.restated_file_changes(*restated_tables(spark)).collect()
    assert {tuple(r) for r in found} == {
        (7, "f", 1, None, 2, 0, 0),
        (3, "f", 2, False, 1, 0, 1),
        (9, "f", 3, False, 0, 3, 0),
        (1, "f", 4, False, 2, 0, 0),
        (2, "f", 5, True, 0, 0, 0),
        (5, "g", 1, None, 0, 0, 0),
    }


def test_versions_of_restated_trips(spark):
    history = restated.restated_trip_history(*restated_tables(spark))
    days = {(r.trip_no, r.first_arrival_id): (r.valid_from.day, r.valid_to and r.valid_to.day, r.datetime) for r in history.collect()}
    assert days == {
        (1, 7): (1, 3, ts(NOON)),
        (2, 7): (1, 2, ts(NOON)),
        (2, 3): (2, 3, None),
        (3, 3): (2, 3, ts(NOON)),
        (1, 1): (4, None, ts(NOON)),
        (2, 1): (4, None, ts(NOON)),
    }
    as_of = {moment: sorted(r.trip_no for r in restated.trips_as_of(history, moment).collect())
             for moment in ("2023-12-31 00:00:00", "2024-01-02 00:00:00", "2024-01-03 10:00:00", "2025-01-01 00:00:00")}
    assert list(as_of.values()) == [[], [1, 2, 3], [], [1, 2]]


def test_pools_match_a_plain_walk_over_sorted_starts(spark):
    draw = random.Random(3)
    midnight = ts("2024-03-04 23:00:00")
    starts = [(draw.choice("AB"), draw.choice([1, 2]), midnight + dt.timedelta(minutes=draw.randrange(240))) for _ in range(150)]
    starts += [("C", 1, midnight), ("C", 1, midnight + dt.timedelta(minutes=15)), ("C", 1, midnight + dt.timedelta(minutes=15, microseconds=1))]
    rows = [(region, f"POINT ({lon} 1)", "POINT (2 2)", str(when), draw.choice(["p", "q", None]), f"{i}.csv", 1)
            for i, (region, lon, when) in enumerate(starts)]
    odd = [("A", None, "POINT (2 2)", NOON, "p"), (None, "POINT (1 1)", "POINT (2 2)", NOON, "p"), ("D", "POINT (1 1)", "POINT (2 2)", NOON, "p")]
    copies = [(*row, "copies.csv", i) for i, row in enumerate(odd * 2)]
    walked = []
    for row in sorted(rows, key=lambda r: (r[0], r[1], ts(r[3]))):
        route, when = row[:2], ts(row[3])
        if not walked or walked[-1][0] != route or when > walked[-1][1] + dt.timedelta(minutes=15):
            walked.append([route, when, when, 0, set()])
        walked[-1][2] = when
        walked[-1][3] += 1
        walked[-1][4] |= {row[4]} - {None}
    expected = {(r[0], o, l, n, ", ".join(sorted(names)) or None) for r, o, l, n, names in walked if n > 1}
    found = pools.shared_ride_pools(lines_frame(spark, rows + copies)).collect()
    assert {(r.region, r.first_start, r.last_start, r.trip_count, r.datasources) for r in found} == expected
    assert len(found) == sum(1 for pool in walked if pool[3] > 1)


def test_fields_of_a_csv_file_survive_the_load(spark, tmp_path):
    folder = tmp_path / "in" / "landing" / "São x"
    folder.mkdir(parents=True)
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    (folder / "a b+c.csv").write_text(
        header + '" A, ""b""\\\nc ",POINT (1 2),,2024-03-04 12:00:00,NA\n"",POINT (1 2),"POINT (3 4)",n/a, p \n', newline=""
    )
    table = str(tmp_path / "trips")
    found = etl.load_csv_folder(spark, str(tmp_path / "in"), table).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.region, r.datasource, r.destination_lon) for r in found] == [
        ("landing/São x/a b+c.csv", 1, ' A, "b"\\\nc ', "NA", None),
        ("landing/São x/a b+c.csv", 2, None, " p ", 3.0),
    ]
    (folder / "other.csv").write_text(header.replace("region,origin_coord", "origin_coord,region") + "a,b,c,d,e\n")
    with pytest.raises(Exception):
        etl.load_csv_folder(spark, str(tmp_path / "in"), table)
    assert read_fact_table(spark, table).count() == 2
