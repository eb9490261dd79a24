"""Jobs finish what they start: long chains, full prints, whole files, replaced tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.helpers import lines_frame, ts
from wayline.operators import aggregates, ranking
from wayline.operators.cleaning import clean_trip_lines
from wayline.operators.components import connected_components
from wayline.plans import etl, saved_sql
from wayline.schema import TRIP_LINE_SCHEMA
from wayline.sources.store import merge_into_days, read_fact_table, write_fact_table


def trip(origin="POINT (7.1 45.1)", region="A", when="2024-03-04 08:00:00", source="p"):
    return (region, origin, "POINT (7.2 45.2)", when, source)


def test_a_long_chain_is_one_component(spark):
    ids = list(range(700))
    random.Random(1).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(1000, 1001), (1002, 1002), (None, 5)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in ids}, 1000: 1000, 1001: 1000, 1002: 1002}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_repeated_group_is_printed(spark, tmp_path, capsys):
    rows = [trip(f"POINT ({10 + i}.1 45.1)") for i in range(30) for _ in range(2)]
    lines_frame(spark, rows).write.parquet(f"{tmp_path}/trip_lines.parquet")
    saved_sql.python_report_run(spark, str(tmp_path))
    printed = capsys.readouterr().out
    assert all(f"\t{10 + i}.1\t" in printed for i in range(30))


def test_distributions_are_printed_in_order(spark):
    hours = [9, 9, 9, 10, 23, 23]
    lines = lines_frame(spark, [trip(region="BA"[h > 9], when=f"2024-03-0{4 + (h > 10)} {h:02}:00:00") for h in hours])
    found = [(r.section, r.position, r.value, r.trip_count) for r in aggregates.trip_distribution_lines(clean_trip_lines(lines)).collect()]
    assert found[:2] == [(1, 1, "A", 3), (1, 2, "B", 3)]
    assert [f for f in found if f[0] == 3] == [(3, 1, "9", 3), (3, 2, "10", 1), (3, 3, "23", 2)]
    assert [f for f in found if f[0] == 4] == [(4, 1, "Monday", 4), (4, 2, "Tuesday", 2)]


def test_latest_datasource_of_the_busiest_regions(spark):
    rows = [trip(region="A", source="old"), trip(region="A", when="2024-03-05 01:00:00", source="b"), trip(region="A", when="2024-03-05 01:00:00", source="a")]
    rows += [trip(region="B", when="n/a", source="x"), trip(region="B", source="y"), trip(region="C", when="2025-01-01 00:00:00")]
    found = ranking.latest_datasource_top_regions(clean_trip_lines(lines_frame(spark, rows)))
    assert [tuple(r) for r in found.collect()] == [("A", "a", ts("2024-03-05 01:00:00")), ("B", "y", ts("2024-03-04 08:00:00"))]


def test_replacing_a_table_leaves_no_old_day(spark, tmp_path):
    trips = clean_trip_lines(lines_frame(spark, [trip(), trip(when="2024-03-05 08:00:00")]))
    write_fact_table(trips, f"{tmp_path}/t")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_fact_table(trips.where("line_no = 1"), f"{tmp_path}/t")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_fact_table(spark, f"{tmp_path}/t").count() == 1


def test_batch_writes_refuse_a_stream_table(spark, tmp_path):
    (tmp_path / "t" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="stream"):
        write_fact_table(clean_trip_lines(lines_frame(spark, [trip()])), f"{tmp_path}/t", mode="append")


def test_csv_folder_loads_by_its_real_file_names(spark, tmp_path):
    header = "region,origin_coord,destination_coord,datetime,datasource\n"
    folder = tmp_path / "root" / "São x" / "2024-03-04"
    folder.mkdir(parents=True)
    (folder / "a b+c.csv").write_text(header + 'São,POINT (7.1 45.1),,2024-03-04 08:00:00,"p, q"\nNA,,,,\n')
    loaded = etl.load_csv_folder(spark, str(tmp_path / "root"), f"{tmp_path}/t").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.region, r.datasource) for r in loaded] == [
        ("São x/2024-03-04/a b+c.csv", 1, "São", "p, q"), ("São x/2024-03-04/a b+c.csv", 2, "NA", None)]
    (folder / "wrong.csv").write_text("origin_coord,region,destination_coord,datetime,datasource\nx,y,,,\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        etl.load_csv_folder(spark, str(tmp_path / "root"), f"{tmp_path}/t")
    assert read_fact_table(spark, f"{tmp_path}/t").count() == 2


def test_a_merge_rewrites_only_days_that_lose_a_row(spark, tmp_path):
    path = str(tmp_path / "trips")
    line = lambda number, day, provider: ("Velmora", "POINT (1 2)", "POINT (3 4)", f"2024-03-0{day} 08:00:00", provider, "landing/a/1.csv", number)
    load = lambda *rows: clean_trip_lines(spark.createDataFrame(list(rows), TRIP_LINE_SCHEMA))
    files = lambda day: {str(f) for f in tmp_path.rglob("*.parquet") if f"trip_date=2024-03-0{day}" in str(f)}
    merge_into_days(spark, path, load(line(1, 4, "acme"), line(2, 5, "acme"), line(3, 5, "acme")))
    kept, replaced = files(4), files(5)
    merge_into_days(spark, path, load(line(2, 5, "scootly"), line(4, 4, "acme"), line(5, 5, "acme")))
    assert kept < files(4)
    assert not replaced & files(5)
    rows = read_fact_table(spark, path).collect()
    assert sorted((r.line_no, r.datasource) for r in rows) == [(1, "acme"), (2, "scootly"), (3, "acme"), (4, "acme"), (5, "acme")]


def test_lines_without_a_time_are_added_without_rewriting_the_others(spark, tmp_path):
    path = str(tmp_path / "trips")
    line = lambda number, provider: ("Velmora", "POINT (1 2)", "POINT (3 4)", None, provider, "landing/a/1.csv", number)
    load = lambda *rows: clean_trip_lines(spark.createDataFrame(list(rows), TRIP_LINE_SCHEMA))
    files = lambda: {str(f) for f in tmp_path.rglob("*.parquet")}
    merge_into_days(spark, path, load(line(1, "acme")))
    first = files()
    merge_into_days(spark, path, load(line(2, "acme")))
    assert first < files()
    merge_into_days(spark, path, load(line(2, "scootly")))
    assert not first & files()
    rows = read_fact_table(spark, path).collect()
    assert sorted((r.line_no, r.datasource) for r in rows) == [(1, "acme"), (2, "scootly")]
