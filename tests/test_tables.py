"""Table jobs: replace, append, merge, day refresh, the CSV reader and the merge sink."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalized
from wayline.operators.cleaning import clean_trip_lines
from wayline.plans import etl, reports
from wayline.schema import TRIP_COLUMNS
from wayline.sources.store import merge_into_days, read_fact_table, write_fact_table


def _files(root):
    out = {}
    for d, _dirs, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_ingest_twice_leaves_one_copy(spark, small_dir, scratch):
    path = f"{scratch}/trips"
    first = etl.ingest_trip_files(spark, small_dir, path).count()
    second = etl.ingest_trip_files(spark, small_dir, path).count()
    assert first == second == reports.clean_trips(spark, small_dir).count()


def test_fact_table_is_day_partitioned_and_sorted(spark, small_dir, scratch):
    path = f"{scratch}/trips"
    etl.ingest_trip_files(spark, small_dir, path)
    days = [d for d in os.listdir(path) if d.startswith("trip_date=")]
    assert "trip_date=__HIVE_DEFAULT_PARTITION__" in days
    for day in days[:5]:
        for f in os.listdir(f"{path}/{day}"):
            if f.endswith(".parquet"):
                rows = spark.read.parquet(f"{path}/{day}/{f}").select("region", "datasource").collect()
                keys = [((r.region is not None, r.region or ""), (r.datasource is not None, r.datasource or ""))
                        for r in rows]
                assert keys == sorted(keys)


def test_failed_write_raises(spark, small_dir, scratch):
    blocker = f"{scratch}/not_a_folder"
    with open(blocker, "w") as fh:
        fh.write("a file where the table should go")
    with pytest.raises(Exception):
        write_fact_table(reports.clean_trips(spark, small_dir), f"{blocker}/trips", mode="append")
    with pytest.raises(ValueError):
        write_fact_table(reports.clean_trips(spark, small_dir), f"{scratch}/t", mode="upsert")


def test_refresh_rewrites_only_touched_days(spark, odd_dir, scratch):
    path = f"{scratch}/trips"
    from wayline.operators.landing import file_landings
    from wayline.sources.tables import read_landed_files, read_trip_lines

    firsts = file_landings(read_landed_files(spark, odd_dir))
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    lines = read_trip_lines(spark, odd_dir)
    old = lines.join(firsts.where(F.col("first_landed_at") < cut).select("file_name"), "file_name", "left_semi")
    new = lines.join(firsts.where(F.col("first_landed_at") >= cut).select("file_name"), "file_name", "left_semi")
    etl.ingest_lines(old, path)
    before = _files(path)
    fresh = clean_trip_lines(new)
    touched = {str(r[0]) if r[0] is not None else "__HIVE_DEFAULT_PARTITION__"
               for r in fresh.select("trip_date").distinct().collect()}
    merge_into_days(spark, path, fresh)
    after = _files(path)
    for p, stamp in before.items():
        day = p.split("trip_date=")[1].split("/")[0]
        if day not in touched:
            assert after.get(p) == stamp, p
    expected = reports.clean_trips(spark, odd_dir)
    assert normalized(read_fact_table(spark, path).collect()) == normalized(expected.select(*TRIP_COLUMNS).collect())
    # Replaying the same lines changes nothing.
    merge_into_days(spark, path, fresh)
    assert read_fact_table(spark, path).count() == expected.count()


def test_append_keeps_a_copy_per_landing_and_upsert_keeps_one(spark, small_dir, scratch):
    appended = etl.append_trip_batch(spark, small_dir, f"{scratch}/appended")
    upserted = etl.upsert_resent_files(spark, small_dir, f"{scratch}/upserted")
    from wayline.sources.tables import read_landed_files

    landings = read_landed_files(spark, small_dir)
    per_file = {r.file_name: r.n for r in landings.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean = reports.clean_trips(spark, small_dir)
    lines_per_file = {r.file_name: r.n for r in clean.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert appended.count() == sum(per_file[f] * n for f, n in lines_per_file.items())
    assert upserted.count() == clean.count()
    assert upserted.where(F.col("last_landed_at").isNull()).count() == 0


def test_saved_queries_bind_text_and_numbers(spark, small_dir):
    from wayline.plans import saved_sql

    trips = reports.clean_trips(spark, small_dir)
    saved_sql.register_trip_views(spark, trips)
    box = saved_sql.run_saved_query(spark, "weekly_avg_trips_bounding_box",
                                    {"min_lat": 40, "max_lat": 50, "min_lon": 7, "max_lon": 11}).first()[0]
    from wayline.operators.weekly import weekly_avg_bbox_per_cell
    from wayline.schema import BoundingBox

    assert box == weekly_avg_bbox_per_cell(trips, BoundingBox(min_lat=40, max_lat=50, min_lon=7, max_lon=11)).first()[0]
    region = saved_sql.run_saved_query(spark, "weekly_avg_trips_region", {"region": "Brastov"}).first()[0]
    assert region == reports.weekly_avg_region(spark, small_dir, "Brastov").first()[0]
    out = saved_sql.sql_report_run(spark, small_dir)
    assert {r.report for r in out.collect()} <= {n for n, _ in saved_sql.SAVED_REPORT_RUN}
    assert out.where(F.col("report") == "weekly_avg_trips_region").count() == 1
