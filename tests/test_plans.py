"""Physical plans: native expressions only, pushed filters, pruned days, bounded broadcasts."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from wayline.operators import weekly
from wayline.plans import etl, reports
from wayline.schema import BoundingBox
from wayline.sources.store import read_fact_table
from wayline.sources.tables import read_landed_files, read_region_areas, read_trip_lines


import pytest


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Cached tables from other tests would replace the scans these plans check.
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small_dir):
    for name in ("group_similar_trips", "trip_distribution_report", "latest_per_region",
                 "weekly_avg_per_area", "points_outside_region_area", "busiest_origin_cells"):
        text = plan(getattr(reports, name)(spark, small_dir))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_grouping_combines_before_the_shuffle(spark, small_dir):
    text = plan(reports.group_similar_trips(spark, small_dir))
    assert "partial_count" in text


def test_latest_per_region_is_an_aggregate_not_a_window(spark, small_dir):
    text = plan(reports.latest_per_region(spark, small_dir))
    assert "Window" not in text and "partial_min" in text


def test_top_region_semi_join_is_broadcast(spark, small_dir):
    text = plan(reports.trips_in_top_regions(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_stored_table_prunes_days_and_pushes_box(spark, small_dir, scratch):
    path = f"{scratch}/trips"
    etl.ingest_trip_files(spark, small_dir, path)
    stored = read_fact_table(spark, path)
    day = stored.where(F.col("trip_date") == F.lit(datetime.date(2024, 3, 1)))
    text = plan(weekly.weekly_cell_counts(day, BoundingBox(min_lat=40, max_lat=50, min_lon=7, max_lon=11)))
    assert "PartitionFilters: [isnotnull(trip_date" in text
    assert "GreaterThanOrEqual(origin_lat,39.9499)" in text and "PushedFilters" in text
    assert "ReadSchema: struct<origin_lon:double,origin_lat:double,datetime:timestamp_ntz>" in text


def test_column_pruning_reaches_the_line_scan(spark, small_dir):
    text = plan(reports.trips_per_region(spark, small_dir))
    assert "ReadSchema: struct<region:string,datasource:string,file_name:string,line_no:bigint>" in text


def test_sample_shrinks_before_the_dedup_shuffle(spark, small_dir):
    text = plan(reports.sampled_weekly_avg_by_region(spark, small_dir, 0.1))
    scan_side = text.split("Exchange hashpartitioning(file_name")[-1]
    assert "xxhash64" in scan_side


def test_region_filter_reaches_the_line_scan(spark, small_dir):
    text = plan(reports.filter_region(spark, small_dir, "Brastov"))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Brastov)]" in text


def parsing_conditions(df) -> list[str]:
    """The filters and joins that parse texts for their condition."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in lines if re.match(r"\W*(Filter|Join) .*regexp_replace\((origin|destination|datetime)", line)]


def test_handover_conditions_parse_no_text(spark, small_dir):
    assert parsing_conditions(reports.provider_handover_report(spark, small_dir)) == []


def test_ride_pool_conditions_parse_no_text(spark, small_dir):
    assert parsing_conditions(reports.shared_ride_pools(spark, small_dir)) == []
