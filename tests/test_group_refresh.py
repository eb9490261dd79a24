"""The summary of restated files equals a rebuild after every batch, however the copies are split."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalized
from wayline.operators.aggregates import group_similar_trips
from wayline.operators.cleaning import clean_trip_lines
from wayline.plans.group_refresh import RestatedGroups
from wayline.schema import ARRIVAL_LINE_SCHEMA, FILE_ARRIVAL_SCHEMA


def made_up_copies(seed: int, n: int = 12):
    """Copies of three files with few groups, so that groups empty and fill again; invented for the test."""
    rng, arrivals, lines = random.Random(seed), [], []
    for arrival in range(n):
        # Two copies share each arrival time, so that the id decides.
        arrivals.append((arrival, rng.choice(["a", "b", "c"]), dt.datetime(2024, 1, 1 + arrival // 2), None, None))
        for trip in range(rng.choice([0, 1, 4])):
            row = (arrival, trip, rng.choice(["X", None]), rng.choice(["POINT (1 1)", "bad"]), "POINT (2 2)", "2024-01-01 06:00:00", rng.choice(["p", "q", None]))
            lines += [row] * rng.choice([1, 2])
    return arrivals, lines


def rebuilt(arrivals, lines):
    latest = arrivals.groupBy("file_name").agg(F.max_by("arrival_id", F.struct("arrived_at", "arrival_id")).alias("arrival_id"))
    return group_similar_trips(clean_trip_lines(lines.join(latest, "arrival_id").withColumnRenamed("trip_no", "line_no")))


@pytest.mark.parametrize("size", [1, 5])
def test_every_batch_leaves_the_summary_of_a_rebuild(spark, scratch, size):
    arrivals, lines = made_up_copies(size, 6 * size if size == 1 else 12)
    groups = RestatedGroups(spark, f"{scratch}/groups", merge_every=2)
    all_lines = spark.createDataFrame(lines, ARRIVAL_LINE_SCHEMA)
    assert groups.read().count() == 0
    for start in range(0, len(arrivals), size):
        batch = spark.createDataFrame(arrivals[start:start + size], FILE_ARRIVAL_SCHEMA)
        groups.apply(batch, all_lines)
        so_far = spark.createDataFrame(arrivals[:start + size], FILE_ARRIVAL_SCHEMA)
        assert normalized(groups.read().collect()) == normalized(rebuilt(so_far, all_lines).collect())
    # A batch that comes again, and one that is older than what is stored, change nothing.
    before = normalized(groups.read().collect())
    for again in (batch, spark.createDataFrame(arrivals[:2], FILE_ARRIVAL_SCHEMA)):
        RestatedGroups(spark, f"{scratch}/groups").apply(again, all_lines)
        assert normalized(groups.read().collect()) == before


def test_a_batch_that_stopped_before_its_changes_is_taken_in_once(spark, scratch, monkeypatch):
    row = ("X", "POINT (1 1)", "POINT (2 2)", "2024-01-01 06:00:00")
    lines = spark.createDataFrame([(1, 1, *row, "p"), (2, 1, *row, "q"), (2, 2, *row, "q")], ARRIVAL_LINE_SCHEMA)
    first, second = (spark.createDataFrame([(i, "a", dt.datetime(2024, 1, i), None, None)], FILE_ARRIVAL_SCHEMA) for i in (1, 2))
    groups = RestatedGroups(spark, f"{scratch}/groups")
    groups.apply(first, lines)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(groups, "sink", stop)
        groups.apply(second, lines)
    assert [(g.trip_count, g.datasources) for g in groups.read().collect()] == [(1, "p")]
    groups.apply(second, lines)
    assert [(g.trip_count, g.datasources) for g in groups.read().collect()] == [(2, "q")]


def test_groups_that_no_copy_touches_are_not_written(spark, scratch):
    lines = spark.createDataFrame(
        [(i, 1, region, "POINT (1 1)", "POINT (2 2)", "2024-01-01 06:00:00", "p") for i, region in ((1, "X"), (2, "Y"), (3, "Z"))], ARRIVAL_LINE_SCHEMA
    )
    groups = RestatedGroups(spark, f"{scratch}/groups")
    copies = [(1, "a", dt.datetime(2024, 1, 1), None, None), (2, "b", dt.datetime(2024, 1, 1), None, None), (3, "b", dt.datetime(2024, 1, 2), None, None)]
    groups.apply(spark.createDataFrame(copies[:2], FILE_ARRIVAL_SCHEMA), lines)
    groups.apply(spark.createDataFrame(copies[2:], FILE_ARRIVAL_SCHEMA), lines)
    written = spark.read.parquet(f"{scratch}/groups/changes/{1:012d}")
    assert {(g.region, g.trip_count) for g in written.collect()} == {("Y", 0), ("Z", 1)}
