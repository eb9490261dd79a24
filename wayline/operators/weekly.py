"""Monday-based weekly counts, averages, gaps, trends, anomalies and forecasts.

Weeks never get filled in: an average divides by the weeks that hold trips.
Trips without a time form one NULL week of their own, which counts as a week.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.times import week_start
from wayline.operators.features import with_origin_cell
from wayline.operators.filters import BOX_MODES, box_predicate, filter_region
from wayline.schema import BoundingBox

TREND_ORIGIN = _dt.date(2024, 1, 1)


def count_per_week(trips: DataFrame, *keys: str) -> DataFrame:
    return (
        trips.withColumn("week", week_start(F.col("datetime")))
        .groupBy(*keys, "week")
        .agg(F.count(F.lit(1)).alias("weekly_trips"))
    )


def weekly_counts(trips: DataFrame, region: str) -> DataFrame:
    """Trips of one exact region per week."""
    return count_per_week(filter_region(trips, region)).select("week", "weekly_trips")


def weekly_counts_all_regions(trips: DataFrame) -> DataFrame:
    """Trips per (named region, week); the table behind every weekly average."""
    return count_per_week(trips.where(F.col("region").isNotNull()), "region").select(
        "region", "week", "weekly_trips"
    )


def weekly_cell_counts(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Trips per (week, origin cell) for origin cells inside the box."""
    inside = with_origin_cell(trips.where(box_predicate(box, "origin")))
    return (
        inside.withColumn("week", week_start(F.col("datetime")))
        .groupBy("week", "origin_latitude", "origin_longitude")
        .agg(F.count(F.lit(1)).alias("weekly_trips"))
    )


def weekly_avg_region(trips: DataFrame, region: str) -> DataFrame:
    """One row: the region's mean trips per occupied week, to one decimal (NULL if none)."""
    return weekly_counts(trips, region).agg(
        F.round(F.avg("weekly_trips"), 1).alias("weekly_avg_trips")
    )


def weekly_avg_bbox_per_cell(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """One row: mean trips per occupied (week, origin cell) in the box, to one decimal."""
    return weekly_cell_counts(trips, box).agg(
        F.round(F.avg("weekly_trips"), 1).alias("weekly_avg_trips")
    )


def weekly_avg_area(
    trips: DataFrame,
    box: BoundingBox | None = None,
    region: str | None = None,
    mode: str = "origin",
) -> DataFrame:
    """One row: mean kept trips per occupied week, unrounded; 0.0 when nothing is kept.

    ``mode`` picks which end of a trip the box tests: origin, destination or
    either ('both' is a synonym). An unknown mode is an error even without a box.
    """
    if mode not in BOX_MODES:
        raise ValueError(f"unknown location mode {mode!r}; use origin, destination or either")
    kept = trips
    if region is not None:
        kept = filter_region(kept, region)
    if box is not None:
        kept = kept.where(box_predicate(box, mode))
    return count_per_week(kept).agg(
        F.coalesce(F.avg("weekly_trips"), F.lit(0.0)).alias("weekly_avg_trips")
    )


def weekly_avg_by_region(trips: DataFrame) -> DataFrame:
    """Every named region's occupied weeks and mean trips per occupied week."""
    return (
        weekly_counts_all_regions(trips)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            (F.sum("weekly_trips") / F.count(F.lit(1))).alias("weekly_avg_trips"),
        )
    )


def empty_weeks_by_region(trips: DataFrame) -> DataFrame:
    """Mondays between a region's first and last occupied week that hold none of its trips."""
    occupied = (
        trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())
        .select("region", week_start(F.col("datetime")).alias("week"))
        .distinct()
    )
    # The calendar per region is bounded by its time span, not by its trips.
    span = occupied.groupBy("region").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    calendar = span.select(
        "region",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )
    return calendar.join(occupied, ["region", "week"], "left_anti")


def weekly_trend_by_region(trips: DataFrame) -> DataFrame:
    """Week-over-week change per region; a missing previous week counts as 0 trips."""
    weekly = weekly_counts_all_regions(trips).where(F.col("week").isNotNull())
    by_week = Window.partitionBy("region").orderBy("week")
    prev_week = F.lag("week").over(by_week)
    prev_count = F.lag("weekly_trips").over(by_week)
    prev = F.when(prev_week == F.date_sub(F.col("week"), 7), prev_count).otherwise(F.lit(0))
    return (
        weekly.withColumn("prev_trips", prev.cast("long"))
        .withColumn("change", F.col("weekly_trips") - F.col("prev_trips"))
        .select("region", "week", "weekly_trips", "prev_trips", "change")
    )


def weekly_volume_anomalies(trips: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Region weeks far from the region's median week, measured in median absolute deviations."""
    weekly = weekly_counts_all_regions(trips).where(F.col("week").isNotNull())
    medians = weekly.groupBy("region").agg(F.median("weekly_trips").alias("median_trips"))
    with_dev = weekly.join(medians, "region").withColumn(
        "abs_dev", F.abs(F.col("weekly_trips") - F.col("median_trips"))
    )
    mads = with_dev.groupBy("region").agg(F.median("abs_dev").alias("mad"))
    return (
        with_dev.join(mads, "region")
        .where((F.col("mad") > 0) & (F.col("abs_dev") > threshold * F.col("mad")))
        .select(
            "region",
            "week",
            "weekly_trips",
            "median_trips",
            "mad",
            ((F.col("weekly_trips") - F.col("median_trips")) / F.col("mad")).alias("score"),
        )
    )


def forecast_weekly_trips(trips: DataFrame) -> DataFrame:
    """Next week's trips per region from an ordinary least-squares line over its weekly counts.

    x is weeks since 2024-01-01. The line comes from streaming moments
    (covariance and variance), so each region is one small aggregate row.
    """
    weekly = weekly_counts_all_regions(trips).where(F.col("week").isNotNull())
    x = (F.datediff(F.col("week"), F.lit(TREND_ORIGIN)) / 7.0).alias("x")
    points = weekly.select("region", "week", x, F.col("weekly_trips").cast("double").alias("y"))
    fits = (
        points.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("x", "y").alias("cxy"),
            F.var_pop("x").alias("vx"),
            F.avg("x").alias("mx"),
            F.avg("y").alias("my"),
        )
        .where(F.col("n") >= 2)
    )
    # The newest week overall is a scalar subquery, not a join.
    next_week = F.date_add(weekly.agg(F.max("week")).scalar(), 7)
    slope = F.col("cxy") / F.col("vx")
    x_next = F.datediff(next_week, F.lit(TREND_ORIGIN)) / 7.0
    return fits.select(
        "region",
        next_week.alias("next_week"),
        slope.alias("slope"),
        (F.col("my") + slope * (x_next - F.col("mx"))).alias("forecast"),
    )
