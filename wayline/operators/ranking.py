"""Top-k and newest-per-group reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.operators.features import with_origin_cell

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def newest_first_key(datetime: Column, datasource: Column) -> Column:
    """A struct whose minimum is the newest trip, ties to the lowest datasource.

    NULL datetimes sort after every time and NULL datasources after every
    name. ``min`` over it is an ordinary aggregate with a map-side combine, so
    a region holding a third of all trips still ships one row per task.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), datetime)
    return F.struct(
        datetime.isNull().alias("no_time"),
        (-micros).alias("neg_micros"),
        datasource.isNull().alias("no_source"),
        datasource.alias("datasource"),
        datetime.alias("datetime"),
    )


def latest_per_region(trips: DataFrame) -> DataFrame:
    """The newest trip of every region (NULL region included) and its datasource."""
    best = trips.groupBy("region").agg(
        F.min(newest_first_key(F.col("datetime"), F.col("datasource"))).alias("best")
    )
    return best.select("region", F.col("best.datasource").alias("datasource"),
                       F.col("best.datetime").alias("datetime"))


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The k regions with most trips; ties to the lower name, NULL after all names."""
    return (
        trips.groupBy("region")
        .agg(F.count(F.lit(1)).alias("number_of_trips"))
        .orderBy(F.col("number_of_trips").desc(), F.col("region").asc_nulls_last())
        .limit(k)
    )


def trips_in_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """Trips of the k busiest named regions.

    The semi-join's right side holds at most k rows, so broadcasting it is
    safe at any data size.
    """
    top = top_regions(trips, k).where(F.col("region").isNotNull()).select("region")
    return trips.join(F.broadcast(top), "region", "left_semi")


def latest_datasource_top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """For each of the k busiest named regions, the datasource and time of its newest trip.

    One aggregate counts the trips of every region and finds its newest.
    """
    regions = trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(newest_first_key(F.col("datetime"), F.col("datasource"))).alias("best"),
    )
    top = regions.orderBy(F.col("n").desc(), F.col("region").asc_nulls_last()).limit(k)
    return (
        top.where(F.col("region").isNotNull())
        .select("region", "best.datasource", "best.datetime")
        .orderBy(F.col("datetime").desc_nulls_last(), F.col("region"))
    )


def busiest_origin_cells(trips: DataFrame, n: int = 5) -> DataFrame:
    """Each region's n busiest origin cells; ties to the lower latitude, then longitude."""
    counts = (
        with_origin_cell(trips)
        .where(
            F.col("region").isNotNull()
            & F.col("origin_latitude").isNotNull()
            & F.col("origin_longitude").isNotNull()
        )
        .groupBy("region", "origin_latitude", "origin_longitude")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    order = Window.partitionBy("region").orderBy(
        F.col("trip_count").desc(), F.col("origin_latitude"), F.col("origin_longitude")
    )
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("region", "rank", "origin_latitude", "origin_longitude", "trip_count")
    )


def regions_of_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Distinct region texts (NULL included) among the trips of one exact datasource."""
    return trips.where(F.col("datasource") == F.lit(datasource)).select("region").distinct()
