"""Derived trip fields: grid cells, time of day and calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.functions.times import calendar_fields, time_of_day


def with_origin_cell(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"origin_latitude": cell(F.col("origin_lat")), "origin_longitude": cell(F.col("origin_lon"))}
    )


def with_destination_cell(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "destination_latitude": cell(F.col("destination_lat")),
            "destination_longitude": cell(F.col("destination_lon")),
        }
    )


def with_cells(trips: DataFrame) -> DataFrame:
    return with_destination_cell(with_origin_cell(trips))


def trip_features(trips: DataFrame) -> DataFrame:
    """Every clean trip with its cells, time of day, hour, weekday, month and week."""
    fields = calendar_fields(F.col("datetime"))
    return with_cells(trips).select(
        "file_name",
        "line_no",
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
        time_of_day(F.col("datetime")).alias("time_of_day"),
        fields["hour"].alias("hour"),
        fields["day_of_week"].alias("day_of_week"),
        fields["month"].alias("month"),
        fields["week"].alias("week"),
    )
