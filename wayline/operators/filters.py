"""Row filters over clean trips: by region, datasource and bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.schema import TRIP_COLUMNS, BoundingBox

BOX_MODES = {"origin": "origin", "destination": "destination", "either": "either", "both": "either"}


def filter_region(trips: DataFrame, region: str) -> DataFrame:
    """Trips whose region text equals ``region`` exactly (case, spaces, accents matter)."""
    return trips.where(F.col("region") == F.lit(region))


def filter_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Trips whose datasource text equals ``datasource`` exactly."""
    return trips.where(F.col("datasource") == F.lit(datasource))


def _origin_inside(box: BoundingBox):
    return box.contains_point_cell(F.col("origin_lat"), F.col("origin_lon"))


def _destination_inside(box: BoundingBox):
    return box.contains_point_cell(F.col("destination_lat"), F.col("destination_lon"))


def box_predicate(box: BoundingBox, mode: str = "origin"):
    """Cell-in-box predicate for one end of a trip or for either end."""
    if mode not in BOX_MODES:
        raise ValueError(f"unknown location mode {mode!r}; use origin, destination or either")
    mode = BOX_MODES[mode]
    if mode == "origin":
        return _origin_inside(box)
    if mode == "destination":
        return _destination_inside(box)
    return F.coalesce(_origin_inside(box), F.lit(False)) | F.coalesce(
        _destination_inside(box), F.lit(False)
    )


def bbox_origin(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Trips whose origin cell lies in the box, with the two origin cells."""
    return trips.where(_origin_inside(box)).select(
        *TRIP_COLUMNS,
        cell(F.col("origin_lat")).alias("origin_latitude"),
        cell(F.col("origin_lon")).alias("origin_longitude"),
    )


def bbox_destination(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Trips whose destination cell lies in the box, with the two destination cells."""
    return trips.where(_destination_inside(box)).select(
        *TRIP_COLUMNS,
        cell(F.col("destination_lat")).alias("destination_latitude"),
        cell(F.col("destination_lon")).alias("destination_longitude"),
    )


def bbox_either(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Trips with the origin or the destination cell in the box, each trip once.

    One filter with OR, so a trip with both ends inside is never doubled and no
    union or de-duplication shuffle is needed.
    """
    origin = F.coalesce(_origin_inside(box), F.lit(False))
    destination = F.coalesce(_destination_inside(box), F.lit(False))
    flagged = trips.select(
        *TRIP_COLUMNS,
        origin.alias("origin_inside"),
        destination.alias("destination_inside"),
    )
    return flagged.where(F.col("origin_inside") | F.col("destination_inside"))
