"""Column-level building blocks: text parsing, grid cells and calendar fields."""

from wayline.functions.points import POINT_PATTERN, clean_point_text, point_lon_lat
from wayline.functions.times import (
    DATETIME_PATTERN,
    calendar_fields,
    parse_trip_datetime,
    time_of_day,
    week_start,
)
from wayline.functions.grid import cell

__all__ = [
    "POINT_PATTERN",
    "DATETIME_PATTERN",
    "point_lon_lat",
    "clean_point_text",
    "parse_trip_datetime",
    "time_of_day",
    "week_start",
    "calendar_fields",
    "cell",
]
