"""Fixed schemas of the feed tables and of the stored tables, and the bounding box."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import types as T

from wayline.functions.grid import CELL_MARGIN, cell

# The five text fields of a landed trip CSV line, in header order.
CSV_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

RAW_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CSV_FIELDS])

TRIP_LINE_SCHEMA = T.StructType(
    RAW_CSV_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

HANDOVER_LINE_SCHEMA = T.StructType([*TRIP_LINE_SCHEMA.fields, T.StructField("provider", T.StringType(), True)])

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("datasource", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

REGION_AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType(), True),
        T.StructField("area_name", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("min_lat", T.DoubleType(), True),
        T.StructField("max_lat", T.DoubleType(), True),
        T.StructField("min_lon", T.DoubleType(), True),
        T.StructField("max_lon", T.DoubleType(), True),
    ]
)

# The log of a folder whose files may come again with other content, and the lines of every copy.
FILE_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("byte_size", T.LongType(), True),
        T.StructField("checksum", T.StringType(), True),
    ]
)

ARRIVAL_LINE_SCHEMA = T.StructType(
    [T.StructField("arrival_id", T.LongType(), True), T.StructField("trip_no", T.LongType(), True)]
    + RAW_CSV_SCHEMA.fields
)

# The clean trip fact table; trip_date is its partition column.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("origin_lon", T.DoubleType(), True),
        T.StructField("origin_lat", T.DoubleType(), True),
        T.StructField("destination_lon", T.DoubleType(), True),
        T.StructField("destination_lat", T.DoubleType(), True),
        T.StructField("datetime", T.TimestampNTZType(), True),
        T.StructField("datasource", T.StringType(), True),
        T.StructField("trip_date", T.DateType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()

# Corrected trips: the fact table's columns and whether the provider had written latitude first.
CURATED_TRIP_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("axes_swapped", T.BooleanType(), True)])

# Every version of every restated trip, with the time it held.
TRIP_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("trip_no", T.LongType(), True),
        T.StructField("first_arrival_id", T.LongType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
    ]
    + TRIP_SCHEMA.fields[:8]
)

GROUP_KEYS = [
    "region",
    "time_of_day",
    "origin_latitude",
    "origin_longitude",
    "destination_latitude",
    "destination_longitude",
]

GROUPED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("time_of_day", T.StringType(), True),
        T.StructField("origin_latitude", T.DoubleType(), True),
        T.StructField("origin_longitude", T.DoubleType(), True),
        T.StructField("destination_latitude", T.DoubleType(), True),
        T.StructField("destination_longitude", T.DoubleType(), True),
        T.StructField("trip_count", T.LongType(), True),
        T.StructField("datasources", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude/longitude box; latitude is y, longitude is x.

    Fields are keyword-only so that a swapped box cannot be passed by
    position. A box with ``min > max`` on either axis is rejected. There is no
    wrap at longitude 180.
    """

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __init__(self, *, min_lat: float, max_lat: float, min_lon: float, max_lon: float):
        for name, value in (("min_lat", min_lat), ("max_lat", max_lat),
                            ("min_lon", min_lon), ("max_lon", max_lon)):
            if value is None:
                raise ValueError(f"bounding box {name} is missing")
        if min_lat > max_lat:
            raise ValueError(f"min_lat {min_lat} is greater than max_lat {max_lat}")
        if min_lon > max_lon:
            raise ValueError(f"min_lon {min_lon} is greater than max_lon {max_lon}")
        object.__setattr__(self, "min_lat", float(min_lat))
        object.__setattr__(self, "max_lat", float(max_lat))
        object.__setattr__(self, "min_lon", float(min_lon))
        object.__setattr__(self, "max_lon", float(max_lon))

    def contains_cell(self, lat_cell: Column, lon_cell: Column) -> Column:
        """True when the cell lies inside the box (bounds inclusive); NULL cells give NULL."""
        return lat_cell.between(self.min_lat, self.max_lat) & lon_cell.between(
            self.min_lon, self.max_lon
        )

    def contains_point_cell(self, lat: Column, lon: Column) -> Column:
        """Cell test on raw coordinates, led by a raw range Parquet can push down."""
        near = lat.between(self.min_lat - CELL_MARGIN, self.max_lat + CELL_MARGIN) & lon.between(
            self.min_lon - CELL_MARGIN, self.max_lon + CELL_MARGIN
        )
        return near & self.contains_cell(cell(lat), cell(lon))

