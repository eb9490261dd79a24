"""Trips stored by place, so that a question about a box opens only the files near it.

Rows are ordered along a curve that halves the map in turn by longitude and
latitude, which keeps neighbours together on both axes; a plain sort would only
do so on its first. Each file then covers a small part of the map. Its bounds
stand in a small table beside the trips, one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.grid import CELL_MARGIN
from wayline.schema import TRIP_SCHEMA, BoundingBox

BITS = 24  # halvings of each axis: about 2 m


def curve_place(lon: Column, lat: Column) -> Column:
    """Place on the curve: the binary digits of both coordinates in turn. NULL where a coordinate is."""
    place = F.lit(0).cast("long")
    for value, low, length, shift in ((lon, -180.0, 360.0, 1), (lat, -90.0, 180.0, 0)):
        digits = F.least(F.floor((value - low) * (2**BITS / length)), F.lit(2**BITS - 1)).cast("long")
        # Half the digits move up by their number, until every other place is free.
        for step, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            digits = digits.bitwiseOR(F.shiftleft(digits, step)).bitwiseAND(F.lit(kept))
        place = place.bitwiseOR(F.shiftleft(digits, shift))
    return F.when(lon.isNotNull() & lat.isNotNull(), place)


def write_map_table(trips: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the table at ``path`` with ``trips``, ordered by origin.

    ``files`` is the number of ranges; without it Spark sizes them. Where very
    many trips share one origin, the line key splits them over several files. A
    run that stops before the bounds are written leaves bounds of files that are
    gone: reading then fails until the table is written again.
    """
    keyed = trips.withColumn("place", curve_place(F.col("origin_lon"), F.col("origin_lat")))
    keys = ["place", "file_name", "line_no"]
    ranged = keyed.repartitionByRange(files, *keys) if files else keyed.repartitionByRange(*keys)
    ranged.sortWithinPartitions("place").drop("place").write.mode("overwrite").parquet(f"{path}/trips")
    stored = trips.sparkSession.read.schema(TRIP_SCHEMA).parquet(f"{path}/trips")
    bounds = [f(f"origin_{c}").alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("lat", "lon")]
    stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(*bounds).write.mode("overwrite").parquet(f"{path}/bounds")


def read_near_box(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    """The trips of all files that may hold an origin whose cell lies in ``box``; filter them by the box itself."""
    near = (
        (F.col("max_lat") >= box.min_lat - CELL_MARGIN) & (F.col("min_lat") <= box.max_lat + CELL_MARGIN)
        & (F.col("max_lon") >= box.min_lon - CELL_MARGIN) & (F.col("min_lon") <= box.max_lon + CELL_MARGIN)
    )
    files = [row.file for row in spark.read.parquet(f"{path}/bounds").where(near).select("file").collect()]
    if not files:
        return spark.createDataFrame([], TRIP_SCHEMA)
    return spark.read.schema(TRIP_SCHEMA).parquet(*[f"{path}/trips/{name}" for name in files])
