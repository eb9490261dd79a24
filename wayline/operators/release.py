"""Trip flows fit to be published: no row stands for a rare journey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.grid import CELL_DECIMALS, cell
from wayline.functions.times import time_of_day

ENDS = {"origin_latitude": "origin_lat", "origin_longitude": "origin_lon",
        "destination_latitude": "destination_lat", "destination_longitude": "destination_lon"}


def anonymous_flows(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Trips by time of day and cells of both ends, in groups of ``min_trips`` or more.

    Groups too small in the fine grid are pooled by whole degrees. What stays too
    small there, and trips without both points, is counted in one row with only
    ``trip_count`` filled. Trips are counted once; later steps see only counts.
    """
    known = F.col("origin_lat").isNotNull() & F.col("destination_lat").isNotNull()
    fine = {name: F.when(known, cell(F.col(c))) for name, c in ENDS.items()}
    wide = {f"wide_{name}": F.when(known, cell(F.col(c), 0)) for name, c in ENDS.items()}
    part = F.when(known, time_of_day(F.col("datetime")))
    counts = trips.groupBy(part.alias("time_of_day"), *[c.alias(n) for n, c in (fine | wide).items()]).agg(F.count(F.lit(1)).alias("n"))
    small = F.sum("n").over(Window.partitionBy("time_of_day", *fine)) < min_trips
    counts = counts.withColumn("left_over", F.when(small, F.col("n")).otherwise(0))
    pooled = F.sum("left_over").over(Window.partitionBy("time_of_day", *wide))
    grid = F.when(F.col("time_of_day").isNull(), None).when(F.col("left_over") == 0, 10.0**-CELL_DECIMALS).when(pooled >= min_trips, 1.0)
    shown = counts.withColumn("grid", grid).select(
        "grid", F.when(F.col("grid").isNotNull(), F.col("time_of_day")).alias("time_of_day"),
        *[F.when(F.col("grid") == 1.0, F.col(f"wide_{n}")).when(F.col("grid") < 1.0, F.col(n)).alias(n) for n in fine], "n",
    )
    return shown.groupBy("grid", "time_of_day", *fine).agg(F.sum("n").alias("trip_count"))
