"""A map of trip origins in cells that adapt to density: small in a busy city, large in the country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Axis: column, lower end and length of the whole world along it.
AXES = {"lon": ("origin_lon", -180.0, 360.0), "lat": ("origin_lat", -90.0, 180.0)}


def _bound(place: Column, level: Column, low: float, length: float) -> Column:
    """Lower bound of the ``place``-th cell of a level; exact, as halving is."""
    return F.lit(low) + place * (F.lit(length) / F.pow(F.lit(2.0), level))


def _place(value: Column, level: int, low: float, length: float) -> Column:
    """The finest cell that holds a coordinate.

    Adding the offset may round a coordinate across a dividing line, so the
    guess is checked against the exact bounds. The world's upper end belongs to
    the last cell.
    """
    guess = F.floor((value - low) * (2.0**level / length))
    bound = lambda place: _bound(place, F.lit(level), low, length)
    exact = F.when(value < bound(guess), guess - 1).when(value >= bound(guess + 1), guess + 1).otherwise(guess)
    return F.greatest(F.least(exact, F.lit(2**level - 1)), F.lit(0)).cast("long")


def adaptive_trip_map(trips: DataFrame, max_trips: int = 1000, max_level: int = 20) -> DataFrame:
    """The cells of a quadtree over all origins, split while they hold more than ``max_trips``.

    Trips are counted once in the finest cells; those counts, not trips, are then
    added up for all levels together. A cell is shown when its parent is split
    and it isn't. Only cells of ``max_level`` can hold more than ``max_trips``.
    """
    if not 0 <= max_level <= 30 or max_trips < 1:
        raise ValueError("max_level must be 0 to 30 and max_trips at least 1")
    finest = trips.where("origin_lon IS NOT NULL AND origin_lat IS NOT NULL").groupBy(
        *[_place(F.col(c), max_level, low, length).alias(axis) for axis, (c, low, length) in AXES.items()]
    ).agg(F.count(F.lit(1)).alias("n"))
    levels = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
    up = lambda axis: F.expr(f"shiftright({axis}, {max_level} - level)").alias(axis)
    cells = levels.groupBy("level", up("lon"), up("lat")).agg(F.sum("n").alias("trip_count"))
    split = (F.col("trip_count") > max_trips) & (F.col("level") < max_level)
    parents = cells.where(split).select((F.col("level") + 1).alias("level"), F.col("lon").alias("parent_lon"), F.col("lat").alias("parent_lat"))
    whole = cells.where(~split).withColumns({f"parent_{axis}": F.shiftright(axis, 1) for axis in AXES})
    shown = whole.where("level = 0").unionByName(
        whole.where("level > 0").join(parents, ["level", "parent_lon", "parent_lat"], "left_semi"), allowMissingColumns=True
    )
    sides = {
        f"{side}_{axis}": _bound(F.col(axis) + step, F.col("level"), *AXES[axis][1:])
        for side, step in (("min", 0), ("max", 1)) for axis in AXES
    }
    return shown.select("level", *[c.alias(name) for name, c in sides.items()], "trip_count")
