"""The convex outline of each provider's trips in a region, and its share of the trips that start inside.

Each task reduces its origins to one small outline per region and provider, so
only corner points are shuffled, however many trips a provider has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.areas import in_any_box, region_boxes
from wayline.session import shared_dir

PAIR = ["region", "datasource"]
FLAT = 1e-13  # degrees by which a corner must stand out
EDGE = 1e-12  # degrees outside an edge that still count as on it
SHAPE = "region string, datasource string, lons array<double>, lats array<double>"
COUNTS = "region string, datasource string, own_trips long, all_trips long"
BATCHES = 20  # Arrow batches that a task searches for corners at once
PARTS = 64  # parts into which a region's origins are dealt to be counted


def _outermost(points: np.ndarray) -> list:
    """The lower corners of points sorted by x, then y, from left to right."""
    corners: list = []
    for x, y in points.tolist():
        while len(corners) > 1:
            (ax, ay), (bx, by) = corners[-2:]
            if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > FLAT * np.hypot(x - ax, y - ay):
                break
            corners.pop()
        corners.append((x, y))
    return corners


def convex_outline(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex shape around ``points`` (rows of x, y), anticlockwise.

    Points on one line give its two ends, equal points one corner.
    """
    points = np.unique(points, axis=0)
    if len(points) > 2:
        # In a column of equal x only the lowest and highest can be corners.
        first = np.r_[True, points[1:, 0] != points[:-1, 0]]
        points = points[first | np.r_[first[1:], True]]
    if len(points) < 3:
        return points
    return np.array(_outermost(points)[:-1] + _outermost(points[::-1])[:-1])


def _without_inner(points: np.ndarray) -> np.ndarray:
    """The points that can be corners: those not well inside the shape of the outermost in eight directions."""
    if len(points) < 30:
        return points
    x, y = (points - points[0]).T
    around = [np.argmax(reach) for reach in (x, x + y, y, y - x, -x, -x - y, -y, x - y)]
    return points[~_inside(points, points[list(dict.fromkeys(around))], -1e-9)]


def _inside(points: np.ndarray, outline: np.ndarray, edge: float) -> np.ndarray:
    """Whether each point lies left of every edge of an anticlockwise ``outline``, or at most ``edge`` degrees to its right."""
    inside = np.ones(len(points), bool)
    for (x, y), (to_x, to_y) in zip(outline, np.roll(outline, -1, axis=0), strict=True):
        length = max(np.hypot(to_x - x, to_y - y), 1e-300)
        east, north = (to_x - x) / length, (to_y - y) / length
        inside &= east * (points[:, 1] - y) - north * (points[:, 0] - x) >= -edge
    return inside


def _task_outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One outline per region and datasource of a task's rows; only corners and some batches are held."""
    outlines: dict = {}
    while held := list(islice(batches, BATCHES)):
        for pair, rows in pd.concat(held).groupby(PAIR):
            points = _without_inner(rows[["origin_lon", "origin_lat"]].to_numpy())
            outlines[pair] = convex_outline(np.concatenate([outlines[pair], points]) if pair in outlines else points)
    yield pd.DataFrame([(*pair, o[:, 0], o[:, 1]) for pair, o in outlines.items()], columns=[*PAIR, "lons", "lats"])


def _joined_outline(pair: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    outline = convex_outline(np.column_stack([np.concatenate(parts["lons"].tolist()), np.concatenate(parts["lats"].tolist())]))
    return pd.DataFrame([(*pair, outline[:, 0], outline[:, 1])], columns=[*PAIR, "lons", "lats"])


def service_outlines(trips: DataFrame) -> DataFrame:
    """Region, datasource and ``outline``, the corner points around the exact origins of their trips."""
    origins = trips.select(*PAIR, "origin_lon", "origin_lat").dropna()
    parts = origins.mapInPandas(_task_outlines, SHAPE)
    whole = parts.groupBy(*PAIR).applyInPandas(_joined_outline, SHAPE)
    corner = F.transform(F.arrays_zip("lons", "lats"), lambda p: F.struct(p["lons"].alias("lon"), p["lats"].alias("lat")))
    return whole.select(*PAIR, corner.alias("outline"))


def _next_corners(outline):
    """The outline from its second corner on, ending with the first."""
    return F.concat(F.slice(outline, 2, F.size(outline)), F.slice(outline, 1, 1))


def _area(outline):
    """Shoelace sum, measured from the first corner so that no digits are lost."""
    lon, lat = F.get(outline, 0)["lon"], F.get(outline, 0)["lat"]
    turned = F.zip_with(
        outline, _next_corners(outline),
        lambda a, b: (a["lon"] - lon) * (b["lat"] - lat) - (b["lon"] - lon) * (a["lat"] - lat),
    )
    return F.when(F.size(outline) < 3, F.lit(0.0)).otherwise(F.aggregate(turned, F.lit(0.0), lambda total, x: total + x) / 2)


def _trips_inside(origins: pd.DataFrame, shapes: pd.DataFrame) -> pd.DataFrame:
    """For every shape of a region its own trips and all trips inside, among one part of the region's origins."""
    points, n = origins[["origin_lon", "origin_lat"]].to_numpy(), origins["n"].to_numpy()
    found = []
    for shape in shapes.itertuples():
        own = (origins["datasource"] == shape.datasource).to_numpy(bool)
        outline = np.column_stack([shape.lons, shape.lats])
        near = ((points >= outline.min(axis=0) - EDGE) & (points <= outline.max(axis=0) + EDGE)).all(axis=1)
        near[near] = _inside(points[near], outline, EDGE)
        found.append((shape.region, shape.datasource, n[own].sum(), n[own | near].sum()))
    return pd.DataFrame(found, columns=[*PAIR, "own_trips", "all_trips"])


def provider_service_areas(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Each provider's outline in a region, its size in square degrees and the provider's share of the trips inside.

    Only trips whose origin lies in a valid area of their region count.
    ``all_trips`` holds those of every provider, and of none, on the edge
    included. A region's origins are dealt into parts that each meet all its
    shapes, so a busy region is spread over many tasks.
    """
    shared_dir(trips.sparkSession)
    # Origins and outlines are read twice each, so both are stored.
    origins = (
        trips.where("origin_lon IS NOT NULL").join(region_boxes(areas), "region")
        .where(in_any_box("boxes", F.col("origin_lat"), F.col("origin_lon")))
        .groupBy(*PAIR, "origin_lon", "origin_lat").agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    outlines = service_outlines(origins).checkpoint()
    part = F.pmod(F.xxhash64("origin_lon", "origin_lat"), F.lit(PARTS)).cast("int")
    shapes = outlines.select(
        *PAIR, F.col("outline.lon").alias("lons"), F.col("outline.lat").alias("lats"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
    )
    inside = origins.withColumn("part", part).groupBy("region", "part").cogroup(shapes.groupBy("region", "part"))
    counts = inside.applyInPandas(_trips_inside, COUNTS).groupBy(*PAIR).agg(
        F.sum("own_trips").alias("own_trips"), F.sum("all_trips").alias("all_trips")
    )
    return outlines.join(counts, PAIR).select(
        *PAIR, "outline", _area(F.col("outline")).alias("area"), "own_trips", "all_trips", (F.col("own_trips") / F.col("all_trips")).alias("share")
    )
