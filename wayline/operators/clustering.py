"""k-means hotspots of trip origins in one region.

The points stay on the executors (cached, and checkpointed to the shared
folder); each round is one global aggregate returning one row - per-cluster sums
and counts and how many points changed cluster - so only k centres ever
reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.operators.filters import filter_region
from wayline.operators.ranking import busiest_origin_cells
from wayline.session import shared_dir

KMEANS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center_lon", T.DoubleType(), True),
        T.StructField("center_lat", T.DoubleType(), True),
        T.StructField("trip_count", T.LongType(), False),
    ]
)


def nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared distance; ties go to the lower index."""
    candidates = [
        F.struct(
            ((F.col("x") - F.lit(cx)) * (F.col("x") - F.lit(cx))
             + (F.col("y") - F.lit(cy)) * (F.col("y") - F.lit(cy))).alias("d"),
            F.lit(i).alias("i"),
        )
        for i, (cx, cy) in enumerate(centres)
    ]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return best.getField("i")


def origin_hotspot_kmeans(trips: DataFrame, region: str, k: int = 5, max_rounds: int = 100) -> DataFrame:
    """k origin hotspots of one region by Lloyd's k-means.

    Starts from the centres of the region's k busiest origin cells (cluster_id
    = rank - 1), assigns points to the nearest centre and moves centres to
    their points' mean until no point changes cluster or ``max_rounds`` pass.
    A centre without points stays where it is.
    """
    spark = trips.sparkSession
    shared_dir(spark)
    points = (
        filter_region(trips, region)
        .where(F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull())
        .select(F.col("origin_lon").alias("x"), F.col("origin_lat").alias("y"))
        .checkpoint(eager=True)
        .cache()
    )
    # Seeds come from the stored points, so the lines are read only once.
    seeds = (
        busiest_origin_cells(
            points.select(F.lit(region).alias("region"), F.col("x").alias("origin_lon"),
                          F.col("y").alias("origin_lat")),
            n=k,
        )
        .orderBy("rank")
        .select("origin_longitude", "origin_latitude")
        .collect()
    )
    if not seeds:
        points.unpersist()
        return spark.createDataFrame([], KMEANS_SCHEMA)
    centres = [(float(r[0]), float(r[1])) for r in seeds]
    previous: list[tuple[float, float]] | None = None
    counts = [0] * len(centres)
    k_found = len(centres)
    for round_no in range(1, max_rounds + 1):
        current = nearest_centre(centres)
        before = nearest_centre(previous) if previous is not None else F.lit(-1)
        labelled = points.select(current.alias("c"), before.alias("p"), "x", "y")
        # One global aggregate with k columns per statistic: every task
        # combines its points, and only k small sums leave each task.
        sums = []
        for i in range(k_found):
            mine = F.col("c") == F.lit(i)
            sums += [
                F.count_if(mine).alias(f"n{i}"),
                F.sum(F.when(mine, F.col("x"))).alias(f"sx{i}"),
                F.sum(F.when(mine, F.col("y"))).alias(f"sy{i}"),
            ]
        stats = labelled.agg(F.count_if(F.col("c") != F.col("p")).alias("moved"), *sums).first()
        moved_centres = list(centres)
        counts = [0] * k_found
        for i in range(k_found):
            n = stats[f"n{i}"]
            counts[i] = n
            if n:
                moved_centres[i] = (stats[f"sx{i}"] / n, stats[f"sy{i}"] / n)
        previous, centres = centres, moved_centres
        if round_no > 1 and stats["moved"] == 0:
            break
    points.unpersist()
    rows = [(i, cx, cy, counts[i]) for i, (cx, cy) in enumerate(centres)]
    return spark.createDataFrame(rows, KMEANS_SCHEMA)
