"""Estimates for quick looks at full scale: sketches, approximate quantiles and sampling."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.functions.times import time_of_day, week_start
from wayline.operators.features import with_origin_cell
from wayline.operators.landing import hours_between, lines_with_landing
from wayline.session import shared_dir

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5% error
# bound sits five standard deviations out.
DISTINCT_RSD = 0.01

# Binary logarithm of the registers of a route sketch: about 0.8% standard error, 8 kB when full.
ROUTE_SKETCH_LOG = 14

# A value outside every coordinate range, standing in for NULL inside sketch keys.
_NULL_CELL = 1.0e9


def approx_distinct_cells_per_region(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct origin cells per region (HyperLogLog++)."""
    cells = with_origin_cell(trips).where(
        F.col("region").isNotNull()
        & F.col("origin_latitude").isNotNull()
        & F.col("origin_longitude").isNotNull()
    )
    # The sketch takes one 64-bit hash per trip: cheaper than hashing a struct,
    # and a collision among a region's cells is vanishingly unlikely.
    key = F.xxhash64("origin_latitude", "origin_longitude")
    return cells.groupBy("region").agg(F.approx_count_distinct(key, rsd).alias("approx_cells"))


def daily_routes(trips: DataFrame) -> DataFrame:
    """Per region and trip day: trips, and a sketch of the distinct routes they took.

    A route is a pair of origin and destination cell. Sketches of any days merge
    into one as if all trips had gone into it, so periods need no trips.
    """
    ends = [cell(F.col(c)) for c in ("origin_lon", "origin_lat", "destination_lon", "destination_lat")]
    known = trips.dropna(subset=["region", "origin_lon", "destination_lon", "trip_date"])
    return known.groupBy("region", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(F.xxhash64(*ends), F.lit(ROUTE_SKETCH_LOG)).alias("routes")
    )


def approx_routes_in_period(days: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Each region's trips, and an estimate of its distinct routes, over the stored days of a period, both ends included."""
    if datetime.date.fromisoformat(first_day) > datetime.date.fromisoformat(last_day):
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    period = days.where(F.col("trip_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return period.groupBy("region").agg(
        F.sum("trips").alias("trip_count"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes")
    )


def _cell_or_marker(column: Column) -> Column:
    return F.coalesce(cell(column), F.lit(_NULL_CELL))


def approx_similar_group_count(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of similar-trip groups per region, without building the groups."""
    # NULL cells become an out-of-range marker so that, say, (NULL, 5) and
    # (5, NULL) hash differently; the sketch then takes one 64-bit hash.
    key = F.xxhash64(
        time_of_day(F.col("datetime")),
        _cell_or_marker(F.col("origin_lat")),
        _cell_or_marker(F.col("origin_lon")),
        _cell_or_marker(F.col("destination_lat")),
        _cell_or_marker(F.col("destination_lon")),
    )
    return (
        trips.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.approx_count_distinct(key, rsd).alias("approx_groups"))
    )


def approx_landing_lag_quantiles(
    trips: DataFrame, landed_files: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 of hours from trip start to its file's first landing."""
    lagged = lines_with_landing(trips, landed_files).where(F.col("datetime").isNotNull())
    lag = hours_between(F.col("datetime"), F.col("first_landed_at"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        lagged.groupBy(F.col("provider").alias("datasource"))
        .agg(q.alias("q"))
        .select("datasource", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_top_origin_cells(trips: DataFrame, share: float = 0.0075) -> DataFrame:
    """Origin cells holding at least ``share`` of all trips with an origin cell.

    One pass over the trips: a combining aggregate counts trips per cell (each
    task's memory is bounded by the cells it sees, never by its trips) and
    the per-cell table - bounded by the grid, not by the data - is
    checkpointed to the shared folder. The total and the cut then read only
    that small table. Counts are exact, so the 0.75% cut keeps every cell
    above 1% and none below 0.5%.
    """
    shared_dir(trips.sparkSession)
    counts = (
        with_origin_cell(trips)
        .where(F.col("origin_latitude").isNotNull() & F.col("origin_longitude").isNotNull())
        .groupBy("origin_latitude", "origin_longitude")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(share * total))


def line_sample(lines: DataFrame, rate: float, seed: int = 17) -> DataFrame:
    """Keep each line with probability ``rate``, decided by a hash of its key.

    Copies of one line share their key, so they are kept or dropped together:
    sampling can run before the de-duplicating shuffle and shrink it.
    """
    if not 0.0 < rate <= 1.0:
        raise ValueError("rate must lie in (0, 1]")
    unit = F.pmod(F.xxhash64(F.col("file_name"), F.col("line_no"), F.lit(seed)), F.lit(1 << 53)) / float(
        1 << 53
    )
    return lines.where(unit < rate)


def sampled_weekly_avg_by_region(sampled_trips: DataFrame, rate: float) -> DataFrame:
    """Scale sampled trips up to an estimate of each region's weekly average."""
    weekly = (
        sampled_trips.where(F.col("region").isNotNull())
        .groupBy("region", week_start(F.col("datetime")).alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return weekly.groupBy("region").agg(
        (F.sum("n") / F.lit(rate) / F.count(F.lit(1))).alias("est_weekly_avg")
    )
