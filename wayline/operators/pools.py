"""Trips that could have shared one vehicle."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.aggregates import datasource_list
from wayline.operators.cleaning import distinct_trips, parse_lines_once
from wayline.operators.features import with_cells

_ROUTE = ["region", "origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude"]


def _pool_openings(limit: int):
    """Give every start the time its pool opened; rows come by route and time, and only the open pool is kept."""

    def openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_route, opened = None, 0
        for batch in batches:
            found = []
            for *route, start in zip(*(batch[c] for c in _ROUTE), batch["start"]):
                if route != open_route or start > opened + limit:
                    open_route, opened = route, start
                found.append(opened)
            yield batch.assign(opened=pd.Series(found, index=batch.index, dtype="int64"))

    return openings


def shared_ride_pools(lines: DataFrame, minutes: float = 15) -> DataFrame:
    """Pools of two or more trips of one region, origin cell and destination cell that start close together.

    The earliest trip opens a pool, which takes every trip starting at most
    ``minutes`` after it; the next trip opens the next pool. Trips reported
    twice in a file count once. Where one pool ends depends on where the one
    before began, which no window function follows, so a route's start times
    are read in order. Equal starts are counted before that: a busy route
    sends one row per start time and provider, and no route is held in memory.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    starts = (
        with_cells(parse_lines_once(distinct_trips(lines)))
        .dropna(subset=[*_ROUTE, "datetime"])
        .groupBy(*_ROUTE, F.timestamp_diff("MICROSECOND", epoch, F.col("datetime")).alias("start"), "datasource")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition(*_ROUTE)
        .sortWithinPartitions(*_ROUTE, "start")
    )
    limit = round(minutes * 60_000_000)
    pooled = starts.mapInPandas(_pool_openings(limit), f"{_ddl(starts)}, opened long")
    per_source = pooled.groupBy(*_ROUTE, "opened", "datasource").agg(
        F.max("start").alias("last"), F.sum("n").alias("n")
    )
    pools = per_source.groupBy(*_ROUTE, "opened").agg(
        F.max("last").alias("last"),
        F.sum("n").alias("trip_count"),
        datasource_list(F.col("datasource")).alias("datasources"),
    )
    return pools.where("trip_count >= 2").select(
        *_ROUTE,
        F.timestamp_add("MICROSECOND", F.col("opened"), epoch).alias("first_start"),
        F.timestamp_add("MICROSECOND", F.col("last"), epoch).alias("last_start"),
        "trip_count",
        "datasources",
    )


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
