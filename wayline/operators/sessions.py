"""When each provider was at work in each region: unbroken runs of trips.

Trips are first counted per block of time as long as the allowed gap. Two trips
of one block can't be further apart than that, so a block never lies in two
sessions, and a busy provider sends one row per block, not its trips. Only the
blocks of a region and provider, which the calendar bounds, are read in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["region", "datasource"]


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _gap(minutes: float) -> int:
    if minutes < 0:
        raise ValueError("gap_minutes must not be negative")
    return round(minutes * 60_000_000)


def activity_blocks(trips: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """First and last time and number of the trips of each region, datasource and block; trips missing one are left out."""
    since = _micros(F.col("datetime"))
    block = since - F.pmod(since, F.lit(max(_gap(gap_minutes), 1)))
    return trips.dropna(subset=[*PAIR, "datetime"]).groupBy(*PAIR, block.alias("block")).agg(
        F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"), F.count(F.lit(1)).alias("trip_count")
    )


def join_blocks(blocks: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """Sessions: blocks follow each other in one session if at most the gap lies between their trips, the limit included."""
    in_order = Window.partitionBy(*PAIR).orderBy("session_start")
    pause = _micros(F.col("session_start")) - _micros(F.lag("session_end").over(in_order))
    opens = blocks.withColumn("opens", F.coalesce(pause > _gap(gap_minutes), F.lit(True)))
    numbered = opens.withColumn("session", F.count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PAIR, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("trip_count").alias("trip_count")
    ).drop("session")


def provider_sessions(trips: DataFrame, gap_minutes: float = 60) -> DataFrame:
    """One row per longest run of a region's and datasource's trips that each start at most the gap after the one before."""
    return join_blocks(activity_blocks(trips, gap_minutes), gap_minutes)
