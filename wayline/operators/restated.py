"""Files that arrive again under their name with other content: what changed, and what held when.

The copies of a file follow each other by arrival time, then arrival id, and
each replaces the whole file. A trip is compared with the same trip in the
copy before, so all work is spread over (file, trip) keys and a file with a
third of all lines is no heavier for any task than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.times import week_start
from wayline.operators.cleaning import parse_lines
from wayline.schema import CSV_FIELDS, TRIP_HISTORY_SCHEMA

_TRIP = ["file_name", "trip_no"]


def numbered_copies(arrivals: DataFrame) -> DataFrame:
    """Every arrival with its place among its file's copies, from 1, and the time of the next copy."""
    order = Window.partitionBy("file_name").orderBy("arrived_at", "arrival_id")
    return arrivals.withColumns(
        {"copy_no": F.row_number().over(order), "next_arrived_at": F.lead("arrived_at").over(order)}
    )


def _lines_in_order(copies: DataFrame, lines: DataFrame) -> DataFrame:
    """Each copy's distinct lines with the five texts and copy number of the trip's line before and after.

    The rows are spread by file and trip once; dropping repeated lines and
    looking at the neighbours both work within that.
    """
    columns = ["arrival_id", "file_name", "copy_no", "arrived_at", "next_arrived_at"]
    placed = lines.join(copies.select(*columns), "arrival_id").repartition(*_TRIP)
    order = Window.partitionBy(*_TRIP).orderBy("copy_no")
    texts = F.struct(*CSV_FIELDS)
    return placed.dropDuplicates([*_TRIP, "copy_no"]).withColumns(
        {
            "in_copy_before": F.coalesce(F.lag("copy_no").over(order) == F.col("copy_no") - 1, F.lit(False)),
            "in_copy_after": F.coalesce(F.lead("copy_no").over(order) == F.col("copy_no") + 1, F.lit(False)),
            "same_texts": texts.eqNullSafe(F.lag(texts).over(order)),
        }
    )


def restated_file_changes(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Every arrival with the trips it adds to, withdraws from or changes in the copy before it.

    ``same_bytes`` says whether the copy equals the one before byte for byte,
    and is NULL for a first copy and where the log can't tell.
    """
    copies = numbered_copies(arrivals)
    counts = _lines_in_order(copies, lines).groupBy("arrival_id").agg(
        F.count_if(~F.col("in_copy_before")).alias("added"),
        F.count_if(F.col("in_copy_before") & ~F.col("same_texts")).alias("changed"),
        F.count_if(~F.col("in_copy_after")).alias("gone_next"),
    )
    before = Window.partitionBy("file_name").orderBy("copy_no")

    def differs(column: str):
        return F.coalesce(F.col(column) != F.lag(column).over(before), F.lit(False))

    same_bytes = (
        F.when(F.col("copy_no") == 1, F.lit(None))
        .when(differs("byte_size") | differs("checksum"), F.lit(False))
        .when(F.col("checksum").isNotNull() & F.lag("checksum").over(before).isNotNull(), F.lit(True))
    )
    none = F.lit(0).cast("long")
    return copies.join(counts, "arrival_id", "left").select(
        "arrival_id",
        "file_name",
        "copy_no",
        same_bytes.alias("same_bytes"),
        F.coalesce("added", none).alias("added"),
        F.coalesce(F.lag("gone_next").over(before), none).alias("withdrawn"),
        F.coalesce("changed", none).alias("changed"),
    )


def restated_trip_history(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version of a trip: a longest run of successive copies that hold it with equal texts.

    A version holds from the arrival of its first copy until the arrival of
    the first copy without it; ``valid_to`` is NULL while it still holds.
    """
    run = F.count_if(~(F.col("in_copy_before") & F.col("same_texts"))).over(
        Window.partitionBy(*_TRIP).orderBy("copy_no").rowsBetween(Window.unboundedPreceding, 0)
    )
    versions = (
        _lines_in_order(numbered_copies(arrivals), lines)
        .withColumn("run", run)
        .groupBy(*_TRIP, "run")
        .agg(
            F.min_by("arrival_id", "copy_no").alias("first_arrival_id"),
            F.min("arrived_at").alias("valid_from"),
            F.max_by("next_arrived_at", "copy_no").alias("valid_to"),
            *[F.first(name).alias(name) for name in CSV_FIELDS],
        )
    )
    parsed = parse_lines(
        versions.withColumnRenamed("trip_no", "line_no"), keep=("first_arrival_id", "valid_from", "valid_to")
    )
    return parsed.withColumnRenamed("line_no", "trip_no").select(*TRIP_HISTORY_SCHEMA.fieldNames())


def trips_as_of(history: DataFrame, moment) -> DataFrame:
    """The trips that held at ``moment``, a timestamp without zone or its text."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def weekly_report_revisions(history: DataFrame, days: int = 1) -> DataFrame:
    """Per region and week: trips when the week's report ran, trips now, and those that left or joined since.

    The report on a Monday-based week runs at midnight, ``days`` days after the
    next Monday. A trip whose region or week was corrected leaves one row and
    joins another.
    """
    ran_at = F.col("week").cast("timestamp_ntz") + F.make_dt_interval(F.lit(7 + days))
    then = (F.col("valid_from") <= ran_at) & (F.col("valid_to").isNull() | (F.col("valid_to") > ran_at))
    dated = history.where("datetime IS NOT NULL").withColumn("week", week_start(F.col("datetime")))
    trips = dated.groupBy("region", "week", *_TRIP).agg(
        F.bool_or(then).alias("then"), F.bool_or(F.col("valid_to").isNull()).alias("now")
    )
    return trips.where("then OR now").groupBy("region", "week").agg(
        F.count_if("then").alias("trips_then"), F.count_if("now").alias("trips_now"),
        F.count_if(F.expr("then AND NOT now")).alias("trips_left"), F.count_if(F.expr("now AND NOT then")).alias("trips_joined"),
    )
