"""Landing-log reports: late lines, file reconciliation, delays and label mismatches.

A file's provider is the datasource the landing log records for it; its
first landing is the earliest ``landed_at``. Lines meet the log through one
equi-join on ``file_name`` against a per-file table (one row per file, about
one per 500 lines); adaptive execution broadcasts it only when its measured
size is small enough and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


HOUR_MICROS = 3_600_000_000.0


def hours_between(start, end):
    """Fractional hours from ``start`` to ``end`` (timestamp_ntz columns)."""
    return F.timestamp_diff("MICROSECOND", start, end) / HOUR_MICROS


def file_landings(landed_files: DataFrame) -> DataFrame:
    """One row per file: provider, landings, first and last landing, latest declared rows."""
    return landed_files.groupBy("file_name").agg(
        F.min("datasource").alias("provider"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("declared_rows", "landed_at").alias("declared_rows"),
    )


def lines_with_landing(trips: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Clean trips with their file's provider and first landing time."""
    files = file_landings(landed_files).select("file_name", "provider", "first_landed_at")
    return trips.join(files, "file_name", "inner")


def late_lines_report(trips: DataFrame, landed_files: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per provider: distinct lines, timed lines, lines later than ``late_hours``, worst lag."""
    lagged = lines_with_landing(trips, landed_files).withColumn(
        "lag_hours", hours_between(F.col("datetime"), F.col("first_landed_at"))
    )
    return lagged.groupBy(F.col("provider").alias("datasource")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("datetime").alias("timed_lines"),
        F.count_if(F.col("lag_hours") > late_hours).alias("late_lines"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def reconcile_landed_files(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each landed file's declared line count against the distinct lines received."""
    received = (
        lines.select("file_name", "line_no")
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("received_rows"))
    )
    files = file_landings(landed_files)
    return finish_reconciliation(files.join(received, "file_name", "left"))


def finish_reconciliation(joined: DataFrame) -> DataFrame:
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == received, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_name",
        F.col("provider").alias("datasource"),
        "landings",
        "first_landed_at",
        "last_landed_at",
        "declared_rows",
        received.alias("received_rows"),
        status.alias("status"),
    )


def file_trip_day(file_name, datasource):
    """The yyyy-MM-dd path segment that follows the provider segment."""
    parts = F.split(file_name, "/")
    pos = F.array_position(parts, datasource)
    return F.try_to_date(F.try_element_at(parts, (pos + 1).cast("int")), "yyyy-MM-dd")


def landing_delay_by_datasource(landed_files: DataFrame) -> DataFrame:
    """How long after its trip day a provider's files land, and how many are resent."""
    files = landed_files.groupBy("datasource", "file_name").agg(
        F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first_landed_at")
    )
    day_end = F.date_add(file_trip_day(F.col("file_name"), F.col("datasource")), 1).cast(
        "timestamp_ntz"
    )
    delays = files.withColumn("delay_hours", hours_between(day_end, F.col("first_landed_at")))
    return delays.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("landings") > 1).alias("resent_files"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def datasource_mismatch(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Distinct lines whose datasource text is NULL or differs from their file's provider.

    Copies of a line share their text, so the mismatch test runs before the
    de-duplication and only mismatching lines cross its shuffle.
    """
    providers = file_landings(landed_files).select("file_name", "provider")
    joined = lines.select("file_name", "line_no", "datasource").join(providers, "file_name", "inner")
    mismatching = joined.where(~F.col("datasource").eqNullSafe(F.col("provider")))
    return mismatching.dropDuplicates(["file_name", "line_no"]).select(
        "file_name",
        "line_no",
        F.col("datasource").alias("line_datasource"),
        F.col("provider").alias("file_datasource"),
    )


def duplicate_trip_report(lines: DataFrame) -> DataFrame:
    """Trips reported more than once in one file under different line numbers.

    One aggregate over (file, five raw fields): the set of line numbers drops
    resent copies of a line (they share their number) and its size counts the
    copies, so no separate de-duplicating shuffle is needed.
    """
    fields = ["file_name", "region", "origin_coord", "destination_coord", "datetime", "datasource"]
    return (
        lines.groupBy(*fields)
        .agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
        .where(F.size("line_nos") >= 2)
        .select(*fields, F.size("line_nos").cast("long").alias("copies"), "line_nos")
    )


def ingest_audit(trips: DataFrame) -> DataFrame:
    """One row: clean trips and those missing an origin, destination or time."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("origin_lon").isNull()).alias("null_origin"),
        F.count_if(F.col("destination_lon").isNull()).alias("null_destination"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
    )


def provider_silence_gaps(trips: DataFrame, landed_files: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of whole days inside a provider's active period with none of its trips.

    A trip's provider is its file's provider in the landing log. The active
    period runs from the provider's first to its last trip day. Each gap of at
    least ``min_days`` days gives one row with its first and last silent day.
    Trips are first reduced to distinct (provider, day) pairs, so the window
    only ever sees calendar-bounded rows.
    """
    days = (
        lines_with_landing(trips.where(F.col("trip_date").isNotNull()), landed_files)
        .select(F.col("provider").alias("datasource"), "trip_date")
        .distinct()
    )
    following = F.lead("trip_date").over(Window.partitionBy("datasource").orderBy("trip_date"))
    gaps = days.withColumn("next_day", following).where(
        F.datediff(F.col("next_day"), F.col("trip_date")) > 1
    )
    return gaps.select(
        "datasource",
        F.date_add("trip_date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "trip_date") - 1).alias("silent_days"),
    ).where(F.col("silent_days") >= min_days)
