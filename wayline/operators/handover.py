"""Trips that two providers both report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.operators.cleaning import distinct_lines, parse_lines_once

ENDS = ["origin_lon", "origin_lat", "destination_lon", "destination_lat"]
MINUTE = 60_000_000  # microseconds


def provider_reports(lines: DataFrame, landed_files: DataFrame, handover_lines: DataFrame) -> DataFrame:
    """Every report of a trip with a time and both points: file, line, provider, datetime and the cells of its ends.

    A landed line's provider is the one that its file's latest landing names;
    lines of files that never landed are left out.
    """
    latest = landed_files.groupBy("file_name").agg(F.max_by("datasource", "landed_at").alias("provider"))
    landed = parse_lines_once(distinct_lines(lines)).join(latest, "file_name")
    passed_on = parse_lines_once(distinct_lines(handover_lines), keep=("provider",))
    columns = ["file_name", "line_no", "provider", "datetime", *[cell(F.col(c)).alias(c) for c in ENDS]]
    return landed.select(*columns).unionByName(passed_on.select(*columns)).dropna()


def double_reports(reports: DataFrame, minutes: int = 5) -> DataFrame:
    """Pairs of reports by different providers between the same cells, at most ``minutes`` apart.

    Time is cut into buckets as long as the limit, so a pair's later report lies
    in the earlier one's bucket or the next. It is offered to both, and each pair
    meets exactly once, in a join on cells and bucket that spreads busy routes
    over time.
    """
    if minutes < 0:
        raise ValueError("minutes must not be negative")
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("datetime"))
    bucket = F.floor(since / (max(minutes, 1) * MINUTE))
    placed = reports.withColumn("bucket", bucket)
    fields = {"file_name": "file", "line_no": "line", "provider": "provider", "datetime": "datetime"}
    first = placed.select("bucket", *ENDS, *[F.col(c).alias(f"first_{n}") for c, n in fields.items()])
    second = placed.select(
        F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"), *ENDS, *[F.col(c).alias(f"second_{n}") for c, n in fields.items()]
    )
    earlier = (F.col("first_datetime") < F.col("second_datetime")) | (
        (F.col("first_datetime") == F.col("second_datetime")) & (F.col("first_provider") < F.col("second_provider"))
    )
    near = F.timestamp_diff("MICROSECOND", F.col("first_datetime"), F.col("second_datetime")) <= minutes * MINUTE
    met = first.join(second, ["bucket", *ENDS]).where((F.col("first_provider") != F.col("second_provider")) & earlier & near)
    return met.select(*[f"{side}_{n}" for side in ("first", "second") for n in fields.values()])
