"""Jobs that keep the stored trips fit to report from: corrected, checked, withdrawn and versioned.

Tables go to the paths given by the caller or, without one, below a fresh
folder in the shared checkpoint folder, and are returned as read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.operators import aggregates, curation, release, restated
from wayline.operators.cleaning import clean_trip_lines, distinct_lines, distinct_trips, parse_lines
from wayline.plans.etl import ingest_lines
from wayline.plans.group_refresh import RestatedGroups
from wayline.plans.saved_sql import print_rows
from wayline.schema import ARRIVAL_LINE_SCHEMA, CURATED_TRIP_SCHEMA, TRIP_HISTORY_SCHEMA
from wayline.session import job_dir, remove_job_dir
from wayline.sources.store import (
    read_fact_table,
    read_summary_table,
    remove_from_days,
    write_fact_table,
    write_summary_table,
)
from wayline.sources.tables import (
    read_arrival_lines,
    read_file_arrivals,
    read_landed_files,
    read_region_areas,
    read_trip_lines,
)


def build_curated_trips(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store one corrected row per real trip, by trip day, replacing any earlier copy."""
    path = table_path or job_dir(spark, "curated_trips")
    trips = curation.curated_trips(
        read_trip_lines(spark, data_dir), read_landed_files(spark, data_dir), read_region_areas(spark, data_dir)
    )
    write_fact_table(trips, path)
    return read_fact_table(spark, path, CURATED_TRIP_SCHEMA)


def publish_checked_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_faulty_share: float = 0.02
) -> DataFrame:
    """Publish the trips of sound files, hold back the others' raw lines, and return every file's verdict.

    Writes ``files`` (the verdicts), ``trips`` (clean trips of published
    files) and ``held_lines`` (distinct raw lines of held files) below
    ``work_dir`` and prints each held file with its reasons.
    """
    work = (work_dir or job_dir(spark, "checked_files")).rstrip("/")
    lines = read_trip_lines(spark, data_dir)
    verdicts = curation.checked_files(lines, read_landed_files(spark, data_dir), max_faulty_share)
    verdicts.write.mode("overwrite").parquet(f"{work}/files")
    files = spark.read.parquet(f"{work}/files")
    published, held = files.where("status = 'published'"), files.where("status = 'held'")
    write_fact_table(clean_trip_lines(lines.join(published.select("file_name"), "file_name", "left_semi")), f"{work}/trips")
    held_lines = distinct_lines(lines.join(held.select("file_name"), "file_name", "left_semi"))
    held_lines.write.mode("overwrite").parquet(f"{work}/held_lines")
    print_rows(held.select("file_name", "reasons").orderBy("file_name"))
    return files


def withdraw_provider(
    spark: SparkSession, landed_files: DataFrame, provider: str, fact_path: str, summary_path: str
) -> DataFrame:
    """Remove the trips of every file the landing log gives to ``provider``; return the new summary.

    Only days with such trips are rewritten. The summary is built again from
    the trips that stay, so a run that stopped between the two tables is
    mended by running it again.
    """
    files = landed_files.where(F.col("datasource") == provider).select("file_name").distinct()
    remove_from_days(spark, fact_path, files, ["file_name"])
    write_summary_table(aggregates.group_similar_trips(read_fact_table(spark, fact_path)), summary_path)
    return read_summary_table(spark, summary_path)


def remove_provider(
    spark: SparkSession, data_dir: str, provider: str = "scootly", work_dir: str | None = None
) -> DataFrame:
    """Load the fact table and its summary, then take a departing provider's trips out of both."""
    work = (work_dir or job_dir(spark, "without_provider")).rstrip("/")
    fact_path, summary_path = f"{work}/trips", f"{work}/grouped_trips"
    ingest_lines(read_trip_lines(spark, data_dir), fact_path)
    write_summary_table(aggregates.group_similar_trips(read_fact_table(spark, fact_path)), summary_path)
    return withdraw_provider(spark, read_landed_files(spark, data_dir), provider, fact_path, summary_path)


def anonymous_trip_release(spark: SparkSession, data_dir: str, min_trips: int = 10, table_path: str | None = None) -> DataFrame:
    """Store trip flows for publication, replacing any earlier copy; no row stands for fewer than ``min_trips`` trips."""
    path = table_path or job_dir(spark, "anonymous_trips")
    trips = parse_lines(distinct_trips(read_trip_lines(spark, data_dir)))
    release.anonymous_flows(trips, min_trips).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def restated_trip_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store every version of every restated trip with the time it held, replacing any earlier copy."""
    path = table_path or job_dir(spark, "trip_history")
    history = restated.restated_trip_history(
        read_file_arrivals(spark, data_dir), read_arrival_lines(spark, data_dir)
    )
    write_fact_table(history, path)
    return read_fact_table(spark, path, TRIP_HISTORY_SCHEMA)


def restated_groups_refresh(
    spark: SparkSession, data_dir: str, table_path: str | None = None, period: str = "month"
) -> DataFrame:
    """Replay the log of restated files in batches of a ``period``, updating the similar-trip summary after each.

    The lines are staged by batch once, so each batch reads only its own.
    """
    groups = RestatedGroups(spark, table_path or job_dir(spark, "restated_groups"))
    arrivals = read_file_arrivals(spark, data_dir).withColumn("batch", F.to_date(F.date_trunc(period, "arrived_at")))
    staged = job_dir(spark, "arrival_batches")
    lines = read_arrival_lines(spark, data_dir).join(arrivals.select("arrival_id", "batch"), "arrival_id")
    lines.hint("rebalance", "batch").write.partitionBy("batch").parquet(staged)
    schema = T.StructType([*ARRIVAL_LINE_SCHEMA.fields, T.StructField("batch", T.DateType())])
    staged_lines = spark.read.schema(schema).parquet(staged)
    for (batch,) in sorted(arrivals.select("batch").distinct().collect()):
        groups.apply(arrivals.where(F.col("batch") == batch), staged_lines.where(F.col("batch") == batch).drop("batch"))
    remove_job_dir(spark, staged)
    return groups.read()
