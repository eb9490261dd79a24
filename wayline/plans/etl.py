"""Jobs that write tables: ingest, summary, day refresh, append and upsert replays, full run.

Every job writes below a table path given by the caller, or - when none is
given - below a fresh folder in the shared checkpoint folder, and returns the
stored table read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.operators import aggregates, approx, ranking, weekly
from wayline.operators.cleaning import LINE_KEY, clean_trip_lines
from wayline.operators.cleaning import quarantine_bad_lines as rejected_lines
from wayline.operators.filters import bbox_origin
from wayline.operators.landing import file_landings
from wayline.plans.reports import NORTHERN_BOX
from wayline.plans.saved_sql import print_rows
from wayline.schema import TRIP_SCHEMA, BoundingBox
from wayline.session import job_dir, remove_job_dir
from wayline.sources.landing_csv import read_landed_csv
from wayline.sources.map_table import read_near_box, write_map_table
from wayline.sources.store import (
    merge_into_days,
    read_fact_table,
    read_summary_table,
    write_fact_table,
    write_summary_table,
)
from wayline.sources.tables import read_landed_files, read_trip_lines

APPENDED_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("landed_at", T.TimestampNTZType(), True)])
UPSERTED_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField("last_landed_at", T.TimestampNTZType(), True)]
)


def _audit_columns():
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("origin_lon").isNull()).alias("null_origin"),
        F.count_if(F.col("destination_lon").isNull()).alias("null_destination"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
    ]


def ingest_lines(lines: DataFrame, table_path: str) -> dict:
    """Clean ``lines`` and replace the fact table at ``table_path``; return the load audit.

    The audit (rows, NULL origins, destinations and times) is gathered by an
    observation during the write itself, so it costs no extra pass.
    """
    audit = Observation("ingest_audit")
    trips = clean_trip_lines(lines).observe(audit, *_audit_columns())
    write_fact_table(trips, table_path, mode="overwrite")
    counts = audit.get
    print(
        "ingest audit: {total_rows} rows, {null_origin} without origin, "
        "{null_destination} without destination, {null_datetime} without time".format(**counts)
    )
    return counts


def ingest_trip_files(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load every landed line into the clean, day-partitioned fact table (replacing it)."""
    path = table_path or job_dir(spark, "fact_trips")
    ingest_lines(read_trip_lines(spark, data_dir), path)
    return read_fact_table(spark, path)


def load_csv_folder(spark: SparkSession, landing_root: str, table_path: str) -> DataFrame:
    """Load a folder of landed CSV files into the fact table, replacing it.

    All files are read once before anything is replaced, so a file with other
    columns fails the job and leaves the stored table as it was.
    """
    lines = read_landed_csv(spark, landing_root)
    staged = job_dir(spark, "landed_csv")
    lines.write.parquet(staged)
    ingest_lines(spark.read.parquet(staged), table_path)
    remove_job_dir(spark, staged)
    return read_fact_table(spark, table_path)


def dashboard_trip_cube(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the totals a dashboard slices trips by, replacing any earlier copy."""
    path = table_path or job_dir(spark, "trip_cube")
    aggregates.trip_cube(clean_trip_lines(read_trip_lines(spark, data_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bbox_origin_from_map(
    spark: SparkSession, data_dir: str, box: dict | BoundingBox = NORTHERN_BOX, table_path: str | None = None, files: int = 64
) -> DataFrame:
    """Store the trips by place, replacing any earlier copy, and answer a box of origins from the files near it."""
    path = (table_path or job_dir(spark, "trip_map")).rstrip("/")
    write_map_table(clean_trip_lines(read_trip_lines(spark, data_dir)), path, files)
    box = box if isinstance(box, BoundingBox) else BoundingBox(**box)
    return bbox_origin(read_near_box(spark, path, box), box)


def approx_routes_in_period(
    spark: SparkSession, data_dir: str, first_day: str = "2024-06-15", last_day: str = "2024-09-02", table_path: str | None = None
) -> DataFrame:
    """Store each region's trips and route sketch per day, and answer a period from the stored days alone."""
    path = table_path or job_dir(spark, "daily_routes")
    approx.daily_routes(clean_trip_lines(read_trip_lines(spark, data_dir))).write.mode("overwrite").parquet(path)
    return approx.approx_routes_in_period(spark.read.parquet(path), first_day, last_day)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the lines that cleaning rejects to a table of their own and read it back."""
    path = table_path or job_dir(spark, "quarantine")
    rejected_lines(read_trip_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_grouped_trips_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Compute the similar-trip groups and replace the stored summary table with them."""
    path = table_path or job_dir(spark, "grouped_trips")
    groups = aggregates.group_similar_trips(clean_trip_lines(read_trip_lines(spark, data_dir)))
    write_summary_table(groups, path)
    return read_summary_table(spark, path)


def _write_report(report: DataFrame, path: str) -> None:
    report.write.mode("overwrite").parquet(path)


def full_trip_etl(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    region: str = "Brastov",
    datasource: str = "trackr_app",
    box: dict | BoundingBox = NORTHERN_BOX,
) -> DataFrame:
    """Ingest, store the similar-trip summary, then run every report from the stored tables.

    Steps run in order and the first failure stops the run. A rerun replaces
    both tables. The reports are written next to the tables and the stored
    summary is returned.
    """
    work = (work_dir or job_dir(spark, "trip_etl")).rstrip("/")
    fact_path, summary_path = f"{work}/trips", f"{work}/grouped_trips"
    ingest_lines(read_trip_lines(spark, data_dir), fact_path)
    stored = read_fact_table(spark, fact_path)
    write_summary_table(aggregates.group_similar_trips(stored), summary_path)
    box = box if isinstance(box, BoundingBox) else BoundingBox(**box)
    reports = {
        "weekly_avg_bbox_per_cell": weekly.weekly_avg_bbox_per_cell(stored, box),
        "weekly_avg_region": weekly.weekly_avg_region(stored, region),
        "latest_datasource_top_regions": ranking.latest_datasource_top_regions(stored, 2),
        "regions_of_datasource": ranking.regions_of_datasource(stored, datasource),
        "trip_distribution_report": aggregates.trip_distribution_report(stored),
    }
    for name, report in reports.items():
        _write_report(report, f"{work}/reports/{name}")
        print(f"report {name}:")
        print_rows(spark.read.parquet(f"{work}/reports/{name}"))
    return read_summary_table(spark, summary_path)


def _first_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_landings(read_landed_files(spark, data_dir)).select("file_name", "first_landed_at")


def refresh_touched_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: str | _dt.datetime = "2025-01-01 00:00:00",
    table_path: str | None = None,
) -> DataFrame:
    """Build the fact table from files first landing before ``cutoff``, then apply the rest.

    The second step rewrites only the trip days that lines of the newer files
    fall on (late lines reach back to old days); every other day keeps its
    files untouched. Lines without a time sit in their own NULL-day partition.
    """
    path = table_path or job_dir(spark, "fact_trips")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    firsts = _first_landings(spark, data_dir)
    lines = read_trip_lines(spark, data_dir)
    old_files = firsts.where(F.col("first_landed_at") < cut).select("file_name")
    new_files = firsts.where(F.col("first_landed_at") >= cut).select("file_name")
    ingest_lines(lines.join(old_files, "file_name", "left_semi"), path)
    fresh = clean_trip_lines(lines.join(new_files, "file_name", "left_semi"))
    merge_into_days(spark, path, fresh)
    return read_fact_table(spark, path)


def _landings(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    return read_landed_files(spark, data_dir).select(
        "file_name", "landed_at", F.to_date(F.date_trunc(period, "landed_at")).alias("batch")
    )


def _landing_batches(spark: SparkSession, trips: DataFrame, landings: DataFrame, stage_path: str) -> tuple[DataFrame, list]:
    """Every landing with its file's clean lines, staged by the landing's period.

    The rows are written once to ``stage_path``, partitioned by batch, so
    replaying the landings batch by batch reads only that batch's partition.
    """
    trips.join(landings, "file_name", "inner").write.partitionBy("batch").parquet(stage_path)
    schema = T.StructType(APPENDED_SCHEMA.fields + [T.StructField("batch", T.DateType(), True)])
    staged = spark.read.schema(schema).parquet(stage_path)
    batches = sorted(r[0] for r in landings.select("batch").distinct().collect())
    return staged, batches


def append_trip_batch(
    spark: SparkSession, data_dir: str, table_path: str | None = None, period: str = "month"
) -> DataFrame:
    """Replay the landing log in time order, appending each landing's lines as it arrives.

    As a chunked loader does, nothing is de-duplicated across
    landings: a resent file's lines appear once per landing. Landings are
    grouped into ``period`` batches (landing order is kept between batches);
    a failed append raises instead of being skipped.
    """
    path = table_path or job_dir(spark, "appended_trips")
    stage_path = job_dir(spark, "landing_batches")
    trips = clean_trip_lines(read_trip_lines(spark, data_dir))
    staged, batches = _landing_batches(spark, trips, _landings(spark, data_dir, period), stage_path)
    columns = APPENDED_SCHEMA.fieldNames()
    for number, batch in enumerate(batches):
        rows = staged.where(F.col("batch") == F.lit(batch)).select(*columns)
        write_fact_table(rows, path, mode="overwrite" if number == 0 else "append")
    remove_job_dir(spark, stage_path)
    return read_fact_table(spark, path, APPENDED_SCHEMA)


def upsert_resent_files(
    spark: SparkSession, data_dir: str, table_path: str | None = None, period: str = "month"
) -> DataFrame:
    """Replay the landing log in time order, merging each landing by (file_name, line_no).

    A file that lands again replaces its earlier rows instead of doubling
    them; ``last_landed_at`` is the latest landing applied to the row. Each
    merge rewrites only the trip days on which the batch replaces a row.
    """
    path = table_path or job_dir(spark, "upserted_trips")
    stage_path = job_dir(spark, "landing_batches")
    # Dealt by line key, lines need no further shuffle to be cleaned and to stay one row per key.
    trips = clean_trip_lines(read_trip_lines(spark, data_dir).repartition(*LINE_KEY)).dropDuplicates(LINE_KEY)
    # Adding zero turns -0.0 into 0.0.
    trips = trips.withColumns({c: F.col(c) + F.lit(0.0) for c in ("origin_lon", "origin_lat", "destination_lon", "destination_lat")})
    # A file landing twice in one batch: its later landing wins.
    latest = _landings(spark, data_dir, period).groupBy("file_name", "batch").agg(F.max("landed_at").alias("landed_at"))
    staged, batches = _landing_batches(spark, trips, latest, stage_path)
    for batch in batches:
        rows = staged.where(F.col("batch") == F.lit(batch)).withColumnRenamed("landed_at", "last_landed_at")
        merge_into_days(spark, path, rows, UPSERTED_SCHEMA, distinct=True)
    remove_job_dir(spark, stage_path)
    return read_fact_table(spark, path, UPSERTED_SCHEMA)
