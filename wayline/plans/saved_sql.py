"""Saved SQL reports and the two console report runs.

Saved reports are Spark SQL files in ``wayline/plans/sql`` with ``:name``
parameter markers. They run over the temporary views ``trips`` (clean trips),
``origin_cell_weeks`` (trips per week and origin cell) and ``grouped_trips``
(the similar-trip summary, when present). A text
parameter binds as text and any other value as a double.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import week_start
from wayline.operators import aggregates
from wayline.operators.features import with_origin_cell
from wayline.operators.filters import box_predicate
from wayline.operators.weekly import count_per_week
from wayline.plans.reports import ALPINE_BOX, NORTHERN_BOX, clean_trips
from wayline.schema import GROUP_KEYS, BoundingBox
from wayline.session import job_dir, shared_dir
from wayline.sources.store import read_fact_table, read_summary_table, write_fact_table, write_summary_table

# The four reports the saved-query run prints, with the values they are run for.
SAVED_REPORT_RUN = [
    ("weekly_avg_trips_bounding_box", dict(NORTHERN_BOX)),
    ("weekly_avg_trips_region", {"region": "Brastov"}),
    ("latest_datasource_top_regions", {}),
    ("regions_of_datasource", {"datasource": "trackr_app"}),
]


def saved_query_text(name: str) -> str:
    return resources.files("wayline.plans").joinpath("sql", f"{name}.sql").read_text()


def bind_parameters(params: dict) -> dict:
    return {k: (v if isinstance(v, str) else float(v)) for k, v in params.items()}


def register_trip_views(spark: SparkSession, trips: DataFrame, grouped: DataFrame | None = None) -> None:
    trips.createOrReplaceTempView("trips")
    cells = with_origin_cell(trips).groupBy(
        week_start(F.col("datetime")).alias("week"),
        F.col("origin_latitude").alias("latitude"), F.col("origin_longitude").alias("longitude"),
    )
    cells.agg(F.count(F.lit(1)).alias("trip_count")).createOrReplaceTempView("origin_cell_weeks")
    if grouped is not None:
        grouped.createOrReplaceTempView("grouped_trips")


def print_rows(rows: DataFrame) -> None:
    """Print every row as tab-separated text, holding one partition at a time."""
    print("\t".join(rows.columns))
    for row in rows.toLocalIterator():
        print("\t".join("" if value is None else str(value) for value in row))


def run_saved_query(spark: SparkSession, name: str, params: dict | None = None) -> DataFrame:
    """Run one saved report over the registered views with named parameters."""
    return spark.sql(saved_query_text(name), args=bind_parameters(params or {}))


def run_saved_report_query(
    spark: SparkSession,
    data_dir: str,
    name: str = "weekly_avg_trips_region",
    params: dict | None = None,
) -> DataFrame:
    """Register the trip views for ``data_dir`` and run one saved report."""
    register_trip_views(spark, clean_trips(spark, data_dir))
    return run_saved_query(spark, name, {"region": "Brastov"} if params is None else params)


def sql_report_run(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Rebuild the summary table, run the four saved reports and print each in full.

    The landed lines are cleaned once, into a fact table that everything else reads.
    Returns every printed row as (report, row) with the row as JSON text.
    """
    path = summary_path or job_dir(spark, "grouped_trips")
    fact_path = job_dir(spark, "report_trips")
    write_fact_table(clean_trips(spark, data_dir), fact_path)
    trips = read_fact_table(spark, fact_path)
    write_summary_table(aggregates.group_similar_trips(trips), path)
    register_trip_views(spark, trips, read_summary_table(spark, path))
    outputs = []
    for name, params in SAVED_REPORT_RUN:
        result = run_saved_query(spark, name, params)
        print(f"report {name}:")
        print_rows(result)
        outputs.append(
            result.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
        )
    combined = outputs[0]
    for more in outputs[1:]:
        combined = combined.unionByName(more)
    return combined


def python_report_run(
    spark: SparkSession,
    data_dir: str,
    box: dict | BoundingBox = ALPINE_BOX,
    regions: tuple[str, ...] = ("Velmora", "Brastov", "Ardeno"),
    report_dir: str | None = None,
) -> DataFrame:
    """Print the repeated similar-trip groups, then weekly averages per scenario.

    Scenarios: 'box_origin' (trips whose origin cell lies in the box) and one
    'region:<name>' per listed region. All scenarios come from one pass: each
    trip is tagged with the scenarios it belongs to before the weekly counts.
    """
    box = box if isinstance(box, BoundingBox) else BoundingBox(**box)
    trips = clean_trips(spark, data_dir)
    repeated = aggregates.repeated_trip_groups(aggregates.group_similar_trips(trips), 2)
    path = f"{report_dir or job_dir(spark, 'python_report')}/repeated_trip_groups"
    repeated.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    print(f"similar trips reported more than once: {stored.count()} groups, all stored in {path}")
    print_rows(stored.orderBy(F.col("trip_count").desc(), *[F.col(k).asc_nulls_last() for k in GROUP_KEYS]))

    tags = [F.when(F.coalesce(box_predicate(box, "origin"), F.lit(False)), F.lit("box_origin"))]
    tags += [F.when(F.col("region") == F.lit(r), F.lit(f"region:{r}")) for r in regions]
    tagged = trips.withColumn("scenario", F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())))
    averages = count_per_week(tagged, "scenario").groupBy("scenario").agg(
        F.avg("weekly_trips").alias("weekly_avg_trips")
    )
    names = ["box_origin"] + [f"region:{r}" for r in regions]
    wanted = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "scenario string, pos int")
    result = (
        wanted.join(averages, "scenario", "left")
        .select("scenario", F.coalesce("weekly_avg_trips", F.lit(0.0)).alias("weekly_avg_trips"), "pos")
        .orderBy("pos")
        .drop("pos")
    )
    # One row per requested scenario: store it once, print it, return the stored rows.
    shared_dir(spark)
    result = result.checkpoint(eager=True)
    print("weekly averages:")
    result.show(truncate=False)
    return result


def distribution_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the five trip distributions under their titles, every line in order, and return the lines."""
    path = job_dir(spark, "distribution_report")
    aggregates.trip_distribution_lines(clean_trips(spark, data_dir)).write.parquet(path)
    lines = spark.read.parquet(path).orderBy("section", "position")
    title = None
    for line in lines.toLocalIterator():
        if line["title"] != title:
            title = line["title"]
            print(title)
        print(f"{line['value']}\t{line['trip_count']}")
    return lines
