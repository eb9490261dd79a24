"""Read the feed tables with fixed schemas (no inference, columns pruned by Catalyst)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.schema import (
    ARRIVAL_LINE_SCHEMA,
    FILE_ARRIVAL_SCHEMA,
    HANDOVER_LINE_SCHEMA,
    LANDED_FILE_SCHEMA,
    REGION_AREA_SCHEMA,
    TRIP_LINE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV lines: five raw text fields plus file_name and line_no."""
    return spark.read.schema(TRIP_LINE_SCHEMA).parquet(table_path(data_dir, "trip_lines"))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing log: one row per arrival of a file."""
    return spark.read.schema(LANDED_FILE_SCHEMA).parquet(table_path(data_dir, "landed_files"))


def read_region_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named bounding boxes, some of them tied to a region."""
    return spark.read.schema(REGION_AREA_SCHEMA).parquet(table_path(data_dir, "region_areas"))


def read_handover_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that providers report of trips they passed on, with the provider of each."""
    return spark.read.schema(HANDOVER_LINE_SCHEMA).parquet(table_path(data_dir, "handover_lines"))


def read_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of restated files: one row per copy that arrived."""
    return spark.read.schema(FILE_ARRIVAL_SCHEMA).parquet(table_path(data_dir, "file_arrivals"))


def read_arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of every restated copy."""
    return spark.read.schema(ARRIVAL_LINE_SCHEMA).parquet(table_path(data_dir, "arrival_lines"))
