"""Stored tables: the day-partitioned trip fact table and the similar-trip summary.

Rows always travel executor to storage; nothing is collected on the Spark
driver except the list of touched trip days (bounded by the calendar).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.schema import GROUPED_TRIP_SCHEMA, TRIP_SCHEMA
from wayline.session import job_dir, remove_job_dir, shared_dir

SUMMARY_CLUSTER_KEYS = ["region", "time_of_day", "datasources"]
FACT_SORT_KEYS = ["trip_date", "region", "datasource"]


def _fact_layout(rows: DataFrame) -> DataFrame:
    # Rebalance on the day: adaptive execution splits a busy day over several
    # tasks and packs quiet days together, so files stay near the target size.
    return rows.hint("rebalance", "trip_date").sortWithinPartitions(*FACT_SORT_KEYS)


def write_fact_table(trips: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write trips partitioned by trip_date, sorted by region and datasource inside each day.

    ``mode='overwrite'`` replaces the table, ``'append'`` adds to it. A failed
    write raises; nothing is skipped.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    _refuse_stream_table(trips.sparkSession, path)
    # Replacing means the whole table, also where the session overwrites by partition.
    writer = _fact_layout(trips).write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy("trip_date").parquet(path)


def read_fact_table(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read a day-partitioned table back with its columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_summary_table(groups: DataFrame, path: str) -> None:
    """Replace the similar-trip summary, range-clustered by region, time_of_day, datasources."""
    (
        groups.select(*GROUPED_TRIP_SCHEMA.fieldNames())
        .repartitionByRange(*SUMMARY_CLUSTER_KEYS)
        .sortWithinPartitions(*SUMMARY_CLUSTER_KEYS)
        .write.mode("overwrite")
        .parquet(path)
    )


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GROUPED_TRIP_SCHEMA).parquet(path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _refuse_stream_table(spark: SparkSession, path: str) -> None:
    """A table written by a stream lists its files in a log; rows added in another way would stay unseen."""
    if _table_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; use another path for batch writes")


def touched_days(rows: DataFrame) -> tuple[list[_dt.date], bool]:
    """The distinct trip days of ``rows`` and whether a NULL day occurs."""
    days = [r[0] for r in rows.select("trip_date").distinct().collect()]
    return sorted(d for d in days if d is not None), any(d is None for d in days)


def _day_filter(days: list[_dt.date], has_null: bool):
    cond = F.col("trip_date").isin(days) if days else F.lit(False)
    if has_null:
        cond = cond | F.col("trip_date").isNull()
    return cond


def overwrite_days(rows: DataFrame, path: str) -> None:
    """Replace exactly the trip_date partitions present in ``rows``; leave all others."""
    _replace_days(_fact_layout(rows), path)


def _replace_days(laid_out: DataFrame, path: str) -> None:
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(path)


def merge_into_days(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    schema: T.StructType = TRIP_SCHEMA,
    key: tuple[str, ...] = ("file_name", "line_no"),
    distinct: bool = False,
) -> None:
    """Merge ``new_rows`` into the day-partitioned table at ``path`` by ``key``.

    A stored row whose key appears in ``new_rows`` is replaced and new keys are
    inserted. Stored rows of a key keep their day (a key's content never moves
    between days), so reading just the days of the new rows finds every row to
    replace. Only days that lose a row are rewritten, and their other rows stay
    in the tasks that read them; every other day just gains files. Replaying the
    same rows again leaves the table unchanged.

    ``new_rows`` is read several times. With ``distinct`` it must hold each key
    once and be cheap to read, such as a stored table; otherwise its distinct
    rows are stored for the time of the merge.
    """
    _refuse_stream_table(spark, path)
    columns = schema.fieldNames()
    incoming = new_rows.select(*columns)
    if not distinct:
        incoming = incoming.dropDuplicates(list(key))
    if not _table_exists(spark, path):
        write_fact_table(incoming, path, mode="overwrite")
        return
    work = job_dir(spark, "merge")
    if not distinct:
        incoming.write.parquet(f"{work}/rows")
        incoming = spark.read.schema(schema).parquet(f"{work}/rows")
    days, has_null = touched_days(incoming)
    if days or has_null:
        stored = read_fact_table(spark, path, schema).where(_day_filter(days, has_null))
        _merge_stored(incoming, stored, path, list(key), f"{work}/known")
    remove_job_dir(spark, work)


def _merge_stored(incoming: DataFrame, stored: DataFrame, path: str, key: list[str], known_path: str) -> None:
    # Few files land again. Their names, a small table, tell which stored rows can be replaced at all,
    # so all others meet no shuffle.
    name = key[0]
    names = incoming.select(name).distinct()
    stored.select(name).distinct().join(names, name, "left_semi").coalesce(1).write.parquet(known_path)
    known = incoming.sparkSession.read.schema(names.schema).parquet(known_path)
    again = stored.join(known, name, "left_semi")
    new_keys = incoming.join(known, name, "left_semi").select(*key).hint("merge")
    days, has_null = touched_days(again.join(new_keys, key, "left_semi"))
    losing = F.coalesce(_day_filter(days, has_null), F.lit(False))
    added = incoming.where(~losing)
    if not added.isEmpty():
        write_fact_table(added, path, mode="append")
    if days or has_null:
        others = stored.join(known, name, "left_anti").unionByName(again.join(new_keys, key, "left_anti"))
        # The new files replace the old ones only once all are written, so the table can be read meanwhile.
        merged = others.where(losing).unionByName(incoming.where(losing).hint("rebalance", "trip_date"))
        _replace_days(merged.sortWithinPartitions(*FACT_SORT_KEYS), path)


def remove_from_days(spark: SparkSession, path: str, gone: DataFrame, key: list[str]) -> None:
    """Remove the stored trips whose ``key`` is in ``gone``, rewriting only the days that hold any.

    A day left without trips keeps an empty file.
    """
    _refuse_stream_table(spark, path)
    stored = read_fact_table(spark, path)
    days, has_null = touched_days(stored.join(gone, key, "left_semi"))
    if not days and not has_null:
        return
    # Cut lineage to the stored files before they are overwritten.
    shared_dir(spark)
    kept = stored.where(_day_filter(days, has_null)).join(gone, key, "left_anti").checkpoint(eager=True)
    left, null_left = touched_days(kept)
    overwrite_days(kept, path)
    emptied = [str(day) for day in days if day not in set(left)]
    if has_null and not null_left:
        emptied.append("__HIVE_DEFAULT_PARTITION__")
    nothing = kept.drop("trip_date").limit(0)
    for day in emptied:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/trip_date={day}")
