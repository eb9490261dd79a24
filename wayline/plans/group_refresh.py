"""The similar-trip summary of files that come again with other content, kept current by differences.

A new copy of a file takes its old trips out of their groups and puts its new
ones in, so a batch of copies costs its own lines, the counts of the copies it
replaces and the groups that change. Below the table's path lie:

* ``log``: per batch, the copies it brought and the copies they replaced;
* ``copies``: per batch, each copy's trips counted by group and datasource;
* ``changes`` and ``merged``: the summary, newest row per group.

A batch counts once its changes are written to the end. A run that stops before
that leaves folders that the next run writes again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.functions.times import time_of_day
from wayline.operators.aggregates import datasource_list
from wayline.operators.cleaning import parse_lines
from wayline.operators.features import with_cells
from wayline.schema import GROUP_KEYS, GROUPED_TRIP_SCHEMA
from wayline.streaming.sinks import MergeByKeySink, finished_batches, read_merged_table

SOURCE_COUNT = T.StructType([T.StructField("datasource", T.StringType()), T.StructField("n", T.LongType())])
STORED_SCHEMA = T.StructType([*GROUPED_TRIP_SCHEMA.fields, T.StructField("sources", T.ArrayType(SOURCE_COUNT))])
LOG_SCHEMA = "file_name string, arrived_at timestamp_ntz, arrival_id long, old_arrival_id long, old_batch int, batch int"
COPY_SCHEMA = ", ".join(
    ["arrival_id long", *(f"{k} {GROUPED_TRIP_SCHEMA[k].dataType.simpleString()}" for k in GROUP_KEYS), "datasource string, n long, batch int"]
)


class RestatedGroups:
    """The stored summary at ``path``; ``apply`` takes the next copies in, ``read`` returns the groups."""

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.sink = MergeByKeySink(self.path, GROUP_KEYS, merge_every)

    def read(self) -> DataFrame:
        """Groups that have trips; the stored row of an emptied group has count 0 and is left out."""
        return self._stored().where("trip_count > 0").select(*GROUPED_TRIP_SCHEMA.fieldNames())

    def apply(self, arrivals: DataFrame, lines: DataFrame) -> None:
        """Take in a batch of copies with their lines; each replaces its whole file.

        Of several copies of a file the latest by arrival time, then id, holds.
        Copies that are not newer than the stored one change nothing, so a batch
        may be applied again. A copy without lines empties its file.
        """
        batch = max(finished_batches(self.spark, self.path, "changes"), default=-1) + 1
        self._newer_copies(arrivals, batch).write.mode("overwrite").parquet(f"{self.path}/log/batch={batch}")
        fresh = self._batches("log", LOG_SCHEMA).where(F.col("batch") == batch)
        if fresh.isEmpty():
            return
        _counted(fresh, lines).write.mode("overwrite").parquet(f"{self.path}/copies/batch={batch}")
        self.sink(self._changed_groups(self._differences(fresh, batch)), batch)

    def _stored(self) -> DataFrame:
        return read_merged_table(self.spark, self.path, STORED_SCHEMA, GROUP_KEYS)

    def _batches(self, kind: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{kind}")

    def _newer_copies(self, arrivals: DataFrame, batch: int) -> DataFrame:
        latest = arrivals.groupBy("file_name").agg(F.max(F.struct("arrived_at", "arrival_id")).alias("copy"))
        if batch == 0:
            nothing = [F.lit(None).cast("long").alias("old_arrival_id"), F.lit(None).cast("int").alias("old_batch")]
            return latest.select("file_name", "copy.*", *nothing)
        held = (
            self._batches("log", LOG_SCHEMA).where(F.col("batch") < batch)
            .join(latest.select("file_name"), "file_name", "left_semi")
            .groupBy("file_name").agg(F.max(F.struct("arrived_at", "arrival_id", "batch")).alias("held"))
        )
        newer = F.col("held").isNull() | (F.col("copy") > F.struct("held.arrived_at", "held.arrival_id"))
        return latest.join(held, "file_name", "left").where(newer).select(
            "file_name", "copy.*", F.col("held.arrival_id").alias("old_arrival_id"), F.col("held.batch").alias("old_batch")
        )

    def _differences(self, fresh: DataFrame, batch: int) -> DataFrame:
        """Trips that each group and datasource gains or loses; the replaced copies are read from their batches alone."""
        copies = self._batches("copies", COPY_SCHEMA)
        replaced = fresh.where("old_batch IS NOT NULL")
        old_batches = [row[0] for row in replaced.select("old_batch").distinct().collect()]
        old = copies.where(F.col("batch").isin(old_batches)).join(
            replaced.select(F.col("old_arrival_id").alias("arrival_id")), "arrival_id", "left_semi"
        )
        signed = copies.where(F.col("batch") == batch).unionByName(old.withColumn("n", -F.col("n")))
        return signed.groupBy(*GROUP_KEYS, "datasource").agg(F.sum("n").alias("n")).where("n <> 0")

    def _changed_groups(self, differences: DataFrame) -> DataFrame:
        stored, touched = self._stored(), differences.select(*GROUP_KEYS).distinct()
        same_group = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(touched[k]) for k in GROUP_KEYS])
        before = stored.join(touched, same_group, "left_semi").select(*GROUP_KEYS, F.inline("sources"))
        per_source = before.unionByName(differences).groupBy(*GROUP_KEYS, "datasource").agg(F.sum("n").alias("n"))
        present = F.col("n") > 0
        return per_source.groupBy(*GROUP_KEYS).agg(
            F.sum("n").alias("trip_count"),
            datasource_list(F.when(present, F.col("datasource"))).alias("datasources"),
            F.collect_list(F.when(present, F.struct("datasource", "n"))).alias("sources"),
        )


def _counted(copies: DataFrame, lines: DataFrame) -> DataFrame:
    """Each copy's trips by group and datasource; a repeated line counts once."""
    distinct = lines.join(copies.select("arrival_id", "file_name"), "arrival_id").dropDuplicates(["arrival_id", "trip_no"])
    trips = with_cells(parse_lines(distinct.withColumnRenamed("trip_no", "line_no"), keep=("arrival_id",)))
    keyed = trips.withColumn("time_of_day", time_of_day(F.col("datetime")))
    return keyed.groupBy("arrival_id", *GROUP_KEYS, "datasource").agg(F.count(F.lit(1)).alias("n"))
