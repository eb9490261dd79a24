"""Intermediate tables of the text operators, and the spellings they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.session import job_dir

# Words are runs of characters other than the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps read only the columns they need, a lost executor costs no
    recomputation, and Spark knows the size of the table when it picks a join.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def crc_bucket(id_column: str, buckets: int) -> Column:
    """A row's bucket from the CRC-32 of its id as text; a NULL id gives bucket 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % buckets, F.lit(0))
