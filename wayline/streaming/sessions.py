"""Provider sessions kept up to date while trip lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.operators.sessions import PAIR, join_blocks
from wayline.streaming.sinks import MergeByKeySink, read_changes, read_merged_table

_SPAN = [
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("trip_count", T.LongType()),
]
_PAIR_FIELDS = [T.StructField(name, T.StringType()) for name in PAIR]
BLOCK_SCHEMA = T.StructType([*_PAIR_FIELDS, T.StructField("block", T.LongType()), *_SPAN])
SESSIONS_SCHEMA = T.StructType([*_PAIR_FIELDS, T.StructField("sessions", T.ArrayType(T.StructType(_SPAN)))])


class SessionSink:
    """``foreachBatch`` function for blocks of activity: stores them, then the sessions of the pairs they belong to.

    A late trip changes a block, and with it may open, extend or join sessions,
    so a pair's sessions are stored together, as one row that is replaced whole.
    """

    def __init__(self, path: str, gap_minutes: float):
        self.gap_minutes = gap_minutes
        self.blocks = MergeByKeySink(f"{path.rstrip('/')}/blocks", [*PAIR, "block"])
        self.sessions = MergeByKeySink(f"{path.rstrip('/')}/sessions", PAIR)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.blocks(updates, batch_id)
        touched = read_changes(spark, self.blocks.path, batch_id, BLOCK_SCHEMA).select(*PAIR).distinct()
        blocks = read_merged_table(spark, self.blocks.path, BLOCK_SCHEMA, self.blocks.keys).join(touched, PAIR, "left_semi")
        spans = F.array_sort(F.collect_list(F.struct(*[field.name for field in _SPAN])))
        self.sessions(join_blocks(blocks, self.gap_minutes).groupBy(*PAIR).agg(spans.alias("sessions")), batch_id)


def read_provider_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    stored = read_merged_table(spark, f"{table_path.rstrip('/')}/sessions", SESSIONS_SCHEMA, PAIR)
    return stored.select(*PAIR, F.inline("sessions"))
