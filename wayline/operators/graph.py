"""Graph jobs over the cell flow graph: connected zones and PageRank.

Nodes are origin and destination cells of clean trips whose two cells are
both known; each such trip is an edge from its origin cell to its destination
cell. Both jobs iterate with DataFrame joins and aggregates; every few rounds
the state is checkpointed to the shared checkpoint folder, which cuts lineage
and lets a lost executor cost one round, not the whole job. Only a single
number per round (a change count or an L1 delta) reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.operators.components import connected_components
from wayline.session import shared_dir

# Cells are packed into one long that orders like (latitude, longitude):
# latitude and longitude in tenths of a degree, shifted to be non-negative.
_LAT_SHIFT = 900
_LON_SHIFT = 1800
_LON_SPAN = 4000


def _cell_id(lat_cell, lon_cell):
    lat_i = F.round(lat_cell * 10).cast("long") + _LAT_SHIFT
    lon_i = F.round(lon_cell * 10).cast("long") + _LON_SHIFT
    return lat_i * _LON_SPAN + lon_i


def _cell_lat(cell_id):
    return ((F.floor(cell_id / _LON_SPAN) - _LAT_SHIFT) / 10.0).cast("double")


def _cell_lon(cell_id):
    return ((F.pmod(cell_id, F.lit(_LON_SPAN)) - _LON_SHIFT) / 10.0).cast("double")


def cell_flow_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per (origin cell, destination cell), self-loops kept."""
    cells = trips.select(
        _cell_id(cell(F.col("origin_lat")), cell(F.col("origin_lon"))).alias("src"),
        _cell_id(cell(F.col("destination_lat")), cell(F.col("destination_lon"))).alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return cells.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_cell_zones(trips: DataFrame) -> DataFrame:
    """Each cell with its zone: the smallest (lat, lon) cell it is linked to by a chain of trips."""
    zones = connected_components(cell_flow_edges(trips).select("src", "dst"))
    return zones.select(
        _cell_lat(F.col("node")).alias("cell_lat"),
        _cell_lon(F.col("node")).alias("cell_lon"),
        _cell_lat(F.col("component")).alias("zone_lat"),
        _cell_lon(F.col("component")).alias("zone_lon"),
    )


def cell_flow_rank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 20,
) -> DataFrame:
    """PageRank of every cell over the weighted trip flow graph.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u) + dangling / N),
    where the dangling mass is the rank held by cells without out-edges.

    With uniform teleport and dangling mass spread uniformly, that vector is
    the normalised fixed point of the leaky iteration
    x(v) = (1-d)/N + d * sum over u->v of x(u) * w(u,v) / out(u), whose rounds
    need no global sum. Rounds are therefore chained lazily, ``rounds_per_check``
    per Spark job: each is one join of the values with a static link table and
    one aggregate by target cell. The link table carries one extra row per
    cell pointing at itself (``keep``) so every cell survives each round. After
    each block the values are checkpointed and the L1 change of the last round
    is compared with ``tolerance``; as every round shrinks the change by
    ``damping`` at least, the rounds end by themselves.
    """
    edges = cell_flow_edges(trips)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    flows = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("share"), F.lit(False).alias("keep")
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()
    selfs = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share"),
        F.lit(True).alias("keep"),
    )
    links = _checkpoint(flows.unionByName(selfs))
    values = _checkpoint(nodes)
    n = values.count()
    if n == 0:
        return values.select(
            F.lit(None).cast("double").alias("cell_lat"),
            F.lit(None).cast("double").alias("cell_lon"),
            F.lit(None).cast("double").alias("rank"),
        )
    values = values.withColumn("x", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    while True:
        for _ in range(rounds_per_check):
            values = (
                values.join(links, values.node == links.src)
                .groupBy("dst")
                .agg(
                    F.sum(F.col("x") * F.col("share")).alias("inflow"),
                    F.max(F.when(F.col("keep"), F.col("x"))).alias("old_x"),
                )
                .select(
                    F.col("dst").alias("node"),
                    "old_x",
                    (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("x"),
                )
            )
        values = _checkpoint(values)
        delta = values.agg(F.sum(F.abs(F.col("x") - F.col("old_x")))).first()[0]
        values = values.select("node", "x")
        if delta is not None and delta < tolerance:
            break
    total = values.agg(F.sum("x")).scalar()
    return values.select(
        _cell_lat(F.col("node")).alias("cell_lat"),
        _cell_lon(F.col("node")).alias("cell_lon"),
        (F.col("x") / total).alias("rank"),
    )
