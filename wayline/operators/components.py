"""Connected components of a graph that is too large for one machine.

Links are folded into stars by two alternating steps. The large step hangs
every neighbour with a greater id on a node's smallest neighbour, the small
step does the same with the node and its smaller neighbours. Both keep the
components as they are and end, after a number of rounds that grows with the
logarithm of the longest chain, in one star per component around its smallest
node. A node with very many links costs one aggregated minimum per task and a
join whose hot side Spark can split, never a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node reachable.

    ``links`` has two columns of one orderable type, in any order and repeated
    at will; links with a NULL end are ignored. A node that is linked only to
    itself is its own component. Rounds go on until nothing changes.
    """
    a, b = links.columns
    shared_dir(links.sparkSession)
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    stars = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = _fingerprint(stars)
    while state[0]:
        stars = _small_step(_large_step(stars)).checkpoint()
        before, state = state, _fingerprint(stars)
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.where("u <> v").select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.join(stars.where("u <> v").select(F.col("u").alias("node")), "node", "left_anti")
    )


def _fingerprint(stars: DataFrame) -> tuple:
    """A count and a sum of hashes that tell one set of links from another."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), digest).first())


def _large_step(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.where("v >= u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.distinct()


def _small_step(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
