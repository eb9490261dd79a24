"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine checks, connected components.

Every distinct vector gets a key in each of several tables: on which side of some
random hyperplanes it lies. Vectors that share a key are compared exactly. The
number of planes grows with the logarithm of the number of vectors, so buckets
keep their size, and the number of tables follows from the planes, so a pair at
the threshold is found with probability ``recall`` at any size.

Bucket members are compared block against block as matrix products, so a bucket
of any size is spread over many tasks. Tasks count links and return one link per
vector, enough to keep a group connected, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored
from wayline.operators.components import connected_components

BUCKET = 256  # vectors a bucket is meant to hold
BLOCK = 1024  # vectors compared at once, against as many others


def table_shape(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Planes per table and tables."""
    planes = min(60, max(4, math.ceil(math.log2(max(n, 1) / BUCKET)) if n > BUCKET else 4))
    meets = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - meets))


def plane_keys(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """One key per vector and table."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def block_links(left: pd.DataFrame, right: pd.DataFrame | None, table: int, threshold: float) -> tuple[dict, list]:
    """Linked copies per vector, and links that connect what the pairs connect.

    ``right`` None compares ``left`` with itself. A pair counts only in the first
    table in which it meets.
    """
    other = left if right is None else right
    a, b = np.stack(left["unit"].to_list()), np.stack(other["unit"].to_list())
    keys_a, keys_b = np.stack(left["keys"].to_list()), np.stack(other["keys"].to_list())
    near = a @ b.T >= threshold
    if right is None:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    fresh = np.ones(len(i), bool)
    for t in range(table):
        fresh &= keys_a[i, t] != keys_b[j, t]
    i, j = i[fresh], j[fresh]
    ids_a, ids_b = left["vec"].to_numpy(), other["vec"].to_numpy()
    counts: dict = {}
    for ids, at, copies in ((ids_a, i, other["copies"].to_numpy()[j]), (ids_b, j, left["copies"].to_numpy()[i])):
        sums = np.bincount(at, copies, len(ids))
        for k in np.flatnonzero(sums):
            counts[ids[k]] = counts.get(ids[k], 0) + int(sums[k])
    root: dict = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for x, y in zip(ids_a[i].tolist(), ids_b[j].tolist(), strict=True):
        x, y = find(x), find(y)
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((x, y))
    return counts, links


def embedding_groups(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95,
    recall: float = 0.998, seed: int = 11,
) -> DataFrame:
    """``vectors`` less the vector, with ``n_links`` (other rows with cosine >= threshold) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Vectors that are NULL, empty, all zeros or hold NULL or non-finite
    numbers link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once. Columns of the new names are replaced.
    """
    values = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    sound = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.drop("n_links", "component_id").withColumn("_v", F.when(F.coalesce(sound, F.lit(False)) & F.col(id_column).isNotNull(), values))
    distinct = stored(
        rows.where("_v IS NOT NULL").groupBy("_v").agg(F.min(id_column).cast("long").alias("vec"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    planes, tables = table_shape(distinct.count(), threshold, recall)

    @F.pandas_udf("unit array<double>, keys array<long>")
    def hashed(values: pd.Series) -> pd.DataFrame:
        units = [v / np.abs(v).max() for v in values]
        units = [v / np.sqrt(v @ v) for v in units]
        keys = [None] * len(units)
        for size in {len(u) for u in units}:
            at = [i for i, u in enumerate(units) if len(u) == size]
            for i, k in zip(at, plane_keys(np.stack([units[i] for i in at]), planes, tables, seed), strict=True):
                keys[i] = k
        return pd.DataFrame({"unit": units, "keys": keys})

    known = stored(distinct.select("vec", "copies", F.size("_v").alias("dim"), hashed("_v").alias("h")).select("vec", "copies", "dim", "h.*"), "vector-keys")
    placed = known.select("*", F.posexplode("keys").alias("t", "key"))
    sizes = known.select("dim", F.posexplode("keys").alias("t", "key")).groupBy("dim", "t", "key").count().where("count > 1")
    sizes = stored(sizes.select("dim", "t", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "bucket-sizes")
    own = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    placed = placed.join(sizes, ["dim", "t", "key"]).withColumn("own", own)
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("lo", F.least("own", "with")).withColumn("hi", F.greatest("own", "with")).drop("blocks", "with", "dim_")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, table, _, lo, hi = key
        if lo == hi:
            counts, links = block_links(group, None, table, threshold)
        else:
            sides = [group[group["own"] == side] for side in (lo, hi)]
            counts, links = block_links(*sides, table, threshold) if all(map(len, sides)) else ({}, [])
        found = [(v, n, None) for v, n in counts.items()] + [(x, 0, y) for x, y in links]
        return pd.DataFrame(found, columns=["vec", "n", "to"]).astype({"vec": "int64", "n": "int64", "to": "Int64"})

    found = stored(paired.groupBy("dim", "t", "key", "lo", "hi").applyInPandas(compare, "vec long, n long, to long"), "vector-links")
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("to IS NOT NULL").select("vec", "to")).withColumnRenamed("node", "vec")
    summary = (
        distinct.join(counts, "vec", "left").join(groups, "vec", "left")
        .select(F.col("_v").alias("_w"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    )
    own_id = F.col(id_column).cast("long")
    return (
        rows.join(summary, F.col("_v") == F.col("_w"), "left").drop("_v", "_w", vector_column)
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", own_id))
    )
