"""Near-duplicate documents by 64-bit SimHash and covering locality-sensitive hashing.

A document's fingerprint sums up its word shingles; documents link when their
fingerprints differ in at most ``max_bits`` bits. Candidates come from
2^(max_bits+1)-1 tables. Table ``v`` keeps the bits ``i`` for which the inner
product of ``v`` and a short code of ``i`` is odd. Any ``max_bits`` codes have a
common orthogonal ``v``, so for every pair within the radius some table drops
all the bits in which the pair differs: no such pair is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.work import stored
from wayline.operators.components import connected_components

SHINGLE_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    ASCII letters count as lower case. A text with fewer words than a shingle
    is one shingle; a bit is set when more than half of the shingle hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:].tolist()
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SHINGLE_SEED) for a, b in zip(starts, stops)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 255):  # a byte holds the votes of 255 shingles
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def covering_masks(max_bits: int) -> list[int]:
    """One 64-bit mask per table, as signed numbers."""
    tables = 2 ** (max_bits + 1) - 1
    masks = [sum(1 << i for i in range(64) if (v & (i % tables + 1)).bit_count() % 2) for v in range(1, tables + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) links that join the same fingerprints as all pairs within ``max_bits`` would.

    ``prints`` has distinct values in ``fingerprint``. Buckets of the covering
    tables with more than one member give the candidates. Two candidates are
    within two bits exactly when some value is within one bit of both, and
    within one bit when that value is one of the two. So candidates meet at
    those values, in groups of at most 65, however large a bucket is.
    ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("m")) for i, m in enumerate(covering_masks(max_bits))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("k")).select(
        "fingerprint", F.col("k.t").alias("t"), F.col("fingerprint").bitwiseAND(F.col("k.m")).alias("key")
    )
    shared = keyed.groupBy("t", "key").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    shared = shared.where("lo <> hi").select("t", "key")
    met = keyed.join(shared, ["t", "key"])
    flips = [1 << i for i in range(63)] + [-(1 << 63), 0]
    at = met.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")
    )
    groups = at.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    hub = F.array_min("members")
    if max_bits == 1:
        hub = F.when(F.array_contains("members", F.col("at")), F.col("at"))
    return (
        groups.where(F.size("members") > 1)
        .select(hub.alias("a"), F.explode("members").alias("b"))
        .where("a <> b")
        .distinct()
    )


def fingerprint_components(prints: DataFrame, id_column: str, max_bits: int) -> DataFrame:
    """Every distinct fingerprint with the smallest of its ids as ``_first`` and its connected ``component``."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_first")), "simhash-nodes")
    members = stored(connected_components(fingerprint_links(nodes, max_bits)), "simhash-members")
    return nodes.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(prints: DataFrame, id_column: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """``prints`` with ``component_id``: the smallest id reachable over links, its own included.

    ``prints`` holds ids and ``fingerprint`` and is read several times, so store
    it first. Equal fingerprints are one node, which keeps copies of one text
    from being compared with each other. Ids that are NULL never name a group;
    a group without any id has a NULL ``component_id``. A column
    ``component_id`` that is there already is replaced.
    """
    prints = prints.drop("component_id")
    named = fingerprint_components(prints, id_column, max_bits)
    groups = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    return prints.join(named.join(groups, "component").select("fingerprint", "component_id"), "fingerprint")


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` less all but one of each near-duplicate group: the one with the smallest id.

    Texts without words (NULL, empty, white space) form one group like any
    other. Rows that repeat an id and a text count as one document; rows with a
    NULL id stay only where their group has no id at all.
    """
    printed = stored(docs.withColumn("_print", fingerprint(F.col(text_column), shingle_words)), "simhash-docs")
    prints = printed.select(F.col(id_column).alias("_id"), F.col("_print").alias("fingerprint"))
    best = F.min(F.struct(F.col("_first").isNull().alias("last"), "_first", "fingerprint")).alias("best")
    chosen = fingerprint_components(prints, "_id", max_bits).groupBy("component").agg(best)
    chosen = chosen.select("best._first", F.col("best.fingerprint").alias("_chosen"))
    same = F.col(id_column).eqNullSafe(F.col("_first")) & (F.col("_print") == F.col("_chosen"))
    return printed.join(chosen.hint("merge"), same, "left_semi").dropDuplicates([id_column, "_print"]).drop("_print")
