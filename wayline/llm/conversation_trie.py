"""Shared beginnings of conversations as a trie, found block by block.

A training run that keeps the attention state of a shared beginning computes it
once; the trie says how much that saves, and at which turns conversations part.

Turns are taken in blocks of fixed length. Conversations are first grouped by
the digest of everything up to a block's end, so any number of copies falls
together after one row per block. Where all conversations that reach a block go
on alike, the turns inside it are the trie's nodes as they stand. Only blocks
beside a differing one are opened and grouped again turn by turn.

Sums over subtrees need no walk through the levels. Each node belongs to its
smallest conversation, so a subtree's nodes are those that its conversations
own, and what a conversation owns is summed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.work import WORD, stored

BLOCK = 4  # turns
RUN = 4096  # conversation ids joined to one text at a time
NODE = ["a", "b"]  # a node's 128-bit digest: its turns' digests with their places, combined by XOR


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns.

    up and at: digests (structs of NODE) before and after the block; items: its
    turns; before: words of all earlier turns; total: words of the conversation;
    last: whether the conversation ends with this block.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate(NODE)],
    )
    blocks = placed.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "words", *NODE))).alias("items"),
        F.sum("words").alias("words"), *[F.bit_xor(name).alias(name) for name in NODE],
    )
    whole = Window.partitionBy("conv").orderBy("block")
    so_far = {name: F.bit_xor(name).over(whole) for name in NODE}
    return blocks.select(
        "conv", "block", "items", F.struct(*[so_far[n].alias(n) for n in NODE]).alias("at"),
        F.struct(*[so_far[n].bitwiseXOR(F.col(n)).alias(n) for n in NODE]).alias("up"),
        (F.sum("words").over(whole) - F.col("words")).alias("before"),
        F.sum("words").over(Window.partitionBy("conv")).alias("total"),
        F.lead("block").over(whole).isNull().alias("last"),
    )


def _turns_of(items: Column, up: Column, before: Column) -> Column:
    """The nodes along a block: digest, the parent's digest, depth, words of the last turn and of those before."""

    def joined(name: str):
        return lambda done, turn: done.bitwiseXOR(turn[name])

    def node(item: Column, place: Column) -> Column:
        earlier = F.slice(items, F.lit(1), place)
        parent = {n: F.aggregate(earlier, up[n], joined(n)) for n in NODE}
        return F.struct(
            *[parent[n].bitwiseXOR(item[n]).alias(n) for n in NODE], F.struct(*[parent[n].alias(n) for n in NODE]).alias("parent"),
            item["depth"].alias("depth"), item["words"].alias("words"),
            F.aggregate(earlier, before, lambda done, turn: done + turn["words"]).alias("before"),
        )

    return F.transform(items, node)


def sum_by_node(blocks: DataFrame, sums: list[str], least: str) -> DataFrame:
    """One row per node with ``sums`` added up, and the smallest ``least``, over the conversations through it."""
    merged = [F.sum(c).alias(c) for c in sums] + [F.min(least).alias(least)]
    alike = blocks.groupBy("block", "up", "at").agg(F.first("items").alias("items"), F.first("before").alias("before"), *merged)
    alike = stored(alike, "conversation-blocks")
    forks = alike.groupBy("up").agg(F.count(F.lit(1)).alias("ways")).where("ways > 1").select("up", F.lit(True).alias("parts"))
    opened = alike.join(forks, "up", "left").select(
        "parts", *sums, least, F.inline(_turns_of(F.col("items"), F.col("up"), F.col("before")))
    )
    opened = stored(opened, "conversation-turns")
    same = [F.first(c).alias(c) for c in ("parent", "depth", "words", "before")]
    refined = opened.where("parts").groupBy(*NODE).agg(*same, *merged)
    return opened.where("parts IS NULL").drop("parts").unionByName(refined)


def digest_of_ids(members: DataFrame) -> DataFrame:
    """The SHA-256 of each node's ``conv`` ids, ascending, in decimal and joined by commas.

    Ids sorted across all partitions are first joined to texts of RUN ids each. A
    hash has to read a node's texts in turn, but never holds more than one.
    """
    keys = members.select(*NODE, "conv").schema

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for node, same in groupby(rows, key=lambda row: row[:2]):
            run = []
            for row in same:
                run.append(row[2])
                if len(run) == RUN:
                    yield pa.RecordBatch.from_pylist([{**dict(zip(NODE, node)), "conv": run[0], "ids": ",".join(map(str, run))}])
                    run = []
            if run:
                yield pa.RecordBatch.from_pylist([{**dict(zip(NODE, node)), "conv": run[0], "ids": ",".join(map(str, run))}])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for node, texts in groupby(rows, key=lambda row: row[:2]):
            hashed = hashlib.sha256(next(texts)[3].encode())
            for row in texts:
                hashed.update(b"," + row[3].encode())
            yield pa.RecordBatch.from_pylist([{**dict(zip(NODE, node)), "ends_sha256": hashed.hexdigest()}])

    order = [*NODE, "conv"]
    runs = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, keys.add("ids", "string"))
    return runs.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of conversations: one row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``
    (NULL first), then role and text; a repeated row is a further turn. NULL
    roles and texts count as empty. ``conversations`` may name ids (conv_id)
    beyond those with turns; rows without an id are ignored.

    conv_id (smallest member) and depth name a node; parent_conv_id is NULL at
    the root. n_convs: conversations that start so; n_children; n_leaves:
    childless nodes from here down; saved_tokens: words computed once instead of
    once a conversation, from here down; ends_sha256: digest of the ids of the
    conversations that end here. No conversation gives an empty result.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    zero = lambda name: F.lit(0).cast("long").alias(name)
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"), "turn", *texts)
    blocks = stored(turn_blocks(turns), "turn-blocks")
    ended = blocks.where("last").select("conv", "at.*", "total")
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")).distinct()
        silent = ids.join(ended, "conv", "left_anti")
        ended = ended.unionByName(silent.select("conv", *map(zero, (*NODE, "total"))))
    ended = stored(ended, "conversation-ends")

    nodes = sum_by_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs", "total"], "conv")
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).select("parent.*", "n_children")
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "conversation-nodes")

    owned = nodes.groupBy("conv").agg(F.sum("words").alias("own"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    owners = blocks.join(owned, "conv").withColumn("first", F.struct("conv", (F.col("own") - F.col("total")).alias("gap")))
    below = sum_by_node(owners, ["own", "n_leaves"], "first").select(*NODE, "own", "n_leaves", F.col("first.gap").alias("gap"))
    saved = F.col("total") - F.col("own") + F.col("gap") - (F.col("n_convs") - 1) * F.col("before")
    inner = nodes.join(below, NODE).withColumn("saved_tokens", saved)

    sums = nodes.agg(
        F.coalesce(F.sum("words"), F.lit(0)).alias("own"), F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
    ).first()
    root = ended.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.sum("total").alias("total")).where("n_convs > 0")
    root = root.select(
        *map(zero, NODE), zero("depth"), "conv", "n_convs", F.lit(sums["n_children"]).alias("n_children"),
        F.lit(sums["n_leaves"]).alias("n_leaves"), (F.col("total") - sums["own"]).alias("saved_tokens"),
        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
    )
    every = inner.select(root.columns).unionByName(root).join(digest_of_ids(ended), NODE, "left")
    every = every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv").alias("parent_conv"))
    parents = parents.unionByName(root.select(F.struct(*NODE).alias("parent"), F.col("conv").alias("parent_conv")))
    return every.join(parents, "parent", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs",
        F.col("n_children").cast("long"), F.col("n_leaves").cast("long"), "saved_tokens", "ends_sha256",
    )
