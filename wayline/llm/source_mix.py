"""Mix documents from overlapping sources to target weights.

A document may belong to several sources, and repeating it is allowed but
unwelcome. Documents are summed up by membership pattern (the set of their
sources); a minimum-cost flow then routes tokens from patterns to source quotas.
The first reading of a pattern's tokens is free, the second costs more and the
third more again, so the flow repeats text only where a quota can't be met
otherwise. Within a pattern, whole readings go to every document and the rest
to documents in the order of a seeded hash.

Only one row per source and per pattern reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.work import stored

SELECT_BUCKETS = 65536
COST_SCALE = 10


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Targets that split the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source can't take goes to the others by weight. The sources
    with the smallest sizes for their weight reach their cap first, so one pass
    in that order settles all of them.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = sorted((i for i, w in enumerate(weights) if w > 0), key=lambda i: sizes[i] / weights[i])
    total = float(sum(weights[i] for i in free))
    for i in free:
        targets[i] = min(left * weights[i] / total, float(max_repeats * sizes[i])) if total > 0 else 0.0
        left, total = left - targets[i], total - weights[i]
    return targets


def plan_tokens(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Tokens to take from each pattern, as ``route`` finds them for all patterns at once.

    Only patterns that share sources can trade tokens, so each such group is
    routed by itself. A pattern alone in its group just fills its quotas, which
    settles any number of sources without overlap in one pass.
    """
    root = list(range(len(quotas)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for members, _ in patterns:
        for source in members:
            root[find(source)] = find(members[0])
    groups: dict[int, list[int]] = {}
    for p, (members, _) in enumerate(patterns):
        groups.setdefault(find(members[0]) if members else -1 - p, []).append(p)
    taken = [0] * len(patterns)
    for alike in groups.values():
        if len(alike) == 1:
            members, tokens = patterns[alike[0]]
            taken[alike[0]] = min(sum(quotas[s] for s in members), tokens * repeats)
            continue
        sources = sorted({s for p in alike for s in patterns[p][0]})
        number = {s: i for i, s in enumerate(sources)}
        local = [([number[s] for s in patterns[p][0]], patterns[p][1]) for p in alike]
        for p, n in zip(alike, route(local, [quotas[s] for s in sources], repeats), strict=True):
            taken[p] = n
    return taken


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], repeats: int) -> list[int]:
    """Tokens to take from each pattern at the least cost of repetition.

    ``patterns`` has (source numbers, tokens); reading ``r`` of a pattern's
    tokens costs ``r`` per token. Successive cheapest paths, found by
    Bellman-Ford, fill the quotas as far as the patterns reach.
    """
    sink = 1 + len(patterns) + len(quotas)
    edges: list[list[int]] = []  # to, room, cost; the reverse edge is at index ^ 1
    leaving: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for at, to, cap, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[at].append(len(edges))
            edges.append([to, cap, price])

    for p, (members, tokens) in enumerate(patterns, start=1):
        for reading in range(repeats):
            connect(0, p, tokens, reading)
        for source in members:
            connect(p, 1 + len(patterns) + source, tokens * repeats, 0)
    for source, quota in enumerate(quotas):
        connect(1 + len(patterns) + source, sink, quota, 0)
    while True:
        cost, came, queue = {0: 0}, {}, [0]
        for node in queue:
            for e in leaving[node]:
                to, room, price = edges[e]
                if room and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], came[to] = cost[node] + price, e
                    queue.append(to)
        if sink not in cost:
            break
        path, node = [], sink
        while node:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        push = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= push
            edges[e ^ 1][1] += push
    return [sum(edges[e ^ 1][1] for e in leaving[p] if e % 2 == 0) for p in range(1, len(patterns) + 1)]


def mix_sources(
    docs: DataFrame,
    size: Column,
    sources: Column,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``readings``; columns of these names are replaced.

    ``sources`` is the array of a document's sources, NULL being a source of its
    own. Sources sorted by code point, NULL last, take ``weights`` in turn.
    ``source_size`` and ``target`` are summed over a document's sources.
    ``readings`` says how often the mix reads the whole document (0 to
    ``max_repeats``). The seeded order follows ``key``, so reruns agree;
    rows with equal keys are taken or left together. ``docs`` is read several
    times: store it first when it is costly. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    docs = docs.withColumn("size", F.coalesce(size.cast("long"), F.lit(0))).withColumn("_members", F.array_sort(F.array_distinct(sources)))
    slim = stored(docs.select("_members", "size", order.alias("_order")), "mix-sizes")
    patterns = slim.groupBy("_members").agg(F.sum("size").alias("tokens")).collect()
    names = sorted({s for row in patterns for s in row["_members"]}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for r in patterns:
        for s in r["_members"]:
            sizes[number[s]] += r["tokens"]
    total = sum(r["tokens"] for r in patterns)
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))], max_repeats)
    if sum(sizes) > total:  # overlapping sources: the mix stays as large as the documents
        targets = [t * total / sum(sizes) for t in targets]
    flows = plan_tokens([([number[s] for s in r["_members"]], r["tokens"]) for r in patterns], [round(t) for t in targets], max_repeats)
    plan = [
        (
            r["_members"], sum(sizes[number[s]] for s in r["_members"]), float(sum(targets[number[s]] for s in r["_members"])),
            flow // max(r["tokens"], 1), flow % max(r["tokens"], 1),
        )
        for r, flow in zip(patterns, flows, strict=True)
    ]
    kind = docs.schema["_members"].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(plan, f"_members {kind}, source_size long, target double, _whole long, _rest long")

    # The rest of a pattern goes to the documents that come first in the seeded order. Sums by
    # bucket of that order find the bucket where it ends; only that bucket is ordered row by row.
    cut = slim.join(plan, slim["_members"].eqNullSafe(plan["_members"])).select(
        plan["_members"], "size", "_order", "_rest", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SELECT_BUCKETS)).alias("_bucket")
    )
    sums = cut.groupBy("_members", "_rest", "_bucket").agg(F.sum("size").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_members").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sums.withColumn("before", before).where("before < _rest AND before + n >= _rest").select(
        F.col("_members").alias("_m"), F.col("_bucket").alias("_b"), "before"
    )
    inside = cut.join(last, F.col("_members").eqNullSafe(F.col("_m")) & (F.col("_bucket") == F.col("_b")))
    running = F.sum("size").over(Window.partitionBy("_members").orderBy("_order").rangeBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("upto", F.col("before") + running - F.col("size") / 2)
    ends = inside.groupBy(F.col("_members").alias("_m"), F.col("_b")).agg(F.max(F.when(F.col("upto") <= F.col("_rest"), F.col("_order"))).alias("_end"))
    plan = stored(plan.join(ends, F.col("_members").eqNullSafe(F.col("_m")), "left").drop("_m"), "mix-plan").withColumnRenamed("_members", "_m")

    docs = docs.drop("source_size", "target", "readings").withColumn("_order", order)
    bucket = F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SELECT_BUCKETS))
    chosen = (bucket < F.col("_b")) | ((bucket == F.col("_b")) & (F.col("_order") <= F.col("_end")))
    return (
        docs.join(plan, F.col("_members").eqNullSafe(F.col("_m")))
        .withColumn("readings", F.col("_whole") + F.coalesce(chosen, F.lit(False)).cast("long"))
        .drop("_members", "_m", "_order", "_whole", "_rest", "_b", "_end")
    )
