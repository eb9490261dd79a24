"""Estimates against exact counts, and graph and clustering jobs against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayline.functions.grid import cell
from wayline.operators import aggregates, approx, classify, clustering, graph, ranking
from wayline.plans import reports
from wayline.sources.tables import read_landed_files, read_trip_lines


@pytest.fixture(scope="module")
def mid_trips(spark, data_root):
    return reports.clean_trips(spark, f"{data_root}/sf0.01").cache()


def _cells(v):
    return None if v is None else round(v, 1)


def test_distinct_cells_within_bound(spark, mid_trips):
    got = {r.region: r.approx_cells for r in approx.approx_distinct_cells_per_region(mid_trips).collect()}
    exact = {
        r.region: r.n
        for r in mid_trips.where(F.col("region").isNotNull() & F.col("origin_lat").isNotNull())
        .groupBy("region")
        .agg(F.count_distinct(cell(F.col("origin_lat")), cell(F.col("origin_lon"))).alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(got[region] - n) <= (2 if n < 40 else 0.05 * n), region


def test_similar_group_estimate_within_bound(spark, mid_trips):
    got = {r.region: r.approx_groups for r in approx.approx_similar_group_count(mid_trips).collect()}
    exact = {r.region: r.n for r in aggregates.group_similar_trips(mid_trips).where(F.col("region").isNotNull())
             .groupBy("region").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n, region


def test_lag_quantiles_within_rank_bounds(spark, data_root, mid_trips):
    landed = read_landed_files(spark, f"{data_root}/sf0.01")
    got = {r.datasource: (r.p50, r.p90, r.p99) for r in approx.approx_landing_lag_quantiles(mid_trips, landed).collect()}
    from wayline.operators.landing import hours_between, lines_with_landing

    lags = defaultdict(list)
    for r in (lines_with_landing(mid_trips, landed).where(F.col("datetime").isNotNull())
              .select("provider", hours_between(F.col("datetime"), F.col("first_landed_at")).alias("lag")).collect()):
        lags[r.provider].append(r.lag)
    assert got.keys() == lags.keys()
    for provider, values in lags.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[provider]):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] - 1e-9 <= v <= values[hi - 1] + 1e-9, (provider, q)


def test_top_origin_cells_thresholds(spark, mid_trips):
    got = {(r.origin_latitude, r.origin_longitude): r.est_count for r in approx.approx_top_origin_cells(mid_trips).collect()}
    counts = {(r[0], r[1]): r[2] for r in mid_trips.where(F.col("origin_lat").isNotNull())
              .groupBy(cell(F.col("origin_lat")), cell(F.col("origin_lon"))).count().collect()}
    n = sum(counts.values())
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * n


def test_sampling_is_keyed_and_exact_at_full_rate(spark, data_root, mid_trips):
    lines = read_trip_lines(spark, f"{data_root}/sf0.01")
    from wayline.operators.cleaning import clean_trip_lines
    from wayline.operators.weekly import weekly_avg_by_region

    full = {r.region: r.est_weekly_avg for r in approx.sampled_weekly_avg_by_region(
        clean_trip_lines(approx.line_sample(lines, 1.0)), 1.0).collect()}
    exact = {r.region: r.weekly_avg_trips for r in weekly_avg_by_region(mid_trips).collect()}
    assert full.keys() == exact.keys()
    assert all(abs(full[k] - exact[k]) < 1e-9 for k in exact)
    a = approx.line_sample(lines, 0.3).select("file_name", "line_no").collect()
    b = approx.line_sample(lines, 0.3).select("file_name", "line_no").collect()
    assert sorted(a) == sorted(b)
    share = len({tuple(r) for r in a}) / lines.select("file_name", "line_no").distinct().count()
    assert 0.25 < share < 0.35


def test_connected_zones_match_union_find(spark, mid_trips):
    got = {(r.cell_lat, r.cell_lon): (r.zone_lat, r.zone_lon) for r in graph.connected_cell_zones(mid_trips).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in mid_trips.select(cell(F.col("origin_lat")), cell(F.col("origin_lon")),
                              cell(F.col("destination_lat")), cell(F.col("destination_lon"))).collect():
        if None in tuple(r):
            continue
        a, b = find((r[0], r[1])), find((r[2], r[3]))
        if a != b:
            parent[max(a, b)] = min(a, b)
    expected = {}
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    for nodes in members.values():
        zone = min(nodes)
        for node in nodes:
            expected[node] = zone
    assert got == expected


def test_pagerank_matches_power_iteration(spark, small_dir):
    t = reports.clean_trips(spark, small_dir)
    got = {(r.cell_lat, r.cell_lon): r.rank for r in graph.cell_flow_rank(t).collect()}
    edges = defaultdict(float)
    for r in t.select(cell(F.col("origin_lat")), cell(F.col("origin_lon")),
                      cell(F.col("destination_lat")), cell(F.col("destination_lon"))).collect():
        if None not in tuple(r):
            edges[((r[0], r[1]), (r[2], r[3]))] += 1.0
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (u, _), w in edges.items():
        out[index[u]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * rank[out == 0].sum() / n
        for (u, v), w in edges.items():
            new[index[v]] += 0.85 * rank[index[u]] * w / out[index[u]]
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    assert got.keys() == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in index.items():
        assert got[node] == pytest.approx(rank[i], rel=1e-7, abs=1e-12)


def _brute_kmeans(points, centres, rounds=100):
    prev = None
    counts = None
    for r in range(1, rounds + 1):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = centres.copy()
        counts = np.bincount(assign, minlength=len(centres))
        for i in range(len(centres)):
            if counts[i]:
                new[i] = points[assign == i].mean(axis=0)
        changed = prev is None or (assign != prev).any()
        prev, centres = assign, new
        if r > 1 and not changed:
            break
    return centres, counts


def test_kmeans_matches_brute_force(spark, mid_trips):
    region, k = "Brastov", 4
    got = clustering.origin_hotspot_kmeans(mid_trips, region, k).orderBy("cluster_id").collect()
    pts = np.array([(r.origin_lon, r.origin_lat) for r in mid_trips.where(
        (F.col("region") == region) & F.col("origin_lon").isNotNull()).collect()])
    seeds = ranking.busiest_origin_cells(mid_trips.where(F.col("region") == region), k).orderBy("rank").collect()
    centres = np.array([(s.origin_longitude, s.origin_latitude) for s in seeds])
    want, counts = _brute_kmeans(pts, centres)
    assert [r.cluster_id for r in got] == list(range(k))
    for r in got:
        assert r.center_lon == pytest.approx(want[r.cluster_id][0], abs=1e-9)
        assert r.center_lat == pytest.approx(want[r.cluster_id][1], abs=1e-9)
        assert r.trip_count == counts[r.cluster_id]


def test_kmeans_unknown_region_is_empty(spark, mid_trips):
    assert clustering.origin_hotspot_kmeans(mid_trips, "Nowhere", 3).count() == 0


def test_provider_model_beats_majority_on_held_out_lines(spark, data_root, mid_trips):
    landed = read_landed_files(spark, f"{data_root}/sf0.01")
    featured = classify.provider_features(mid_trips).join(
        classify.known_providers(landed), "provider", "left_semi")
    bucket = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(5))
    train, held = featured.where(bucket != 0), featured.where(bucket == 0)
    model = classify.train_provider_model(train)
    labels = model.stages[0].labels
    scored = model.stages[2].transform(model.stages[1].transform(held))
    rows = scored.select("provider", "prediction").collect()
    accuracy = sum(labels[int(r.prediction)] == r.provider for r in rows) / len(rows)
    majority = max(held.groupBy("provider").count().collect(), key=lambda r: r[1])[1] / len(rows)
    assert accuracy > majority + 0.05, (accuracy, majority)
    flagged = classify.datasource_from_trip_features(mid_trips, landed)
    assert flagged.count() == mid_trips.count()
