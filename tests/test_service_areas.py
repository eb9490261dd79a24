"""Provider outlines against their definition, and the trips inside against exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from wayline.operators.service_areas import _without_inner, convex_outline, provider_service_areas
from wayline.plans import reports
from wayline.schema import REGION_AREA_SCHEMA

TRIPS = "region string, datasource string, origin_lon double, origin_lat double"


def side(a, b, p):
    """Above 0 where p lies left of the way from a to b, in exact numbers."""
    (ax, ay), (bx, by), (px, py) = (map(Fraction, point) for point in (a, b, p))
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def holds(outline, p):
    if len(outline) == 1:
        return tuple(p) == tuple(outline[0])
    edges = list(zip(outline, outline[1:] + outline[:1]))
    boxed = all(min(c[i] for c in outline) <= p[i] <= max(c[i] for c in outline) for i in (0, 1))
    return boxed and all(side(a, b, p) >= 0 for a, b in edges)


@pytest.mark.parametrize("seed", range(40))
def test_an_outline_has_only_real_corners_and_holds_every_point(seed):
    rng = random.Random(seed)
    width, height = rng.choice([(1, 1), (1, 9), (9, 1), (4, 4), (50, 50)])
    points = [(float(rng.randrange(width)), float(rng.randrange(height))) for _ in range(rng.choice([1, 2, 3, 10, 200]))]
    outline = [tuple(p) for p in convex_outline(np.array(points)).tolist()]
    assert set(outline) <= set(points) and len(set(outline)) == len(outline)
    assert all(holds(outline, p) for p in points)
    if len(outline) > 2:
        assert all(side(outline[i - 2], outline[i - 1], outline[i]) > 0 for i in range(len(outline)))


def test_areas_and_shares_match_brute_force(spark):
    rng = random.Random(3)
    rows = [("X", rng.choice(["p", "q", None]), float(rng.randrange(12)), float(rng.randrange(12))) for _ in range(150)]
    rows += [("X", "line", 2.0, 2.0), ("X", "line", 6.0, 6.0), ("X", "dot", 3.0, 5.0), ("X", "dot", 3.0, 5.0)]
    left_out = [("X", "p", 70.0, 70.0), ("X", "p", None, None), ("no area", "p", 1.0, 1.0), (None, "p", 1.0, 1.0)]
    areas = spark.createDataFrame([(1, "a", "X", 0.0, 20.0, 0.0, 20.0), (2, "b", "X", None, 90.0, 0.0, 90.0)], REGION_AREA_SCHEMA)
    found = {r.datasource: r for r in provider_service_areas(spark.createDataFrame(rows + left_out, TRIPS).repartition(5), areas).collect()}
    assert set(found) == {"p", "q", "line", "dot"}
    for name, r in found.items():
        outline = [tuple(c) for c in r.outline]
        own = [row[2:] for row in rows if row[1] == name]
        assert set(outline) == set(map(tuple, convex_outline(np.array(own)).tolist()))
        assert r.own_trips == len(own)
        assert r.all_trips == sum(holds(outline, row[2:]) for row in rows)
        assert r.share == r.own_trips / r.all_trips
        twice = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(outline, outline[1:] + outline[:1]))
        assert r.area == pytest.approx(abs(twice) / 2, abs=1e-9)
    assert found["line"].area == found["dot"].area == 0.0


def test_no_trips_give_no_areas(spark):
    assert provider_service_areas(spark.createDataFrame([], TRIPS), spark.createDataFrame([], REGION_AREA_SCHEMA)).collect() == []


def test_own_trips_add_up_to_the_curated_ones_in_their_areas(spark, odd_dir):
    for r in reports.provider_service_areas(spark, odd_dir).collect():
        assert 0 < r.own_trips <= r.all_trips and r.area >= 0 and r.share == r.own_trips / r.all_trips


def test_few_points_but_all_corners_are_searched_one_by_one():
    spread = np.random.default_rng(5).normal(size=(5000, 2)).round(3)
    for points in (spread, spread * [1, 0], spread * 0 + 7):
        kept = _without_inner(points)
        assert convex_outline(kept).tolist() == convex_outline(points).tolist()
    assert len(_without_inner(spread)) < 500
