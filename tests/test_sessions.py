"""Provider sessions against a plain walk over the sorted trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wayline.operators.sessions import provider_sessions


@pytest.mark.parametrize("minutes", [0, 1, 60])
def test_sessions_match_a_walk_in_order(spark, minutes):
    rng, gap = random.Random(minutes), dt.timedelta(minutes=minutes)
    times, now = [], dt.datetime(1969, 12, 31, 20)
    for _ in range(120):  # across midnight and the epoch, with pauses at the limit and a microsecond over it
        now += rng.choice([dt.timedelta(0), gap / 2, gap, gap + dt.timedelta(microseconds=1)])
        times.append(now)
    rows = [(rng.choice("XY"), rng.choice("pq"), t) for t in times] + [(None, "p", now), ("X", None, now), ("X", "p", None)]
    rng.shuffle(rows)
    expected = []
    for pair in {r[:2] for r in rows if None not in r}:
        last = None
        for t in sorted(r[2] for r in rows if r[:2] == pair and r[2]):
            if last is None or t - last > gap:
                expected.append([*pair, t, t, 0])
            expected[-1][3:] = [t, expected[-1][4] + 1]
            last = t
    found = provider_sessions(spark.createDataFrame(rows, "region string, datasource string, datetime timestamp_ntz"), minutes)
    assert sorted(map(list, found.collect())) == sorted(expected)


def test_no_trips_and_a_negative_gap(spark):
    none = spark.createDataFrame([], "region string, datasource string, datetime timestamp_ntz")
    assert provider_sessions(none).collect() == []
    with pytest.raises(ValueError):
        provider_sessions(none, -1)
