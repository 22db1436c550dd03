"""Trips, jams, convoys and speeders against results worked out report by report."""

from __future__ import annotations

import os
import random

import plain_traffic
import pytest

from roadwatch.operators.components import component_roots
from roadwatch.plans import roads, speeders
from roadwatch.sources import position_reports
SCHEMA = "report_id long, time_s int, vid int, speed int, xway int, lane int, dir int, seg int, pos int, seq long"


def invented_feed(spark, n=6000):
    """Made-up reports: vehicles that drive in groups through slow and fast places, and the shared id 0 everywhere."""
    rng = random.Random(8)
    rows = []
    for i in range(n // 60):
        start, seg, xway, direction = rng.randrange(0, 20_000, 10), rng.randrange(12), rng.randrange(2), rng.randrange(2)
        for k in range(rng.choice([5, 12, 40])):
            time_s = start + 30 * k + (90 if k > 20 and rng.random() < 0.1 else 0)
            slow = 3 < seg < 8 and time_s % 7200 < 3000
            speed = rng.choice([None, 10, 30, 38]) if slow else rng.choice([None, 0, 55, 61, 80, 99])
            for vid in {2 * (i // 2), i} if k % 7 else {i}:
                place = min(99, seg + k // 6)
                rows.append((time_s, vid, speed, xway, rng.randrange(5), direction, place, rng.choice([None, place * 5280 + 10 * k])))
    rows += [(rng.randrange(20_000), 0, rng.randrange(100), rng.randrange(2), 1, rng.randrange(2), rng.randrange(15), 9) for _ in range(n // 10)]
    rows += [(40_000 + 30 * k, 500, 99, 0, 1, 0, 2 + k, (2 + k) * 5280) for k in range(6)]  # two miles a minute
    rng.shuffle(rows)
    rows = [(i // 2 * 3, *row, i // 2 * 3) for i, row in enumerate(r for row in rows for r in ([row] * 2))]  # every report came twice
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    made = {name: position_reports(spark, os.path.join(data_dir, name)) for name in ("sf0.001", "odd")}
    made["invented"] = invented_feed(spark)
    return {name: (df, df.collect()) for name, df in made.items()}


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_speed_changes_equal_trying_every_division(spark):
    rng = random.Random(3)
    reports = []
    for seg in range(30):
        level = 50
        for hour in range(8):
            level = rng.choice([level, level, level, 20, 90])
            reports += [(len(reports), hour * 3600 + i, 1, max(0, level + rng.randrange(-9, 10)), 0, 1, seg % 2, seg, None, 0)
                        for i in range(rng.choice([0, 1, 4, 9]))]
    reports += [(9000 + i, i * 3600, 1, speed, 5, 1, 0, 5, None, 0) for i, speed in enumerate([10, 73, 10, 73])]  # near a tie
    df = spark.createDataFrame(reports, SCHEMA)
    expected = plain_traffic.speed_change_points(df.collect())
    assert set(rows(roads.speed_change_points(df))) == expected and len(expected) > 20


def test_equal_costs_take_fewer_spells_then_earlier_cuts():
    # One spell of 0 and 2 costs 2 + 2; two spells cost 0 + 2 + 2.
    assert roads.best_cuts([(0, 1, 0, 0), (3600, 1, 2, 4)], change_cost=2) == []
    # A cut before or after the middle hour costs the same.
    assert roads.best_cuts([(0, 1, 0, 0), (3600, 1, 5, 25), (7200, 1, 10, 100)], change_cost=20) == [(3600, 0, 7)]


def test_long_chains_have_one_root(spark):
    chain = list(range(300))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), (1000, 1001), (1002, 1001), (5000, 5000)]
    roots = dict(map(tuple, component_roots(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(300)} | {1000: 1000, 1001: 1000, 1002: 1000, 5000: 5000}


@pytest.mark.parametrize("feed", ["sf0.001", "odd", "invented"])
def test_frequent_speeders_are_exact_for_few_vehicles(feeds, feed):
    df, reports = feeds[feed]
    expected = {(*span, vid, n) for span, own in plain_traffic.frequent_speeders(reports).items()
                for vid, n in own.items() if n * 1000 >= own.total()}
    assert set(rows(speeders.frequent_speeders(speeders.hourly_speeders(df)))) == expected


def test_frequent_speeders_of_many_vehicles_stay_within_the_bound(spark):
    # Half a million vehicles seen once or twice, and 30 that are seen near the limit of a thousandth.
    rare = spark.range(700_000).selectExpr("cast(1000 + id % 500000 as int) vid", "cast(id % 7200 as int) time_s")
    often = spark.range(30).selectExpr("cast(id as int) vid", "explode(sequence(1, 600 + 10 * id)) n").selectExpr("vid", "cast(n % 7200 as int) time_s")
    df = rare.unionByName(often).selectExpr("*", "0 dir", "5 seg", "70 speed")
    true = {r.vid: r["count"] for r in often.groupBy("vid").count().collect()}
    total = df.count()
    got = {r.vid: r.n_reports for r in speeders.frequent_speeders(speeders.hourly_speeders(df)).where("from_hour = 0 AND to_hour = 2").collect()}
    assert {vid for vid, n in true.items() if n * 1000 >= total} <= got.keys() <= {vid for vid, n in true.items() if n * 1000 >= 0.9 * total}
    assert all(abs(n - true[vid]) * 10_000 <= total for vid, n in got.items())
