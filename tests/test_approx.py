"""Approximate queries stay within their stated error against exact counts."""

from __future__ import annotations

import math
import os

import pytest
from oracle_util import duck

from roadwatch.plans import feed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speeding_vehicles_approx(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {r.window_start: r for r in feed.speeding_vehicles_approx(spark, tables).collect()}
    exact = duck(tables).sql(
        "SELECT CAST(floor(time_s / 600) * 600 AS BIGINT), count(*), count(DISTINCT vid) FROM position_reports "
        "WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND speed > 60 AND time_s IS NOT NULL AND vid IS NOT NULL "
        "AND report_id IS NOT NULL AND xway IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {w for w, _, _ in exact}
    for w, n, d in exact:
        assert got[w].n_reports == n
        assert abs(got[w].approx_vehicles - d) <= 0.1 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_distinct_vehicles_approx(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.window_start, r.xway): r for r in feed.hourly_distinct_vehicles_approx(spark, tables).collect()}
    exact = duck(tables).sql(
        "SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT), xway, count(*), count(DISTINCT vid) "
        "FROM position_reports WHERE time_s IS NOT NULL AND xway IS NOT NULL AND vid IS NOT NULL GROUP BY 1, 2").fetchall()
    assert set(got) == {(w, x) for w, x, _, _ in exact}
    for w, x, n, d in exact:
        assert got[(w, x)].n_reports == n
        assert abs(got[(w, x)].approx_vehicles - d) <= 0.1 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_speed_quantiles_approx(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.window_start, r.seg): r for r in feed.segment_speed_quantiles_approx(spark, tables).collect()}
    speeds = duck(tables).sql(
        "SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT), seg, list(speed ORDER BY speed) FROM position_reports "
        "WHERE speed IS NOT NULL AND time_s IS NOT NULL AND seg IS NOT NULL GROUP BY 1, 2").fetchall()
    assert set(got) == {(w, s) for w, s, _ in speeds}
    for w, s, values in speeds:
        n = len(values)
        r = got[(w, s)]
        assert r.n_speeds == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            window = values[max(rank - 1 - slack, 0): rank + slack]
            assert value in window
