"""Window arithmetic and packed order keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.functions import order_key, speed_rank_key, truncated_mean, window_index, window_start


def test_window_start_and_index(spark):
    df = spark.createDataFrame([(t,) for t in (-3601, -1, 0, 59, 60, 3599, 3600, 2147483647)], "t int")
    got = {r.t: (r.ws, r.wi) for r in df.select("t", window_start("t", 60).alias("ws"),
                                                  window_index("t", 3600).alias("wi")).collect()}
    assert got[-3601] == (-3660, -2) and got[-1] == (-60, -1) and got[0] == (0, 0)
    assert got[59] == (0, 0) and got[60] == (60, 0) and got[3600] == (3600, 1)
    assert got[2147483647] == (2147483640, 596523)


def test_order_key_is_lexicographic(spark):
    pairs = [(0, -9223372036854775808), (0, 9223372036854775807), (1, -5), (1, 0), (-2, 7), (2147483647, 1)]
    df = spark.createDataFrame(pairs, "t int, s bigint")
    ordered = [(r.t, r.s) for r in df.orderBy(order_key("t", "s")).collect()]
    assert ordered == sorted(pairs)


def test_speed_rank_key_prefers_speed_then_low_vid(spark):
    rows = [(80, 4), (80, 1), (95, 3), (-1, -2147483648), (2147483647, 2147483647)]
    df = spark.createDataFrame(rows, "avg int, vid int")
    ordered = [(r.avg, r.vid) for r in df.orderBy(speed_rank_key("avg", "vid").desc()).collect()]
    assert ordered == sorted(rows, key=lambda r: (-r[0], r[1]))


@pytest.mark.parametrize("total,count,want", [(161, 2, 80), (160, 2, 80), (-7, 2, -3), (0, 5, 0)])
def test_truncated_mean(spark, total, count, want):
    df = spark.createDataFrame([(total, count)], "total bigint, n bigint")
    assert df.select(truncated_mean("total", "n").alias("m")).first().m == want


def test_first_by_breaks_same_second_ties_by_arrival(spark):
    df = spark.createDataFrame([(10, 5, 2), (10, 3, 1), (11, 1, 0)], "t int, seq bigint, xway int")
    row = df.agg(F.min_by("xway", order_key("t", "seq")).alias("x")).first()
    assert row.x == 1
