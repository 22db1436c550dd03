"""Silent vehicles and corrected counts: the same rows however the feed is cut, after restarts and replays."""

from __future__ import annotations

import os
import random

import plain_traffic
import pytest
from pyspark.sql import functions as F

from roadwatch.plans import traffic
from roadwatch.sources import position_reports
from roadwatch.streaming import corrections, feed, silence


def late_feed(spark, n=900):
    """Made-up reports of a few vehicles, some late by up to two hours, some sent twice."""
    rng = random.Random(6)
    rows, now = [], 0
    for i in range(n):
        now += rng.choice([0, 5, 20, 40])
        late = rng.choice([0] * 9 + [30, 130, 4000, 7200])
        row = (3 * i, max(0, now - late), rng.randrange(12), None, rng.randrange(3), rng.choice([1, 2, 3, 4, 4]), i % 2, rng.randrange(9), None)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, feed.REPORT_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


STREAMS = {"silent_vehicles": (silence, lambda spark, state: silence.silences(spark, state)),
           "late_corrections": (corrections, lambda spark, state: corrections.issued(spark, state, ended=True))}


@pytest.mark.parametrize("cuts", [[], [700], [5, 300, 301, 1500]])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_equals_report_by_report(spark, scratch_dir, name, cuts):
    reports = late_feed(spark).withColumn("seq", F.col("report_id"))
    stream, read = STREAMS[name]
    for i, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 10**9], strict=True)):
        for _ in range(2):  # a batch that runs again replaces its own rows
            stream.process_batch(scratch_dir, reports.where(F.col("report_id").between(low + 1, high)), i)
    got = rows(read(spark, scratch_dir))
    expected = getattr(plain_traffic, name)(reports.collect())
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 20


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_restart_and_empty_files(spark, data_dir, scratch_dir, name):
    reports = position_reports(spark, os.path.join(data_dir, "odd"))
    stream, read = STREAMS[name]
    incoming, state, progress = (os.path.join(scratch_dir, part) for part in ("feed", "state", "progress"))
    os.makedirs(incoming)
    assert rows(read(spark, state)) == []
    cuts = [-1, *reports.approxQuantile("report_id", [0.3, 0.6], 0.01), 1 << 62]
    parts = [reports.where(f"report_id > {a} AND report_id <= {b}") for a, b in zip(cuts, cuts[1:], strict=False)]
    for i, part in enumerate([reports.limit(0), parts[0], reports.limit(0), *parts[1:]]):
        path = os.path.join(incoming, f"{i}")
        part.drop("seq").coalesce(1).write.parquet(path)
        for file in os.listdir(path):
            os.utime(os.path.join(path, file), (1_600_000_000 + i, 1_600_000_000 + i))
        if i != 2:  # each start continues from the checkpoint
            stream.start(spark, incoming, state, progress).awaitTermination()
    assert set(rows(read(spark, state))) == getattr(plain_traffic, name)(reports.collect())
    if name == "late_corrections":
        last = read(spark, state).groupBy("window_start").agg(F.max_by(F.struct("first_time_s", "xway", "lane", "n_reports"), "version").alias("r"))
        assert rows(last.select("window_start", "r.*")) == rows(traffic.exit_lane_counts(reports))


JOBS = {"exit_lane": feed.exit_lane_job(), "speeding": feed.speeding_job(), "vehicle_speed": feed.vehicle_speed_job()}
PLANS = {"exit_lane": traffic.exit_lane_counts, "speeding": traffic.speeding_reports, "vehicle_speed": traffic.vehicle_avg_speed}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_feed_where_nothing_passes(spark, scratch_dir, name):
    reports = late_feed(spark, 20).withColumn("lane", F.lit(1)).withColumn("speed", F.lit(None).cast("int")).withColumn("seq", F.col("report_id"))
    job = JOBS[name]
    for _ in range(2):  # before any report, and after some that do not pass
        got = feed.emitted(spark, job, scratch_dir)
        assert got.count() == 0 and got.dtypes == PLANS[name](reports).dtypes
        feed.process_batch(job, scratch_dir, reports, 0)
        feed.flush(spark, job, scratch_dir)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_no_step_orders_all_reports_in_one_task(spark, scratch_dir, name, monkeypatch):
    """Late reports are found from one row per second, not from a running maximum over the arrivals."""
    def refuse(*_):
        raise AssertionError("a running maximum over all arrivals")

    stream, _ = STREAMS[name]
    monkeypatch.setattr(stream, "with_watermark_before", refuse, raising=False)
    stream.process_batch(scratch_dir, late_feed(spark, 50).withColumn("seq", F.col("report_id")), 0)
