"""Streaming jobs: same rows as the batch plans, exactly once across restarts."""

from __future__ import annotations

import os

import pytest
from golden import GOLDEN_LINES, golden_reports
from pyspark.sql import functions as F

from roadwatch.plans import traffic, watermarked
from roadwatch.streaming import feed as feed_streams
from roadwatch.streaming import landing as landing_streams
from roadwatch.streaming import sweep

# The golden feed in three landing files, plus reports that arrive late.
LATE_LINES = ["20,11,99,0,4,0,5,0", "3650,12,70,0,4,0,5,0", "9000,13,70,0,4,0,5,0"]


def land_feed(spark, folder, lines, first_seq, stamp):
    df = golden_reports(spark, lines).selectExpr(
        f"seq + {first_seq - 1} AS report_id", "time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos")
    path = os.path.join(folder, f"part-{first_seq:06d}")
    df.coalesce(1).write.parquet(path)
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))


def all_rows(spark, job, state, output=None):
    return sorted(tuple(r) for r in feed_streams.emitted(spark, job, state, output).collect())


def run(spark, job, feed, state, ckpt, csv_dir=None):
    feed_streams.start(spark, job, feed, state, ckpt, csv_dir=csv_dir).awaitTermination()


def feed_chunks():
    lines = GOLDEN_LINES + LATE_LINES
    return [(lines[0:2], 1), (lines[2:12], 3), (lines[12:15], 13), (lines[15:], 16)]


def test_stream_equals_exact_batch_and_survives_restart(spark, scratch_dir):
    feed, state, ckpt, csv = (os.path.join(scratch_dir, p) for p in ("feed", "state", "ckpt", "csv"))
    os.makedirs(feed)
    job = feed_streams.exit_lane_job()
    chunks = feed_chunks()
    # First run sees two files, the second run (same checkpoint) the rest.
    for i, (lines, first) in enumerate(chunks[:2]):
        land_feed(spark, feed, lines, first, 1_600_000_000 + i)
    run(spark, job, feed, state, ckpt, csv)
    for i, (lines, first) in enumerate(chunks[2:], start=2):
        land_feed(spark, feed, lines, first, 1_600_000_000 + i)
    run(spark, job, feed, state, ckpt, csv)
    feed_streams.flush(spark, job, state, csv)
    reports = golden_reports(spark, GOLDEN_LINES + LATE_LINES)
    expected = sorted(tuple(r) for r in watermarked.exit_lane_stream(reports).collect())
    assert all_rows(spark, job, state) == expected
    written = sorted(line.strip() for root, _, files in os.walk(csv) for f in files if f.endswith(".csv")
                     for line in open(os.path.join(root, f)) if line.strip())
    assert written == sorted(",".join(str(v) for v in row[1:]) for row in expected)
    assert feed_streams.dropped_count(spark, state) == 1  # time 20 arrives after time 3600


def test_replayed_batch_is_idempotent(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    job = feed_streams.vehicle_speed_job()
    reports = golden_reports(spark)
    first = reports.where("seq <= 10")
    second = reports.where("seq > 10")
    feed_streams.process_batch(job, state, first, 0)
    feed_streams.process_batch(job, state, second, 1)
    feed_streams.process_batch(job, state, second, 1)  # a replay after a failure
    feed_streams.flush(spark, job, state)
    got = all_rows(spark, job, state, "vehicles")
    assert got == sorted(tuple(r) for r in traffic.vehicle_avg_speed(golden_reports(spark)).collect())
    fastest = all_rows(spark, job, state, "fastest")
    assert fastest == sorted(tuple(r) for r in traffic.fastest_vehicle(golden_reports(spark)).collect())


def test_speeding_stream_lists_ids_across_batches(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    job = feed_streams.speeding_job(window_s=60, speed_limit=90, start_seg=4, end_seg=6)
    reports = golden_reports(spark)
    feed_streams.process_batch(job, state, reports.where("seq <= 2"), 0)
    feed_streams.process_batch(job, state, reports.where("seq > 2"), 1)
    feed_streams.flush(spark, job, state)
    assert all_rows(spark, job, state) == sorted(
        [(0, 10, 0, 3, "[3-3-8]"), (60, 60, 0, 1, "[9]"), (10800, 10800, 1, 1, "[3]")])


def test_speeding_sweep_survives_restart_and_replay(spark, scratch_dir):
    feed, state, ckpt = (os.path.join(scratch_dir, p) for p in ("feed", "state", "ckpt"))
    os.makedirs(feed)
    # Two checks share their parameters, one has a reversed range and one no window.
    checks = spark.createDataFrame(
        [(1, 60, 90, 4, 6), (2, 60, 90, 4, 6), (3, 3600, 50, 0, 99), (4, 600, 50, 7, 2), (5, 0, 50, 0, 99)],
        "check_id bigint, window_s int, speed_limit int, start_seg int, end_seg int")
    chunks = feed_chunks()
    for part in (chunks[:2], chunks[2:]):
        for lines, first in part:
            land_feed(spark, feed, lines, first, 1_600_000_000 + first)
        sweep.start(spark, checks, feed, state, ckpt).awaitTermination()
    reports = golden_reports(spark, GOLDEN_LINES + LATE_LINES).withColumn("report_id", F.col("seq"))
    sweep.process_batch(state, checks, reports.where(f"seq >= {chunks[-1][1]}"), len(chunks) - 1)  # a replay after a failure
    sweep.finish(spark, checks, state)
    got = sorted(tuple(r) for r in sweep.emitted(spark, state).collect())
    assert got == sorted(tuple(r) for r in watermarked.speeding_check_sweep_stream(reports, checks).collect())
    assert {r[0] for r in got} == {1, 2, 3}
    all_rows = traffic.speeding_check_sweep(reports, checks).groupBy("check_id").agg(F.sum("n_reports").alias("n")).collect()
    late = {r.check_id: r.n_dropped for r in sweep.dropped_per_check(spark, checks, state).collect()}
    assert {r.check_id: r.n for r in all_rows} == {i: late[i] + sum(r[4] for r in got if r[0] == i) for i in (1, 2, 3)}
    assert late[3] > 0
    with pytest.raises(ValueError, match="finished"):
        sweep.process_batch(state, checks, reports, len(chunks))


def test_landing_typed_load_stream(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming", "landing")
    os.makedirs(incoming)
    files = {"run-1.dat": ["10,1,50,0,4,0,5,7", "bad line", "20,2,60,0,1,1,6"],
             "run-2.dat": ["\r", "30,3,70,1,2,0,7,x\r"]}
    for i, (name, lines) in enumerate(files.items()):
        path = os.path.join(incoming, name)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    typed, bad = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    query = landing_streams.start_typed_load(spark, os.path.join(scratch_dir, "incoming"), typed, bad,
                                             os.path.join(scratch_dir, "ckpt"))
    query.awaitTermination()
    got = sorted(tuple(r) for r in landing_streams.read_output(spark, typed).select(
        "file_name", "line_no", "time_s", "vid", "pos").collect())
    assert got == [("landing/run-1.dat", 1, 10, 1, 7), ("landing/run-1.dat", 3, 20, 2, None),
                   ("landing/run-2.dat", 2, 30, 3, None)]
    quarantine = sorted((r.file_name, r.line_no, list(r.bad_fields))
                        for r in landing_streams.read_output(spark, bad).collect())
    assert quarantine == [("landing/run-1.dat", 2, [0, 1, 2, 3, 4, 5, 6]),
                          ("landing/run-2.dat", 1, [0, 1, 2, 3, 4, 5, 6])]


def test_native_watermark_streams_on_an_ordered_feed(spark, scratch_dir):
    from roadwatch.streaming import native

    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    # A time-ordered feed: the built-in watermark then drops nothing.
    ordered = sorted(GOLDEN_LINES, key=lambda line: int(line.split(",")[0]))
    for i, start in enumerate(range(0, len(ordered), 3)):
        land_feed(spark, feed, ordered[start:start + 3], start + 1, 1_600_000_000 + i)
    reports = golden_reports(spark, ordered)
    fields = [[int(x) for x in line.split(",")] for line in ordered]
    cases = {
        "exit": (native.exit_lane_counts, traffic.exit_lane_counts(reports), 3600, lambda f: f[4] == 4),
        "speed": (native.vehicle_avg_speed, traffic.vehicle_avg_speed(reports), 3600, lambda f: f[6] == 5),
        "speeding": (lambda r: native.speeding_reports(r, window_s=60, speed_limit=90, start_seg=4, end_seg=6),
                     traffic.speeding_reports(reports, window_s=60, speed_limit=90, start_seg=4, end_seg=6), 60,
                     lambda f: f[5] == 0 and 4 <= f[6] <= 6 and f[2] > 90),
    }
    for name, (query, batch, window_s, passes) in cases.items():
        out, ckpt = os.path.join(scratch_dir, name), os.path.join(scratch_dir, name + "-ckpt")
        native.start(query(native.report_stream(spark, feed)), out, ckpt).awaitTermination()
        got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
        # Append mode holds back windows the watermark (latest passing report) has not passed.
        last = max(f[0] for f in fields if passes(f))
        want = sorted(tuple(r) for r in batch.collect() if r.window_start + window_s <= last)
        assert got == want
