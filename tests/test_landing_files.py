"""Landing folders with odd names and dates, repeated loads, and feeds that go on after a flush."""

from __future__ import annotations

import os

import pytest

from roadwatch.streaming import feed, landing

GOOD = "5,1,60,0,4,0,5,100"


def land(folder, name, lines, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (1_700_000_000 - 86_400 * age_days,) * 2)


def load(spark, root, checkpoint, incoming="in"):
    def uri(name):
        return f"file://{root}/{name}"
    landing.start_typed_load(spark, uri(incoming), uri("typed"), uri("bad"), uri(checkpoint)).awaitTermination()
    rows = landing.read_output(spark, uri("typed")).collect() + landing.read_output(spark, uri("bad")).collect()
    return sorted((r.file_name, r.line_no) for r in rows)


def test_no_landed_file_is_lost(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    names = ["plain.dat", "run 1.dat", "run%201.dat", "run[1].dat", "a+b{c}.dat"]
    for name in names:
        land(folder, name, [GOOD, "not a report"])
    want = [(n, i) for n in names for i in (1, 2)]
    assert load(spark, scratch_dir, "c1") == sorted(want)
    # A restarted stream takes a file that is older than any it has seen, and nothing twice.
    land(folder, "old.dat", [GOOD], age_days=400)
    want.append(("old.dat", 1))
    assert load(spark, scratch_dir, "c1") == sorted(want)
    # Another stream into the same tables adds to them.
    land(os.path.join(scratch_dir, "more"), "more.dat", [GOOD])
    assert load(spark, scratch_dir, "c2", "more") == sorted([*want, ("more.dat", 1)])


def test_vehicle_reports_are_counted_by_line(spark, scratch_dir):
    land(os.path.join(scratch_dir, "in"), "a.dat", [GOOD, GOOD, GOOD.replace("5,1,", "9,2,")])
    out = os.path.join(scratch_dir, "out")
    landing.start_file_jobs(spark, os.path.join(scratch_dir, "in"), out, os.path.join(scratch_dir, "c")).awaitTermination()
    counts = {r.job: r.n_reports for r in landing.window_summary(spark, out).collect()}
    assert counts == {"exit_lane": 3, "vehicle_speed": 3}


def reports(spark, rows):
    return spark.createDataFrame([(seq, t, seq, 50, 0, 4, 0, 5, 0, seq) for seq, t in rows], feed.REPORT_SCHEMA + ", seq bigint")


def test_each_window_is_emitted_once(spark, scratch_dir):
    job = feed.exit_lane_job()
    feed.process_batch(job, scratch_dir, reports(spark, [(1, 10), (2, 20)]), 0)
    feed.flush(spark, job, scratch_dir)
    feed.process_batch(job, scratch_dir, reports(spark, [(3, 30), (4, 4000)]), 1)
    feed.flush(spark, job, scratch_dir)
    feed.flush(spark, job, scratch_dir)
    got = sorted((r.window_start, r.n_reports) for r in feed.emitted(spark, job, scratch_dir).collect())
    assert got == [(0, 2), (3600, 1)]
    assert feed.dropped_count(spark, scratch_dir) == 1


def test_feed_files_must_land_in_order(spark, scratch_dir):
    job = feed.exit_lane_job()
    feed.process_batch(job, scratch_dir, reports(spark, [(5, 10)]), 0)
    with pytest.raises(ValueError, match="report_id order"):
        feed.process_batch(job, scratch_dir, reports(spark, [(4, 20)]), 1)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_file_jobs_write_csv_and_survive_a_restart(spark, scratch_dir, files_per_batch):
    def run():
        landing.start_file_jobs(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/c",
                                max_files_per_trigger=files_per_batch).awaitTermination()
        return {job: sorted((r.file_name, r.value) for r in spark.read.text(f"{scratch_dir}/out/csv/{job}").collect())
                for job in ("exit_lane", "vehicle_speed", "fastest")}

    land(f"{scratch_dir}/in", "a.dat", ["5,1,60,0,4,0,5,100", "6,2,70,0,4,0,5,100"])
    land(f"{scratch_dir}/in", "bad.dat", [GOOD, ""])
    run()
    land(f"{scratch_dir}/in", "b.dat", [GOOD])
    assert run() == {"exit_lane": [("a.dat", "5,0,4,2"), ("b.dat", "5,0,4,1")],
                     "vehicle_speed": [("a.dat", "1,0,60"), ("a.dat", "2,0,70"), ("b.dat", "1,0,60")],
                     "fastest": [("a.dat", "2,0,70"), ("b.dat", "1,0,60")]}
