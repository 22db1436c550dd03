"""The four traffic queries on generated feeds: equal to plain Python, independent of partitioning."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.plans import traffic

SCHEMA = "seq bigint, report_id bigint, time_s int, vid int, speed int, xway int, lane int, dir int, seg int, pos int"

report = st.tuples(st.integers(0, 7300), st.integers(0, 5), st.integers(0, 100), st.integers(0, 2),
                   st.integers(0, 4), st.integers(0, 1), st.integers(0, 9))


def as_rows(feed):
    # Arrival order is list order; a few repeats of earlier reports act as resent copies.
    return [(i, i, *r, 0) for i, r in enumerate(feed)]


def first(group):
    return min(group, key=lambda r: (r[2], r[0]))


def brute(rows):
    lane4, speeding, seg5 = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        seq, _, t, vid, speed, xway, lane, d, seg, _ = r
        if lane == 4:
            lane4[t - t % 3600].append(r)
        if d == 0 and 2 <= seg <= 7 and speed > 60:
            speeding[t - t % 600].append(r)
        if seg == 5:
            seg5[(t - t % 3600, vid)].append(r)
    exit_rows = {(w, first(g)[2], first(g)[5], first(g)[6], len(g)) for w, g in lane4.items()}
    speed_rows = set()
    for w, g in speeding.items():
        g = sorted(g, key=lambda r: (r[2], r[0]))
        speed_rows.add((w, g[0][2], g[0][5], len(g), "[" + "-".join(str(r[3]) for r in g) + "]"))
    avg_rows = {(w, vid, first(g)[5], sum(r[4] for r in g) // len(g)) for (w, vid), g in seg5.items()}
    best = {}
    for row in avg_rows:
        w = row[0]
        if w not in best or (-row[3], row[1]) < (-best[w][3], best[w][1]):
            best[w] = row
    return exit_rows, speed_rows, avg_rows, set(best.values())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(report, min_size=1, max_size=80), parts=st.integers(1, 6))
def test_queries_match_plain_python(spark, feed, parts):
    rows = as_rows(feed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    want = brute(rows)
    got = (
        {tuple(r) for r in traffic.exit_lane_counts(df).collect()},
        {tuple(r) for r in traffic.speeding_reports(df).collect()},
        {tuple(r) for r in traffic.vehicle_avg_speed(df).collect()},
        {tuple(r) for r in traffic.fastest_vehicle(df).collect()},
    )
    assert got == want
