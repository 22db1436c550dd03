"""The exact late-report test agrees with a row-by-row watermark on generated feeds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import lateness
from roadwatch.operators.lateness import delay_drop_counts, lateness_profile, mark_late, with_watermark_before

SCHEMA = "seq bigint, time_s int"


def brute_late(feed, window_s, delay_s):
    """Walk the feed in arrival order keeping the running maximum time."""
    out, top = [], None
    for seq, t in sorted(feed):
        late = top is not None and (t - t % window_s) + window_s <= top - delay_s
        out.append((seq, t, late, top))
    # Copies share a seq: the watermark before them excludes each other.
    by_seq = {}
    for seq, t in sorted(feed):
        by_seq.setdefault(seq, []).append(t)
    top, res = None, []
    for seq in sorted(by_seq):
        for t in by_seq[seq]:
            late = top is not None and (t - t % window_s) + window_s <= top - delay_s
            res.append((seq, t, late, top))
        m = max(by_seq[seq])
        top = m if top is None else max(top, m)
    return res


feeds = st.lists(st.tuples(st.integers(0, 60), st.integers(0, 400)), min_size=1, max_size=60).map(
    lambda xs: [(seq, t) for seq, t in xs])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, window_s=st.sampled_from([1, 7, 60, 100]), delay_s=st.sampled_from([0, 5, 90]))
def test_mark_late_matches_running_watermark(spark, feed, window_s, delay_s):
    # Repeated seq values stand for resent copies: give each copy the same time.
    first_time = {}
    feed = [(seq, first_time.setdefault(seq, t)) for seq, t in feed]
    df = spark.createDataFrame(feed, SCHEMA)
    got = sorted((r.seq, r.time_s, r.late) for r in mark_late(df, window_s, delay_s).collect())
    want = sorted((seq, t, late) for seq, t, late, _ in brute_late(feed, window_s, delay_s))
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds)
def test_watermark_before_and_profile(spark, feed):
    first_time = {}
    feed = [(seq, first_time.setdefault(seq, t)) for seq, t in feed]
    df = spark.createDataFrame(feed, SCHEMA)
    brute = brute_late(feed, 100, 0)
    got = sorted((r.seq, r.time_s, r.watermark_s) for r in with_watermark_before(df).collect())
    assert got == sorted((seq, t, top) for seq, t, _, top in brute)
    profile = {r.window_start: r for r in lateness_profile(df, 100).collect()}
    for w in {t - t % 100 for _, t in feed}:
        rows = [(t, top) for _, t, _, top in brute if t - t % 100 == w]
        lat = [max((top or t) - t, 0) if top is not None else 0 for t, top in rows]
        assert profile[w].n_reports == len(rows)
        assert profile[w].n_late == sum(1 for x in lat if x > 0)
        assert profile[w].max_lateness_s == max(lat)


def test_drop_counts_never_rise_with_delay(spark):
    feed = [(1, 10), (2, 4000), (3, 20), (4, 3700), (5, 9000), (6, 3650), (7, 100)]
    df = spark.createDataFrame(feed, SCHEMA)
    rows = sorted(delay_drop_counts(df, 3600, [0, 60, 7200]).collect())
    assert [r.delay_s for r in rows] == [0, 60, 7200]
    assert [r.n_dropped for r in rows] == [3, 3, 0]
    assert rows[0].n_windows == 2


def test_ranges_follow_the_reports_and_not_their_numbers(spark, monkeypatch):
    monkeypatch.setattr(lateness, "SEQ_RANGE", 100)
    df = spark.range(1000).selectExpr("id * 2147483648 + if(id = 999, 1L << 60, 0) seq", "cast((id * 37) % 501 as int) time_s")
    sizes = [r["count"] for r in lateness.with_seq_range(df).groupBy("seq_range").count().collect()]
    assert 8 <= len(sizes) <= 12 and max(sizes) < 200
    top, expected = None, []
    for r in sorted(df.collect()):
        expected.append((r.seq, top))
        top = max(r.time_s, top or 0)
    assert sorted((r.seq, r.watermark_s) for r in with_watermark_before(df).collect()) == expected
