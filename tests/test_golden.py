"""The four traffic queries on the hand-checked feed."""

from __future__ import annotations

from golden import (
    EXIT_LANE_COUNTS,
    FASTEST_VEHICLE_SEG_5,
    SPEEDING_90_SEG_4_6_WINDOW_60,
    VEHICLE_AVG_SPEED_SEG_5,
    golden_reports,
)

from roadwatch.plans import traffic


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_exit_lane_counts(spark):
    assert rows(traffic.exit_lane_counts(golden_reports(spark))) == EXIT_LANE_COUNTS


def test_speeding_reports(spark):
    df = traffic.speeding_reports(golden_reports(spark), window_s=60, speed_limit=90, start_seg=4, end_seg=6)
    assert rows(df) == SPEEDING_90_SEG_4_6_WINDOW_60


def test_vehicle_avg_speed(spark):
    assert rows(traffic.vehicle_avg_speed(golden_reports(spark), segment=5)) == VEHICLE_AVG_SPEED_SEG_5


def test_fastest_vehicle(spark):
    assert rows(traffic.fastest_vehicle(golden_reports(spark), segment=5)) == FASTEST_VEHICLE_SEG_5


def test_fastest_is_a_vehicle_avg_speed_row(spark):
    reports = golden_reports(spark)
    assert rows(traffic.fastest_vehicle(reports)) <= rows(traffic.vehicle_avg_speed(reports))


def test_ties_and_top_k_agree_with_fastest(spark):
    reports = golden_reports(spark)
    ties = {r.window_start: r for r in traffic.fastest_vehicle_ties(reports).collect()}
    assert ties[3600].top_speed == 80 and ties[3600].n_tied == 2 and list(ties[3600].tied_vids) == [1, 4]
    top = {(r.window_start, r.speed_rank): r.vid for r in traffic.fastest_vehicles_top_k(reports, k=3).collect()}
    assert top == {(0, 1): 3, (0, 2): 7, (3600, 1): 1, (3600, 2): 4, (10800, 1): 3}


def test_wide_time_does_not_wrap(spark):
    # Times past 2,147,483 s would overflow 32-bit milliseconds; both stay in one window.
    reports = golden_reports(spark, ["2147483,1,50,0,4,0,5,0", "2147484,2,50,1,4,0,5,0"])
    assert rows(traffic.exit_lane_counts(reports)) == {(2145600, 2147483, 0, 4, 2)}


def test_window_length_is_checked(spark):
    import pytest

    with pytest.raises(ValueError):
        traffic.speeding_reports(golden_reports(spark), window_s=0)
