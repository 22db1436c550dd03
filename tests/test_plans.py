"""Physical plans stay on the JVM, prune the scan and aggregate with hash tables."""

from __future__ import annotations

import os

import pytest

from roadwatch.plans import feed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["exit_lane_counts", "speeding_reports", "vehicle_avg_speed", "fastest_vehicle",
                                  "segment_fastest_vehicle", "exit_lane_stream", "vehicle_speed_stream"])
def test_no_python_and_pruned_scan(spark, data_dir, name):
    df = getattr(feed, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
    assert "pos:" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["exit_lane_counts", "speeding_reports", "exit_lane_counts_by_xway"])
def test_per_window_aggregates_are_hash_based(spark, data_dir, name):
    text = plan_text(getattr(feed, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


@pytest.mark.parametrize("name", ["exit_lane_counts", "vehicle_avg_speed", "fastest_vehicle"])
def test_first_report_is_combined_before_the_shuffle(spark, data_dir, name):
    text = plan_text(getattr(feed, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_min_by" in text


def test_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(feed.speeding_reports(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters:")[1].split("]")[0]
    assert "EqualTo(dir,0)" in pushed and "GreaterThan(speed,60)" in pushed


def test_vehicle_rows_are_aggregated_once_for_both_uses(spark, data_dir):
    df = feed.vehicle_speed_stream(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan") == 2  # the reports, and their times for the late rule


def test_reports_are_dealt_out_before_their_ids_are_held(spark, data_dir):
    plan = plan_text(feed.feed_quality_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning(report_id")[1].split("\n")[1]
