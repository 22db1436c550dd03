"""Runnable queries over the typed report feed (``position_reports``).

Each function takes a session and the folder holding the tables and returns
the result DataFrame; nothing is collected. See :mod:`roadwatch.plans.traffic`
for what each computes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import convoys as together
from roadwatch.plans import roads, speeders, traffic, trips, watermarked
from roadwatch.session import checkpoint_dir
from roadwatch.sources import position_reports, segment_watches, speed_checks


def exit_lane_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.exit_lane_counts(position_reports(spark, tables_dir))


def exit_lane_counts_by_xway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.exit_lane_counts_by_xway(position_reports(spark, tables_dir))


def lane_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.lane_report_counts(position_reports(spark, tables_dir))


def speeding_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_reports(position_reports(spark, tables_dir))


def speeding_reports_by_xway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_reports_by_xway(position_reports(spark, tables_dir))


def speeding_vehicle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_vehicle_counts(position_reports(spark, tables_dir))


def speeding_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_vehicles_approx(position_reports(spark, tables_dir))


def speeding_check_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_check_sweep(position_reports(spark, tables_dir), speed_checks(spark, tables_dir))


def vehicle_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vehicle_avg_speed(position_reports(spark, tables_dir))


def fastest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fastest_vehicle(position_reports(spark, tables_dir))


def segment_vehicle_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.segment_vehicle_avg_speed(position_reports(spark, tables_dir))


def segment_fastest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.segment_fastest_vehicle(position_reports(spark, tables_dir))


def watched_segment_fastest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.watched_segment_fastest(position_reports(spark, tables_dir), segment_watches(spark, tables_dir))


def fastest_vehicles_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fastest_vehicles_top_k(position_reports(spark, tables_dir))


def fastest_vehicle_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fastest_vehicle_ties(position_reports(spark, tables_dir))


def vehicle_hourly_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vehicle_hourly_avg_speed(position_reports(spark, tables_dir))


def segment_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.segment_hourly_speed(position_reports(spark, tables_dir))


def segment_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.segment_speed_quantiles_approx(position_reports(spark, tables_dir))


def hourly_distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_distinct_vehicles_approx(position_reports(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.feed_quality_profile(position_reports(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.vehicle_trips(position_reports(spark, tables_dir))


def section_speed_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.section_speed_control(position_reports(spark, tables_dir))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.congestion_episodes(position_reports(spark, tables_dir))


def entry_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.entry_conditions(position_reports(spark, tables_dir))


def trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_matrix(position_reports(spark, tables_dir))


def convoys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return together.convoys(position_reports(spark, tables_dir))


def congestion_fronts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roads.congestion_fronts(position_reports(spark, tables_dir))


def speed_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roads.speed_change_points(position_reports(spark, tables_dir))


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roads.route_travel_times(position_reports(spark, tables_dir))


def frequent_speeders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the hourly summaries in the checkpoint folder and answers every span from them."""
    stored = f"{checkpoint_dir(spark).rstrip('/')}/hourly-speeders-{uuid.uuid4().hex}"
    speeders.hourly_speeders(position_reports(spark, tables_dir)).write.parquet(stored)
    return speeders.frequent_speeders(spark.read.parquet(stored))


# --- what the watermarked streams emit --------------------------------------

def exit_lane_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.exit_lane_stream(position_reports(spark, tables_dir))


def exit_lane_stream_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.exit_lane_stream(position_reports(spark, tables_dir), delay_s=watermarked.TOLERANT_DELAY_S)


def speeding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.speeding_stream(position_reports(spark, tables_dir))


def speeding_check_sweep_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.speeding_check_sweep_stream(position_reports(spark, tables_dir), speed_checks(spark, tables_dir))


def vehicle_speed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.vehicle_speed_stream(position_reports(spark, tables_dir))


def late_exit_lane_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.late_exit_lane_reports(position_reports(spark, tables_dir))


def late_drop_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.late_drop_by_delay(position_reports(spark, tables_dir))


def report_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked.report_lateness_profile(position_reports(spark, tables_dir))
