"""The traffic queries over stand-in reports derived from an ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import traffic
from roadwatch.sources import read_table, reports_from_events


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_from_events(read_table(spark, tables_dir, "events"))


def events_exit_lane_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.exit_lane_counts(_reports(spark, tables_dir))


def events_speeding_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.speeding_reports(_reports(spark, tables_dir))


def events_vehicle_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.vehicle_avg_speed(_reports(spark, tables_dir))


def events_fastest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.fastest_vehicle(_reports(spark, tables_dir))
