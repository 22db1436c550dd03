"""Typed report tables and parameter tables.

Every reader takes the folder or file path as an argument and returns the
columns the operators expect. ``seq`` is the arrival sequence used to break
ties between reports of the same second (``report_id`` for the typed feed).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ["time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos"]


def table_path(tables_dir: str, name: str) -> str:
    """``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed report feed, with ``seq`` = ``report_id``.

    Columns are only declared here; Catalyst prunes the scan to what a query
    reads and pushes its filters into the Parquet reader.
    """
    df = read_table(spark, tables_dir, "position_reports")
    return df.withColumn("seq", F.col("report_id"))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landing text, one row per line: file_name, line_no, line, landed_at."""
    return read_table(spark, tables_dir, "report_lines")


def speed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter sets for speeding reports."""
    return read_table(spark, tables_dir, "speed_checks")


def segment_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched segments."""
    return read_table(spark, tables_dir, "segment_watches")
