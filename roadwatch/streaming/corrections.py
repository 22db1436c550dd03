"""Hourly exit-lane counts as a stream that drops nothing.

A window's row is issued when the watermark closes the window, as in the
dropping streams. Each report that arrives later issues the row again, corrected
and with the next version number. What a batch carries on is one row per window:
its first report, its count and the last version issued.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions import HOUR_S, window_start
from roadwatch.operators.filters import exit_lane
from roadwatch.operators.lateness import mark_late
from roadwatch.streaming.feed import batch_path, check_order, feed_source, path_exists, read_batch

_ISSUED = "window_start bigint, version int, first_time_s int, xway int, lane int, n_reports bigint"
_WINDOW = "window_start bigint, version int, first struct<time_s:int,report_id:bigint,xway:int,lane:int>, n_reports bigint"
_PROGRESS = "max_seq bigint, watermark_s int"


def _rows(windows: DataFrame, version: str | Column = "version") -> DataFrame:
    version = F.col(version) if isinstance(version, str) else version
    return windows.select("window_start", version.cast("int").alias("version"), F.col("first.time_s").alias("first_time_s"),
                          "first.xway", "first.lane", "n_reports")


def process_batch(state_dir: str, batch: DataFrame, batch_id: int, window_s: int = HOUR_S) -> None:
    """Apply one micro-batch of reports: close windows, and correct closed ones for every late report."""
    spark = batch.sparkSession
    first_seq, last_seq = batch.agg(F.min("report_id"), F.max("report_id")).first()
    check_order(spark, state_dir, batch_id, first_seq)
    before = read_batch(spark, state_dir, "progress", batch_id - 1, _PROGRESS).first()
    passing = (exit_lane(batch).select("time_s", "report_id", "xway", "lane", F.col("report_id").alias("seq")).persist(StorageLevel.MEMORY_AND_DISK))
    start = window_start("time_s", window_s)
    closed_before = F.coalesce(start + window_s <= F.lit(before and before.watermark_s).cast("int"), F.lit(False))
    # Copies of a report arrive together and are one change.
    reports = (mark_late(passing, window_s)
               .select("report_id", start.alias("window_start"), F.struct("time_s", "report_id", "xway", "lane").alias("first"),
                       (F.col("late") | closed_before).alias("late"))
               .groupBy("report_id", "window_start", "late").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n_reports"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        top = reports.agg(F.max("first.time_s")).first()[0]
        watermark_s = max((t for t in (top, before and before.watermark_s) if t is not None), default=None)
        # Reports in time all come before the late ones of their window.
        counted = (read_batch(spark, state_dir, "windows", batch_id - 1, _WINDOW)
                   .unionByName(reports.where("NOT late").select("window_start", F.lit(0).alias("version"), "first", "n_reports"))
                   .groupBy("window_start").agg(F.max("version").alias("version"), F.min("first").alias("first"), F.sum("n_reports").alias("n_reports")))
        closing = F.coalesce((F.col("version") == 0) & (F.col("window_start") + window_s <= F.lit(watermark_s)), F.lit(False))
        counted = counted.withColumn("closing", closing).withColumn("version", F.col("version") + closing.cast("int"))
        late = reports.where("late").select("window_start", "report_id", "first", "n_reports")
        so_far = Window.partitionBy("window_start").orderBy("report_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        base = counted.select("window_start", F.lit(-1).cast("bigint").alias("report_id"), "first", "n_reports", "version", "closing")
        history = (base.unionByName(late.withColumn("version", F.lit(1)).withColumn("closing", F.lit(True)))
                   .withColumn("place", F.row_number().over(so_far))
                   .select("window_start", "place", "closing", F.min("first").over(so_far).alias("first"),
                           F.sum("n_reports").over(so_far).alias("n_reports"), F.sum("version").over(so_far).cast("int").alias("version"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            _rows(history.where("closing")).write.mode("overwrite").parquet(batch_path(state_dir, "issued", batch_id))
            last = history.groupBy("window_start").agg(F.max_by(F.struct("version", "first", "n_reports"), "place").alias("last"))
            last.select("window_start", "last.*").write.mode("overwrite").parquet(batch_path(state_dir, "windows", batch_id))
        finally:
            history.unpersist()
        spark.createDataFrame([(last_seq if last_seq is not None else before and before.max_seq, watermark_s)], _PROGRESS).write.mode(
            "overwrite").parquet(batch_path(state_dir, "progress", batch_id))
    finally:
        reports.unpersist()
        passing.unpersist()


def start(spark: SparkSession, feed_dir: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Count the report files landing in ``feed_dir``; ``available_now`` stops after those that are there."""
    writer = (feed_source(spark, feed_dir, max_files_per_trigger).writeStream.queryName("roadwatch_late_corrections")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: process_batch(state_dir, df, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def issued(spark: SparkSession, state_dir: str, ended: bool = False) -> DataFrame:
    """All rows issued so far: window_start, version, first_time_s, xway, lane, n_reports.

    With ``ended``, input has come to an end, and windows still open are issued too.
    """
    if not path_exists(spark, os.path.join(state_dir, "progress")):
        return spark.createDataFrame([], _ISSUED)
    rows = spark.read.schema(_ISSUED).parquet(os.path.join(state_dir, "issued", "batch_id=*"))
    if not ended:
        return rows
    last = spark.read.parquet(os.path.join(state_dir, "progress")).agg(F.max("batch_id")).first()[0]
    still_open = read_batch(spark, state_dir, "windows", last, _WINDOW).where("version = 0")
    return rows.unionByName(_rows(still_open, F.lit(1)))
