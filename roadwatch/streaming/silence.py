"""Vehicles that stop reporting without having left the road, raised while the stream runs.

Stream time is the largest ``time_s`` that has arrived. A vehicle falls silent
when stream time passes its latest report by more than the allowed pause before
another one arrives, unless that report came from an exit lane. Each micro-batch
continues from what the batch before it left, one row per vehicle, and writes
its silences and the new state under its own id, so a batch that runs again
after a failure replaces its own rows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.filters import EXIT_LANE
from roadwatch.operators.lateness import per_second, window_cutoffs
from roadwatch.streaming.feed import batch_path, check_order, feed_source, path_exists, read_batch

PAUSE_S = 120
_SILENCE = "report_id bigint, vid int, time_s int, xway int, dir int, seg int"
_VEHICLE = f"{_SILENCE}, lane int, raised boolean"
_PROGRESS = "max_seq bigint, stream_s int"


def process_batch(state_dir: str, batch: DataFrame, batch_id: int, pause_s: int = PAUSE_S) -> None:
    """Apply one micro-batch of reports, which may hold copies, and write the silences that it reveals."""
    spark = batch.sparkSession
    first_seq, last_seq, top = batch.agg(F.min("report_id"), F.max("report_id"), F.max("time_s")).first()
    check_order(spark, state_dir, batch_id, first_seq)
    before = read_batch(spark, state_dir, "progress", batch_id - 1, _PROGRESS).first()
    stream_s = max((t for t in (top, before and before.stream_s) if t is not None), default=None)
    fields = ["report_id", "vid", "time_s", "xway", "dir", "seg", "lane"]
    fresh = batch.select(*fields).dropDuplicates(["report_id"])
    if before and before.max_seq is not None:  # a copy may have come with the batch before
        fresh = fresh.where(F.col("report_id") > F.lit(before.max_seq))
    known = read_batch(spark, state_dir, "vehicles", batch_id - 1, _VEHICLE)
    reports = fresh.withColumn("raised", F.lit(False)).unionByName(known)
    # For each second, the first report that took stream time further past it than the allowed pause.
    arrivals = batch.select("time_s", F.col("report_id").alias("seq")).unionByName(known.select("time_s", F.col("report_id").alias("seq")))
    passed = window_cutoffs(per_second(arrivals), 1, pause_s).select(F.col("window_idx").cast("int").alias("time_s"), F.col("cutoff").alias("passed_by"))

    arrived = Window.partitionBy("vid").orderBy("report_id")
    earlier = F.max("time_s").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    latest = reports.withColumn("earlier", earlier).where("earlier IS NULL OR earlier <= time_s")
    # Stream time passed a report before the vehicle's next one arrived, or by now if none has.
    until_s = F.when(F.col("next").isNull(), F.lit(stream_s)).otherwise(F.lit(before and before.stream_s)).cast("int")
    overdue = F.coalesce(until_s - F.col("time_s") > pause_s, F.lit(False)) | F.coalesce(F.col("next") > F.col("passed_by"), F.lit(False))
    judged = (latest.withColumn("next", F.lead("report_id").over(arrived)).join(passed, "time_s", "left")
              .withColumn("silent", F.coalesce(F.col("lane") != EXIT_LANE, F.lit(False)) & overdue)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        judged.where("silent AND NOT raised").select(*fields[:-1]).write.mode("overwrite").parquet(batch_path(state_dir, "silences", batch_id))
        (judged.where("next IS NULL").select(*fields, (F.col("raised") | F.col("silent")).alias("raised"))
         .write.mode("overwrite").parquet(batch_path(state_dir, "vehicles", batch_id)))
        spark.createDataFrame([(last_seq if last_seq is not None else before and before.max_seq, stream_s)], _PROGRESS).write.mode(
            "overwrite").parquet(batch_path(state_dir, "progress", batch_id))
    finally:
        judged.unpersist()


def start(spark: SparkSession, feed_dir: str, state_dir: str, checkpoint_dir: str, pause_s: int = PAUSE_S,
          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Watch the report files landing in ``feed_dir``; ``available_now`` stops after those that are there."""
    writer = (feed_source(spark, feed_dir, max_files_per_trigger).writeStream.queryName("roadwatch_silent_vehicles")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: process_batch(state_dir, df, batch_id, pause_s)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """All silences raised so far: report_id, vid, time_s, xway, dir, seg of the last report before each."""
    if not path_exists(spark, os.path.join(state_dir, "silences")):
        return spark.createDataFrame([], _SILENCE)
    return spark.read.schema(_SILENCE).parquet(os.path.join(state_dir, "silences", "batch_id=*"))
