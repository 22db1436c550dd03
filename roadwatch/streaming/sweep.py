"""The speeding report for many parameter sets, as one stream over a live report feed.

Each parameter set has a watermark of its own: the largest ``time_s`` among the
earlier reports that it keeps. Every micro-batch reads the state that the batch
before it left (watermarks and the pieces of windows still open), and writes a
new state and the windows that have closed under its own batch id. A batch that
runs again after a failure therefore writes the same rows to the same place,
and what a batch reads stays as small as the open windows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.lateness import mark_late_per_key
from roadwatch.plans.traffic import CHECK_PARAMS, reports_per_check, usable_checks
from roadwatch.streaming.feed import batch_path, check_order, feed_source, merge_speeding, path_exists, speeding_pieces

_PARAMS = "window_s int, speed_limit int, start_seg int, end_seg int"
_SCHEMAS = {
    "watermarks": f"{_PARAMS}, top_s int, n_dropped bigint",
    "open": f"{_PARAMS}, window_start bigint, time_s int, batch_id bigint, n bigint, xway int, piece string",
    "emitted": "check_id bigint, window_start bigint, first_time_s int, xway int, n_reports bigint, vids string",
}


def _read(spark: SparkSession, state_dir: str, part: str, batch_id: int) -> DataFrame:
    """What a batch wrote; no rows before the first batch."""
    path = batch_path(state_dir, part, batch_id)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _SCHEMAS[part])
    return spark.read.schema(_SCHEMAS[part]).parquet(path)


def _rows_by_check(pieces: DataFrame, checks: DataFrame) -> DataFrame:
    merged = merge_speeding(pieces, (*CHECK_PARAMS, "window_start"))
    return merged.join(usable_checks(checks), CHECK_PARAMS).select(
        "check_id", "window_start", "first_time_s", "xway", "n_reports", "vids")


def process_batch(state_dir: str, checks: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of reports: drop late ones per parameter set, emit closed windows."""
    spark = batch.sparkSession
    if path_exists(spark, os.path.join(state_dir, "finished")):
        raise ValueError(f"the sweep under {state_dir} is finished: its open windows have been emitted")
    first_seq, last_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    check_order(spark, state_dir, batch_id, first_seq)
    before = _read(spark, state_dir, "watermarks", batch_id - 1)
    ends = F.col("window_start") + F.col("window_s")
    kept = reports_per_check(batch, usable_checks(checks)).persist(StorageLevel.MEMORY_AND_DISK)
    marked = (mark_late_per_key(kept, CHECK_PARAMS)
              .join(F.broadcast(before.select(*CHECK_PARAMS, "top_s")), CHECK_PARAMS, "left")
              .withColumn("late", F.col("late") | F.coalesce(ends <= F.col("top_s"), F.lit(False))).drop("top_s"))
    counted = marked.where(~F.col("late")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    fresh = speeding_pieces(counted, (*CHECK_PARAMS, "window_start")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        own = marked.groupBy(*CHECK_PARAMS).agg(F.max("time_s").alias("top_s"), F.sum(F.col("late").cast("bigint")).alias("n_dropped"))
        (before.unionByName(own).groupBy(*CHECK_PARAMS).agg(F.max("top_s").alias("top_s"), F.sum("n_dropped").alias("n_dropped"))
         .write.mode("overwrite").parquet(batch_path(state_dir, "watermarks", batch_id)))
        pieces = _read(spark, state_dir, "open", batch_id - 1).unionByName(fresh)
        pieces = pieces.join(_read(spark, state_dir, "watermarks", batch_id).drop("n_dropped"), CHECK_PARAMS)
        _rows_by_check(pieces.where(ends <= F.col("top_s")), checks).write.mode("overwrite").parquet(
            batch_path(state_dir, "emitted", batch_id))
        pieces.where(ends > F.col("top_s")).drop("top_s").write.mode("overwrite").parquet(batch_path(state_dir, "open", batch_id))
        spark.createDataFrame([(last_seq,)], "max_seq bigint").write.mode("overwrite").parquet(
            batch_path(state_dir, "progress", batch_id))
    finally:
        fresh.unpersist()
        kept.unpersist()


def start(spark: SparkSession, checks: DataFrame, feed_dir: str, state_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the sweep of all ``checks`` over the report files landing in ``feed_dir``.

    ``checks`` stay the same for the life of a state folder. ``available_now``
    processes what is there and stops; otherwise the query keeps polling.
    """
    writer = (feed_source(spark, feed_dir, max_files_per_trigger).writeStream.queryName("roadwatch_speeding_sweep")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: process_batch(state_dir, checks, df, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _last_batch(spark: SparkSession, state_dir: str) -> int:
    path = os.path.join(state_dir, "progress")
    if not path_exists(spark, path):
        raise ValueError(f"no report has been processed under {state_dir} yet")
    return int(spark.read.parquet(path).agg(F.max("batch_id")).first()[0])


def finish(spark: SparkSession, checks: DataFrame, state_dir: str) -> None:
    """End of input: emit every window still open. The state takes no more reports after this."""
    pieces = _read(spark, state_dir, "open", _last_batch(spark, state_dir))
    _rows_by_check(pieces, checks).write.mode("overwrite").parquet(os.path.join(state_dir, "finished"))


def emitted(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows so far: check_id, window_start, first_time_s, xway, n_reports, vids."""
    rows = spark.read.schema(_SCHEMAS["emitted"]).parquet(os.path.join(state_dir, "emitted", "batch_id=*"))
    last = os.path.join(state_dir, "finished")
    return rows.unionByName(spark.read.schema(_SCHEMAS["emitted"]).parquet(last)) if path_exists(spark, last) else rows


def dropped_per_check(spark: SparkSession, checks: DataFrame, state_dir: str) -> DataFrame:
    """Late reports dropped so far: check_id, n_dropped."""
    counts = _read(spark, state_dir, "watermarks", _last_batch(spark, state_dir))
    return usable_checks(checks).join(counts, CHECK_PARAMS, "left").select("check_id", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
