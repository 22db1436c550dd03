"""The windowed jobs on Spark's built-in streaming watermark and state store.

These run ``withWatermark`` + ``groupBy(window)`` in append mode, so Spark
keeps one small aggregation state per open window (in the configured state
store, e.g. RocksDB) and writes each window once, after the watermark passes
its end. Spark advances the watermark between micro-batches, not after every
report, so a report that is late relative to an earlier report of the same
(or the previous) micro-batch is still counted; use
:mod:`roadwatch.streaming.feed` where the per-report rule must hold exactly.
As with any append-mode aggregation, the last open windows are written only
once later event times arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions import HOUR_S, event_time, order_key, truncated_mean
from roadwatch.operators.filters import complete, exit_lane, in_segment, speeding
from roadwatch.plans import traffic
from roadwatch.streaming.feed import REPORT_SCHEMA


def report_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Reports landing as Parquet files under ``feed_dir``, with ``seq`` and ``event_time``."""
    return (spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .option("recursiveFileLookup", "true").parquet(feed_dir)
            .withColumn("seq", F.col("report_id"))
            .withColumn("event_time", event_time("time_s")))


def _windowed(df: DataFrame, window_s: int, delay_s: int, *keys: str):
    return (df.withWatermark("event_time", f"{int(delay_s)} seconds")
            .groupBy(F.window("event_time", f"{int(window_s)} seconds"), *keys))


def _window_start() -> F.Column:
    return F.unix_seconds(F.col("window.start")).alias("window_start")


def exit_lane_counts(reports: DataFrame, delay_s: int = 0) -> DataFrame:
    """Streaming hourly exit-lane counts (append mode)."""
    key = order_key("time_s", "seq")
    kept = exit_lane(complete(reports, ["time_s", "seq", "xway", "lane"]))
    return (_windowed(kept, HOUR_S, delay_s)
            .agg(F.min("time_s").alias("first_time_s"), F.min_by("xway", key).alias("xway"),
                 F.min_by("lane", key).alias("lane"), F.count(F.lit(1)).alias("n_reports"))
            .select(_window_start(), "first_time_s", "xway", "lane", "n_reports"))


def speeding_reports(reports: DataFrame, delay_s: int = 0, window_s: int = traffic.SPEEDING_WINDOW_S,
                     speed_limit: int = traffic.SPEED_LIMIT, start_seg: int = traffic.START_SEG,
                     end_seg: int = traffic.END_SEG) -> DataFrame:
    """Streaming speeding reports with ordered vehicle lists (append mode)."""
    key = order_key("time_s", "seq")
    kept = speeding(complete(reports, ["time_s", "seq", "vid", "speed", "xway", "dir", "seg"]),
                    speed_limit, start_seg, end_seg)
    return (_windowed(kept, window_s, delay_s)
            .agg(F.min("time_s").alias("first_time_s"), F.min_by("xway", key).alias("xway"),
                 F.count(F.lit(1)).alias("n_reports"),
                 F.sort_array(F.collect_list(F.struct("time_s", "seq", "vid"))).alias("ids"))
            .select(_window_start(), "first_time_s", "xway", "n_reports",
                    F.concat(F.lit("["), F.array_join(F.col("ids.vid").cast("array<string>"), "-"), F.lit("]"))
                    .alias("vids")))


def vehicle_avg_speed(reports: DataFrame, delay_s: int = 0, segment: int = traffic.WATCHED_SEGMENT) -> DataFrame:
    """Streaming per-vehicle hourly truncated mean speed in one segment (append mode)."""
    key = order_key("time_s", "seq")
    kept = in_segment(complete(reports, ["time_s", "seq", "vid", "speed", "xway", "seg"]), segment)
    return (_windowed(kept, HOUR_S, delay_s, "vid")
            .agg(F.min_by("xway", key).alias("xway"), F.sum("speed").alias("speed_total"),
                 F.count(F.lit(1)).alias("n"))
            .select(_window_start(), "vid", "xway", truncated_mean("speed_total", "n").alias("avg_speed")))


def start(result: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to Parquet files under ``output_dir`` (exactly once via the file sink log)."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)
