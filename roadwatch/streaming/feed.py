"""Watermarked window jobs over a live report feed (Structured Streaming).

The feed is a folder that keeps receiving Parquet files of position reports,
in arrival (``report_id``) order. Each job keeps an exact per-report
late-data rule: the watermark before a report is the largest ``time_s`` among
*earlier* passing reports minus a delay, and a report whose window has
already closed is dropped. Spark's built-in watermark only advances between
micro-batches, so it would keep some of those reports; the jobs therefore run
their window logic in ``foreachBatch``:

1. late reports of the micro-batch are found with the previous batches'
   watermark plus the exact in-batch test of :mod:`roadwatch.operators.lateness`;
2. counted reports are reduced to mergeable per-window partial aggregates;
3. every window whose end the watermark has now passed is merged from its
   partials and emitted once;
4. when input ends, :func:`flush` emits the windows still open. If input
   resumes, reports for flushed windows are late: each window is emitted once.

State lives in a folder of small Parquet datasets, each written per batch id
with overwrite. A batch that is replayed after a failure rewrites exactly
its own files, so output is neither lost nor repeated across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadwatch.functions import HOUR_S, bracket, join_ids, order_key, truncated_mean, window_start
from roadwatch.operators.filters import complete, exit_lane, in_segment, speeding
from roadwatch.operators.lateness import mark_late
from roadwatch.operators.windowed import fastest_rows
from roadwatch.plans import traffic
from roadwatch.sources.text import NO_AGE_LIMIT

PROGRESS_SCHEMA = "max_time_s int, n_dropped bigint, max_seq bigint, open_windows array<bigint>"
REPORT_SCHEMA = ("report_id bigint, time_s int, vid int, speed int, xway int, lane int, dir int, seg int, pos int")


@dataclass(frozen=True)
class WindowJob:
    """A watermarked tumbling-window job.

    ``passing`` filters reports; ``partial`` reduces counted reports of one
    micro-batch (with ``window_start`` and ``batch_id``) to partial rows;
    ``merge`` turns all partial rows of closed windows into output rows.
    """

    name: str
    window_s: int
    passing: Callable[[DataFrame], DataFrame]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    delay_s: int = 0
    outputs: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    csv_columns: list[str] = field(default_factory=list)


# --- partial and merge steps of the three jobs ------------------------------

def _first_partial(df: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    key = order_key("time_s", "seq")
    return df.groupBy(*keys).agg(F.min(key).alias("first_key"), F.min("time_s").alias("first_time_s"),
                                 *[F.min_by(c, key).alias(c) for c in labels], F.count(F.lit(1)).alias("n"))


def _exit_lane_merge(p: DataFrame) -> DataFrame:
    return (p.groupBy("window_start")
            .agg(F.min("first_time_s").alias("first_time_s"), F.min_by("xway", "first_key").alias("xway"),
                 F.min_by("lane", "first_key").alias("lane"), F.sum("n").alias("n_reports")))


def speeding_pieces(df: DataFrame, keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """Partial speeding reports of one micro-batch, which :func:`merge_speeding` joins."""
    # Pieces per (window, second, batch): within a second, a later batch's
    # reports all arrived after an earlier batch's, so pieces concatenate in
    # (time_s, batch_id) order.
    return (df.groupBy(*keys, "time_s", "batch_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min_by("xway", "seq").alias("xway"),
                 F.sort_array(F.collect_list(F.struct("seq", "vid"))).alias("ids"))
            .select(*keys, "time_s", "batch_id", "n", "xway", join_ids(F.col("ids.vid")).alias("piece")))


def merge_speeding(p: DataFrame, keys: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """One row per ``keys`` from the pieces of all micro-batches."""
    return (p.groupBy(*keys)
            .agg(F.min("time_s").alias("first_time_s"),
                 F.min_by("xway", F.struct("time_s", "batch_id")).alias("xway"),
                 F.sum("n").alias("n_reports"),
                 F.sort_array(F.collect_list(F.struct("time_s", "batch_id", "piece"))).alias("pieces"))
            .select(*keys, "first_time_s", "xway", "n_reports",
                    bracket(F.array_join(F.col("pieces.piece"), "-")).alias("vids")))


def _vehicle_partial(df: DataFrame) -> DataFrame:
    key = order_key("time_s", "seq")
    return (df.groupBy("window_start", "vid")
            .agg(F.min(key).alias("first_key"), F.min_by("xway", key).alias("xway"),
                 F.sum("speed").alias("speed_total"), F.count(F.lit(1)).alias("n")))


def _vehicle_merge(p: DataFrame) -> DataFrame:
    return (p.groupBy("window_start", "vid")
            .agg(F.min_by("xway", "first_key").alias("xway"), F.sum("speed_total").alias("speed_total"),
                 F.sum("n").alias("n"))
            .select("window_start", "vid", "xway", truncated_mean("speed_total", "n").alias("avg_speed")))


def exit_lane_job(delay_s: int = 0) -> WindowJob:
    return WindowJob(
        name="exit_lane", window_s=HOUR_S, delay_s=delay_s,
        passing=lambda df: exit_lane(complete(df, ["time_s", "seq", "xway", "lane"])),
        partial=lambda df: _first_partial(df, ["window_start"], ["xway", "lane"]),
        merge=_exit_lane_merge, csv_columns=["first_time_s", "xway", "lane", "n_reports"])


def speeding_job(window_s: int = traffic.SPEEDING_WINDOW_S, speed_limit: int = traffic.SPEED_LIMIT,
                 start_seg: int = traffic.START_SEG, end_seg: int = traffic.END_SEG, delay_s: int = 0) -> WindowJob:
    return WindowJob(
        name="speeding", window_s=window_s, delay_s=delay_s,
        passing=lambda df: speeding(complete(df, ["time_s", "seq", "vid", "speed", "xway", "dir", "seg"]),
                                    speed_limit, start_seg, end_seg),
        partial=speeding_pieces, merge=merge_speeding, csv_columns=["first_time_s", "xway", "n_reports", "vids"])


def vehicle_speed_job(segment: int = traffic.WATCHED_SEGMENT, delay_s: int = 0) -> WindowJob:
    """Per-vehicle rows and the hour's fastest, written to two outputs from one aggregate."""
    return WindowJob(
        name="vehicle_speed", window_s=HOUR_S, delay_s=delay_s,
        passing=lambda df: in_segment(complete(df, ["time_s", "seq", "vid", "speed", "xway", "seg"]), segment),
        partial=_vehicle_partial, merge=_vehicle_merge, csv_columns=["vid", "xway", "avg_speed"],
        outputs={"vehicles": lambda rows: rows, "fastest": lambda rows: fastest_rows(rows, ["window_start"])})


# --- the incremental engine -------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def batch_path(state_dir: str, part: str, batch_id: int) -> str:
    return os.path.join(state_dir, part, f"batch_id={batch_id}")


def _last_progress(spark: SparkSession, state_dir: str, batch_id: int | None = None) -> Row | None:
    """What the batch before ``batch_id`` recorded (without it: the last batch); None if there was none.

    Batch ids of a query are consecutive, so the previous batch's record is
    read directly; the folder is listed only if that record is missing.
    """
    if batch_id is not None and path_exists(spark, direct := batch_path(state_dir, "progress", batch_id - 1)):
        return spark.read.schema(PROGRESS_SCHEMA).parquet(direct).first()
    path = os.path.join(state_dir, "progress")
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(f"{PROGRESS_SCHEMA}, batch_id bigint").parquet(path)
    return (rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)).orderBy(F.desc("batch_id")).first()


def _flushed_until(spark: SparkSession, state_dir: str) -> int | None:
    """End of the last window that :func:`flush` has emitted; None before any flush."""
    path = os.path.join(state_dir, "flushed_until")
    return spark.read.parquet(path).agg(F.max("end_s")).first()[0] if path_exists(spark, path) else None


def read_batch(spark: SparkSession, state_dir: str, part: str, batch_id: int, schema: str) -> DataFrame:
    """What a batch wrote to one part of the state; no rows if it wrote nothing."""
    path = batch_path(state_dir, part, batch_id)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def check_order(spark: SparkSession, state_dir: str, batch_id: int, first_seq: int | None) -> None:
    """Reject a batch whose reports arrived before those of the previous batch."""
    before = batch_path(state_dir, "progress", batch_id - 1)
    if first_seq is not None and path_exists(spark, before):
        last = spark.read.parquet(before).first()["max_seq"]
        if last is not None and first_seq < last:
            raise ValueError(f"report {first_seq} came after report {last}: feed files must land in report_id order")


def _read_partials(spark: SparkSession, state_dir: str, starts: list[int]) -> DataFrame | None:
    """Partial aggregates of the given windows only (their own directories)."""
    base = os.path.join(state_dir, "partials")
    paths = [os.path.join(base, f"window_start={w}") for w in sorted(starts)]
    if not paths:
        return None
    # Partition discovery infers small numbers as INT; restore the key types.
    return (spark.read.option("basePath", base).parquet(*paths)
            .withColumn("window_start", F.col("window_start").cast("bigint"))
            .withColumn("batch_id", F.col("batch_id").cast("bigint")))


def process_batch(job: WindowJob, state_dir: str, batch: DataFrame, batch_id: int,
                  csv_dir: str | None = None) -> None:
    """Apply one micro-batch of reports: drop late ones, store partials, emit closed windows.

    Partials are stored per (window, batch) with dynamic partition overwrite,
    so replaying a batch rewrites only its own partitions, and closing a
    window reads only that window's directory.
    """
    spark = batch.sparkSession
    before = _last_progress(spark, state_dir, batch_id)
    prev_max = before["max_time_s"] if before else None
    flushed = _flushed_until(spark, state_dir)
    first_seq, last_seq = batch.agg(F.min("seq"), F.max("seq")).first()
    check_order(spark, state_dir, batch_id, first_seq)
    passing = job.passing(batch).persist(StorageLevel.MEMORY_AND_DISK)  # the late rule reads it three times
    marked = mark_late(passing, job.window_s, job.delay_s).withColumn(
        "window_start", window_start("time_s", job.window_s))
    if prev_max is not None:
        closed_before = F.col("window_start") + job.window_s <= F.lit(prev_max - job.delay_s)
        marked = marked.withColumn("late", F.col("late") | closed_before)
    if flushed is not None:
        marked = marked.withColumn("late", F.col("late") | (F.col("window_start") + job.window_s <= flushed))
    marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = marked.agg(F.max("time_s").alias("top"), F.sum(F.col("late").cast("bigint")).alias("n_late"),
                           F.collect_set(F.when(~F.col("late"), F.col("window_start"))).alias("windows")).first()
        new_max = max((t for t in (prev_max, stats["top"]) if t is not None), default=None)
        windows = {w for w in [*stats["windows"], *(before["open_windows"] if before else [])]
                   if flushed is None or w + job.window_s > flushed}
        counted = marked.where(~F.col("late")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        partial = job.partial(counted)
        if "batch_id" not in partial.columns:
            partial = partial.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start", "batch_id").parquet(os.path.join(state_dir, "partials")))
        closing = [w for w in windows if w + job.window_s <= new_max - job.delay_s]
        partials = _read_partials(spark, state_dir, closing)
        if partials is not None:
            _write_rows(job, job.merge(partials.where(F.col("batch_id") <= batch_id)),
                        batch_path(state_dir, "emitted", batch_id),
                        None if csv_dir is None else batch_path(csv_dir, "", batch_id))
        spark.createDataFrame([(new_max, int(stats["n_late"] or 0), last_seq, sorted(windows - set(closing)))],
                              PROGRESS_SCHEMA).write.mode("overwrite").parquet(batch_path(state_dir, "progress", batch_id))
    finally:
        marked.unpersist()
        passing.unpersist()


def _write_rows(job: WindowJob, rows: DataFrame, path: str, csv_path: str | None = None) -> None:
    """Write merged window rows (each output of the job) as Parquet, and optionally as CSV.

    The CSV copy is headerless and has the job's plain output columns (no
    window bounds), one folder per output.
    """
    outputs = job.outputs or {"": lambda r: r}
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, select in outputs.items():
            selected = select(rows)
            selected.write.mode("overwrite").parquet(os.path.join(path, name) if name else path)
            if csv_path:
                target = os.path.join(csv_path, name) if name else csv_path
                selected.select(*job.csv_columns).write.mode("overwrite").csv(target, header=False)
    finally:
        rows.unpersist()


def feed_source(spark: SparkSession, feed_dir: str, max_files_per_trigger: int = 1,
                schema: str | StructType = REPORT_SCHEMA) -> DataFrame:
    """The report files landing in ``feed_dir`` as a stream, whatever their age."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .option("recursiveFileLookup", "true").option("maxFileAge", NO_AGE_LIMIT).parquet(feed_dir)
            .withColumn("seq", F.col("report_id")))


def start(spark: SparkSession, job: WindowJob, feed_dir: str, state_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 1, available_now: bool = True, schema: str | StructType = REPORT_SCHEMA,
          csv_dir: str | None = None) -> StreamingQuery:
    """Start ``job`` over the report files landing in ``feed_dir``.

    ``available_now`` processes what is there and stops (a bounded replay);
    otherwise the query keeps polling for new files. With ``csv_dir`` every
    emitted window is also written there as headerless CSV, per batch.
    """
    source = feed_source(spark, feed_dir, max_files_per_trigger, schema)
    writer = (source.writeStream.queryName(f"roadwatch_{job.name}")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: process_batch(job, state_dir, df, batch_id, csv_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def flush(spark: SparkSession, job: WindowJob, state_dir: str, csv_dir: str | None = None) -> None:
    """End of input: emit every window that still holds counted reports, once.

    Running it again without new input changes nothing. Reports that arrive
    later for a window emitted here are dropped as late.
    """
    last = _last_progress(spark, state_dir)
    if last is None:
        return
    flushed = _flushed_until(spark, state_dir)
    still_open = [w for w in last["open_windows"] if flushed is None or w + job.window_s > flushed]
    partials = _read_partials(spark, state_dir, still_open)
    if partials is not None:
        _write_rows(job, job.merge(partials), batch_path(state_dir, "flushed", last["batch_id"]),
                    None if csv_dir is None else os.path.join(csv_dir, "flushed", f"batch_id={last['batch_id']}"))
        spark.createDataFrame([(max(still_open) + job.window_s,)], "end_s bigint").write.mode("append").parquet(
            os.path.join(state_dir, "flushed_until"))


def _no_rows(spark: SparkSession, job: WindowJob) -> DataFrame:
    """The job's window rows for a feed without reports: none, but with all columns."""
    reports = spark.createDataFrame([], REPORT_SCHEMA).withColumn("seq", F.col("report_id"))
    passing = job.passing(reports).withColumn("window_start", window_start("time_s", job.window_s))
    return job.merge(job.partial(passing.withColumn("batch_id", F.lit(0).cast("bigint"))))


def emitted(spark: SparkSession, job: WindowJob, state_dir: str, output: str | None = None) -> DataFrame:
    """All rows the job has emitted so far, including the end-of-input flush; none if no report has passed its filter."""
    name = output or next(iter(job.outputs), "")
    rows = _no_rows(spark, job)
    rows = job.outputs[name](rows) if name else rows
    for part in ("emitted", "flushed"):
        base = os.path.join(state_dir, part)
        if path_exists(spark, base):
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(os.path.join(base, "batch_id=*", name)))
    return rows


def dropped_count(spark: SparkSession, state_dir: str) -> int:
    """Late reports dropped so far."""
    path = os.path.join(state_dir, "progress")
    if not path_exists(spark, path):
        return 0
    return int(spark.read.parquet(path).agg(F.sum("n_dropped")).collect()[0][0] or 0)
