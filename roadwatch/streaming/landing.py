"""Streams over a landing folder that keeps receiving report files.

The stream carries only the paths of newly landed files, in landing
(modification-time) order; each micro-batch reads its files whole with exact
line numbers, spread over tasks by file block. Every output is written to a
path keyed by the stream's id and the batch id with overwrite, so a batch
replayed after a failure replaces its own output, and another stream into the
same tables adds to them. The id and the processed files are recorded in the
stream's checkpoint.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.lines import file_validation, parse_lines, quarantined, typed_reports
from roadwatch.plans import landing
from roadwatch.sources.text import landing_paths_stream, literal_path, read_landing_lines

# Each job's rows and the columns of its CSV output.
JOBS = {
    "exit_lane": (landing.exit_lane_job_rows, landing.EXIT_LANE_CSV),
    "speeding": (landing.speeding_job_rows, landing.SPEEDING_CSV),
    "vehicle_speed": (landing.vehicle_speed_job_rows, landing.VEHICLE_SPEED_CSV),
}


#: Files that one micro-batch takes; each is still a run of its own.
FILES_PER_BATCH = 1_000


def _batch(path: str, batch: str) -> str:
    return os.path.join(path, batch)


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark keeps in a stream's checkpoint across restarts."""
    return spark.read.schema("id string").json(os.path.join(checkpoint_dir, "metadata")).first()["id"]


def _batch_lines(spark: SparkSession, landing_dir: str, paths: DataFrame) -> DataFrame | None:
    """The lines of the files named in one micro-batch (None when it names none)."""
    files = [literal_path(r["file_path"]) for r in paths.select("file_path").collect()]
    if not files:
        return None
    return read_landing_lines(spark, files, relative_to=landing_dir)


def _start(spark: SparkSession, landing_dir: str, max_files_per_trigger: int, name: str, checkpoint_dir: str,
           handler, available_now: bool) -> StreamingQuery:
    def on_batch(paths: DataFrame, batch_id: int) -> None:
        lines = _batch_lines(spark, landing_dir, paths)
        if lines is not None:
            handler(lines, f"stream={_stream_id(spark, checkpoint_dir)}/batch_id={batch_id}")

    source = landing_paths_stream(spark, landing_dir, max_files_per_trigger)
    writer = (source.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_typed_load(spark: SparkSession, landing_dir: str, typed_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH
                     ) -> StreamingQuery:
    """Append valid lines to a typed report table and the rest to a quarantine table."""

    def handle(batch: DataFrame, part: str) -> None:
        parsed = parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed_reports(parsed).write.mode("overwrite").parquet(_batch(typed_dir, part))
            quarantined(parsed).write.mode("overwrite").parquet(_batch(quarantine_dir, part))
        finally:
            parsed.unpersist()

    return _start(spark, landing_dir, max_files_per_trigger, "roadwatch_typed_load", checkpoint_dir, handle,
                  available_now)


def start_file_jobs(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Check each new file for the three jobs and run every job the file passes.

    Writes ``validation`` (one row per file and job) and, per job, the job's
    rows for the files that pass it (a failing file gets no rows). The same rows
    go as headerless CSV to ``csv/<job>``, each hour's fastest vehicles also to
    ``csv/fastest``, in a folder per file.
    """

    def write(rows: DataFrame, columns: list[str], name: str, part: str) -> None:
        (rows.select("file_name", *columns).write.mode("overwrite").partitionBy("file_name")
         .csv(_batch(os.path.join(out_dir, "csv", name), part), header=False))

    def handle(batch: DataFrame, part: str) -> None:
        lines = parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            file_validation(lines).write.mode("overwrite").parquet(
                _batch(os.path.join(out_dir, "validation"), part))
            for job, (job_rows, columns) in JOBS.items():
                rows, path = job_rows(lines), _batch(os.path.join(out_dir, job), part)
                rows.write.mode("overwrite").parquet(path)
                rows = spark.read.schema(rows.schema).parquet(path)
                write(rows, columns, job, part)
                if job == "vehicle_speed":
                    write(rows.where("fastest"), columns, "fastest", part)
        finally:
            lines.unpersist()

    return _start(spark, landing_dir, max_files_per_trigger, "roadwatch_file_jobs", checkpoint_dir, handle,
                  available_now)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Everything a landing stream has written to ``path`` (all batches)."""
    return spark.read.parquet(path).drop("stream", "batch_id")


def job_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of the three jobs in one table; columns that a job does not have are null.

    Columns: file_name, job, window_start, vid, first_time_s, xway, lane,
    n_reports, vids, avg_speed, fastest.
    """
    exit_lane, speeding, vehicles = [
        read_output(spark, os.path.join(out_dir, job)).withColumn("job", F.lit(job)) for job in JOBS]
    rows = exit_lane.unionByName(speeding, allowMissingColumns=True).unionByName(vehicles.drop("n_reports"), allowMissingColumns=True)
    return rows.select("file_name", "job", "window_start", "vid", "first_time_s", "xway", "lane", "n_reports", "vids", "avg_speed", "fastest")


def window_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file, job and window: reports the job counted, from the file-job outputs."""
    exit_lane = read_output(spark, os.path.join(out_dir, "exit_lane")).select(
        "file_name", F.lit("exit_lane").alias("job"), "window_start", "n_reports")
    speeding = read_output(spark, os.path.join(out_dir, "speeding")).select(
        "file_name", F.lit("speeding").alias("job"), "window_start", "n_reports")
    vehicles = (read_output(spark, os.path.join(out_dir, "vehicle_speed"))
                .groupBy("file_name", "window_start").agg(F.sum("n_reports").alias("n_reports"))
                .select("file_name", F.lit("vehicle_speed").alias("job"), "window_start", "n_reports"))
    return exit_lane.unionByName(speeding).unionByName(vehicles)
