"""Landing text files: headerless comma-separated reports, one per line.

``read_landing_lines`` turns a folder (or file) of landing files into the same
``file_name, line_no, line`` rows as the ``report_lines`` table, so every
line-level job runs unchanged on raw files.

Line numbers are exact and computed without funnelling a file through one
task: Spark splits large files into blocks, each block's lines get a running
id inside their partition, and a small per-block table (one row per file
block) supplies the number of lines in earlier blocks of the same file.
Lines are separated by ``\\n`` only; a trailing ``\\r`` stays on the line and
is dropped by the field parser, as a Java line reader does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Spark skips files much older than the newest one it has seen; landing files count whatever their date.
NO_AGE_LIMIT = "36500d"


def literal_path(path: str) -> str:
    """``path`` with pattern characters escaped, so that it names just one file."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_landing_lines(spark: SparkSession, path: str | list[str], relative_to: str | None = None) -> DataFrame:
    """``file_name, line_no (1-based), line`` for every line under ``path`` (one path or a list).

    ``file_name`` is the full file URI, or the path below ``relative_to``.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    raw = (text
           .select(_plain_path(F.col("_metadata.file_path")).alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    blocks = (raw.groupBy("file_name", "block_start")
              .agg(F.count(F.lit(1)).alias("n_block"), F.min("row_id").alias("first_row_id")))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block_start", "first_row_id",
                           F.coalesce(F.sum("n_block").over(earlier), F.lit(0)).alias("lines_before"))
    # One row per file block; adaptive execution sends it to every task while it is small.
    lines = (raw.join(blocks, ["file_name", "block_start"])
             .select("file_name",
                     (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
                     "line"))
    if relative_to is None:
        return lines
    return lines.withColumn("file_name", _relative_name(F.col("file_name"), qualified(spark, relative_to)))


def _plain_path(uri: Column) -> Column:
    """A file's path as it was named, from the percent-encoded form Spark reports."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _relative_name(file_path, root: str):
    root = root.rstrip("/") + "/"
    return F.when(file_path.startswith(root), file_path.substr(len(root) + 1, 1 << 30)).otherwise(file_path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def landing_paths_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landing files arriving under ``path``: ``file_path, modified_at, size``.

    Only file metadata is streamed (the binary-file source skips the content
    when it is not selected). Each micro-batch then reads its files with
    :func:`read_landing_lines`, so a large file is split over many tasks and
    every file is still processed whole within one micro-batch. Files are
    picked up in modification-time order.
    """
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").option("maxFileAge", NO_AGE_LIMIT)
              .schema("path string, modificationTime timestamp, length bigint, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
                                    F.col("length").alias("size"))
