"""Tumbling-window aggregates of the traffic jobs.

Each function takes a report DataFrame with ``time_s`` and an arrival
sequence ``seq`` and returns one row per window (and key). "First" always
means the earliest report by ``(time_s, seq)``. Counts and sums are BIGINT.

Extra grouping keys (``keys``) let the same code run per expressway, per
segment, per landing file or per parameter set without another pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import (
    HOUR_S,
    bracket,
    first_by,
    join_ids,
    order_key,
    speed_rank_key,
    truncated_mean,
    window_start,
)


def with_window(df: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Add ``window_start`` (BIGINT seconds) for a tumbling window of ``window_s``."""
    return df.withColumn("window_start", window_start("time_s", window_s))


def first_report_counts(df: DataFrame, keys: list[str], labels: list[str],
                        sums: list[str] | None = None) -> DataFrame:
    """Per ``keys``: the first report's time and ``labels``, and the report count.

    Two hash aggregates with integer order keys: first per group and second
    (the label of the lowest ``seq``), then per group (the label of the
    earliest second). Each step combines map-side, so a group holding a large
    share of the rows is reduced before any shuffle.

    Output: ``keys..., first_time_s, labels..., n_reports`` (plus the sum of
    each column in ``sums``, under its own name).
    """
    sums = sums or []
    per_second = df.groupBy(*keys, "time_s").agg(
        *[F.min_by(c, "seq").alias(c) for c in labels], F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in sums])
    return per_second.groupBy(*keys).agg(
        F.min("time_s").alias("first_time_s"), *[F.min_by(c, "time_s").alias(c) for c in labels],
        F.sum("n").alias("n_reports"), *[F.sum(c).alias(c) for c in sums])


def ordered_vehicle_lists(df: DataFrame, keys: list[str], carry_sum: str | None = None) -> DataFrame:
    """Per ``keys``: first report's time and expressway, count, and the ordered id list.

    The list holds every kept report's ``vid`` in ``(time_s, seq)`` order,
    repeats kept, formatted ``[3-3-8]``. It is built in two aggregation steps
    so no single task sorts a whole window: first each second of each group
    is sorted and joined on its own (seconds spread over all tasks), then the
    group concatenates its per-second pieces in time order. The second step
    handles at most one piece per second of the window.

    Output: ``keys..., first_time_s, xway, n_reports, vids`` (plus the sum of
    the numeric column ``carry_sum`` under the same name, when given).
    """
    carried = [] if carry_sum is None else [F.sum(carry_sum).alias(carry_sum)]
    per_second = (df.groupBy(*keys, "time_s")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.min_by("xway", "seq").alias("xway"),
                       F.sort_array(F.collect_list(F.when(F.col("seq").isNotNull(), F.struct("seq", "vid"))))
                       .alias("ids"), *carried)
                  .select(*keys, "time_s", "n", "xway", join_ids(F.col("ids.vid")).alias("piece"),
                          *([] if carry_sum is None else [carry_sum])))
    return (per_second.groupBy(*keys)
            .agg(F.min("time_s").alias("first_time_s"),
                 F.min_by("xway", "time_s").alias("xway"),
                 F.sum("n").alias("n_reports"),
                 F.sort_array(F.collect_list(F.struct("time_s", "piece"))).alias("pieces"), *carried)
            .select(*keys, "first_time_s", "xway", "n_reports",
                    bracket(F.array_join(F.col("pieces.piece"), "-")).alias("vids"),
                    *([] if carry_sum is None else [carry_sum])))


def vehicle_speed_rows(df: DataFrame, keys: list[str], sums: list[str] | None = None) -> DataFrame:
    """Per ``keys`` (which include ``vid``): first report's expressway and truncated mean speed.

    Output: ``keys..., xway, n_reports, avg_speed``. The mean is the speed
    sum ``div`` the report count, so 80.5 gives 80.
    """
    key = order_key("time_s", "seq")
    sums = sums or []
    return (df.groupBy(*keys)
            .agg(first_by("xway", key).alias("xway"),
                 F.sum("speed").alias("speed_total"),
                 F.count(F.lit(1)).alias("n_reports"), *[F.sum(c).alias(c) for c in sums])
            .select(*keys, "xway", "n_reports", truncated_mean("speed_total", "n_reports").alias("avg_speed"),
                    *sums))


def fastest_rows(avg_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the row with the highest ``avg_speed``; ties go to the lowest ``vid``.

    A single hash aggregate over a packed BIGINT rank key, so a window with
    millions of vehicles is reduced map-side instead of being sorted.
    Output: ``keys..., vid, xway, avg_speed``.
    """
    rank = speed_rank_key("avg_speed", "vid")
    return (avg_rows.groupBy(*keys)
            .agg(F.max_by("vid", rank).alias("vid"),
                 F.max_by("xway", rank).alias("xway"),
                 F.max("avg_speed").alias("avg_speed")))
