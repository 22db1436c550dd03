"""The most frequent speeders of any span of hours, from small stored summaries.

Each hour leaves one frequent-items sketch of the vehicles caught speeding. A
sketch has a fixed largest size and sketches add up, so any span is answered
from the stored ones, however many reports and vehicles there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import HOUR_S
from roadwatch.operators.filters import speeding
from roadwatch.plans.traffic import END_SEG, SPEED_LIMIT, START_SEG

#: Vehicles that a summary tracks. Counts are too high by less than 1/18000 of a span's reports.
TRACKED = 49_152
#: A vehicle is frequent with one in this many of a span's reports.
FREQUENT = 1_000
HOURS = 24


def hourly_speeders(reports: DataFrame, speed_limit: int = SPEED_LIMIT, start_seg: int = START_SEG, end_seg: int = END_SEG) -> DataFrame:
    """One row per hour with speeding reports: hour, n_reports and ``vehicles``, the sketch of their ids."""
    return (speeding(reports, speed_limit, start_seg, end_seg).groupBy(F.floor(F.col("time_s") / HOUR_S).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.expr(f"approx_top_k_accumulate(vid, {TRACKED})").alias("vehicles")))


def frequent_speeders(summaries: DataFrame, hours: int = HOURS) -> DataFrame:
    """The frequent speeders of every span of whole hours, from :func:`hourly_speeders` rows.

    Lists every vehicle with at least a thousandth of the span's speeding
    reports, and none with clearly fewer. Counts are exact while a span has
    no more than about 49,000 vehicles. Columns: from_hour, to_hour (not included), vid, n_reports.
    """
    begins, ends = F.sequence(F.lit(0), F.col("hour")), F.sequence(F.col("hour") + 1, F.lit(hours))
    spans = (summaries.where(F.col("hour") < hours).withColumn("from_hour", F.explode(begins)).withColumn("to_hour", F.explode(ends))
             .groupBy("from_hour", "to_hour")
             .agg(F.sum("n_reports").alias("total"), F.expr(f"approx_top_k_combine(vehicles, {TRACKED})").alias("vehicles")))
    # Estimates are never too low, so a vehicle at the limit is always listed.
    listed = F.inline(F.expr(f"approx_top_k_estimate(vehicles, {2 * FREQUENT})"))
    return (spans.select("from_hour", "to_hour", "total", listed.alias("vid", "n_reports"))
            .where(F.col("n_reports") * FREQUENT >= F.col("total")).drop("total"))
