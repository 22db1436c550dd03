"""Late reports under an ascending event-time watermark, computed exactly in batch.

A stream that reads reports in arrival order (``seq``) keeps a watermark: the
largest ``time_s`` among earlier passing reports, minus a delay ``D``. A
passing report is late, and dropped, when its window's end is at or below the
watermark before it.

Evaluating that literally needs a running maximum over the global arrival
order, i.e. one task. Instead this module uses an equivalent test::

    r is late  <=>  some earlier report s has time_s >= end(window(r)) + D
               <=>  min(seq of reports with time_s >= end + D) < seq(r)

Reports are first reduced to one row per second of event time (a hash
aggregate with map-side combine), so every later step runs on a table whose
size is bounded by the time span, not by the number of reports. A suffix
minimum over that table gives each window's *cutoff* sequence number, and
reports are matched to their window's cutoff with an equi-join (adaptive
execution broadcasts the small side once its real size is known).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import window_index, window_start
from roadwatch.operators.sizing import broadcast_if_bounded, window_count_bound

# Reports per range of a running maximum.
SEQ_RANGE = 200_000


def per_second(passing: DataFrame) -> DataFrame:
    """One row per distinct ``time_s``: smallest and largest ``seq`` at that second."""
    return passing.groupBy("time_s").agg(F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))


def window_cutoffs(seconds: DataFrame, window_s: int, delay_s: int = 0) -> DataFrame:
    """Per window index ``w`` holding a report: the cutoff sequence number.

    ``cutoff`` is the smallest ``seq`` among reports whose time is at or past
    ``end(w) + delay_s``; a report of window ``w`` is late iff ``seq > cutoff``
    (null cutoff: never late). ``seconds`` is :func:`per_second` output.
    """
    return (delay_cutoffs(seconds, window_s, [delay_s])
            .select("window_idx", "cutoff"))


def delay_cutoffs(seconds: DataFrame, window_s: int, delays: list[int]) -> DataFrame:
    """:func:`window_cutoffs` for several delays at once: ``delay_s, window_idx, cutoff``.

    Runs entirely on the per-second table: for each delay, the per-second
    minima are grouped by the delay-shifted window index, and a suffix minimum
    (one small partition per delay) gives each window the smallest ``seq`` at
    or past its end plus the delay.
    """
    with_delay = seconds.select("time_s", "min_seq", F.explode(F.array(*[F.lit(int(d)) for d in delays])).alias("delay_s"))
    shifted_t = F.col("time_s").cast("bigint") - F.col("delay_s").cast("bigint")
    shifted = ((shifted_t - F.pmod(shifted_t, F.lit(int(window_s)).cast("bigint"))) / F.lit(int(window_s))).cast("bigint")
    own = window_index("time_s", window_s)
    none = F.lit(None).cast("bigint")
    # Each second counts towards the windows its shifted time ends, and asks for its own window's cutoff.
    entries = (with_delay.select("delay_s", F.inline(F.array(
                   F.struct(shifted.alias("idx"), F.col("min_seq").alias("m"), none.alias("w")),
                   F.struct((own + 1).alias("idx"), none.alias("m"), own.alias("w")))))
               .groupBy("delay_s", "idx", "w").agg(F.min("m").alias("m")))
    # Bounded by the number of windows in the time span, per delay.
    suffix = (Window.partitionBy("delay_s").orderBy(F.col("idx").desc(), F.col("w").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (entries.withColumn("cutoff", F.min("m").over(suffix)).where(F.col("w").isNotNull())
            .select("delay_s", F.col("w").alias("window_idx"), "cutoff"))


def mark_late(passing: DataFrame, window_s: int, delay_s: int = 0) -> DataFrame:
    """``passing`` plus ``late`` (bool): dropped by an ascending watermark with delay ``delay_s``."""
    cutoffs = window_cutoffs(per_second(passing), window_s, delay_s)
    cutoffs = broadcast_if_bounded(cutoffs, window_count_bound(passing, window_s))
    return (passing.withColumn("window_idx", window_index("time_s", window_s))
            .join(cutoffs, "window_idx", "left")
            .withColumn("late", F.coalesce(F.col("seq") > F.col("cutoff"), F.lit(False)))
            .drop("window_idx", "cutoff"))


def counted_reports(passing: DataFrame, window_s: int, delay_s: int = 0) -> DataFrame:
    """The passing reports a watermarked stream keeps (not late)."""
    return mark_late(passing, window_s, delay_s).where(~F.col("late")).drop("late")


def mark_late_per_key(windowed: DataFrame, keys: list[str]) -> DataFrame:
    """``windowed`` (``keys``, window_start, seq) plus ``late``, where every key has a watermark of its own.

    Without a delay, a report is late exactly if an earlier report of its key
    lies in a later window, so one row per key and window decides.
    """
    later = Window.partitionBy(*keys).orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = (windowed.groupBy(*keys, "window_start").agg(F.min("seq").alias("first_seq"))
               .select(*keys, "window_start", F.min("first_seq").over(later).alias("cutoff")))
    return (windowed.join(cutoffs, [*keys, "window_start"])
            .withColumn("late", F.coalesce(F.col("seq") > F.col("cutoff"), F.lit(False))).drop("cutoff"))


def with_seq_range(passing: DataFrame) -> DataFrame:
    """``passing`` plus ``seq_range``: ascending ranges of ``seq`` with about ``SEQ_RANGE`` reports each, however far apart the numbers lie."""
    n = passing.count() // SEQ_RANGE
    borders = sorted(set(passing.approxQuantile("seq", [i / (n + 1) for i in range(1, n + 1)], 0.1 / (n + 1)))) if n else []
    if not borders:
        return passing.withColumn("seq_range", F.lit(0.0))
    return Bucketizer(splits=[-float("inf"), *borders, float("inf")], inputCol="seq", outputCol="seq_range", handleInvalid="keep").transform(passing)


def with_watermark_before(passing: DataFrame, out_col: str = "watermark_s") -> DataFrame:
    """``passing`` plus the largest ``time_s`` among reports with a smaller ``seq`` (null for the first).

    The running maximum is taken within ranges of ``seq``, which spread over
    tasks; the maximum of all earlier ranges is carried in from a table with
    one row per range.
    """
    ranged = with_seq_range(passing)
    carried = ranged.groupBy("seq_range").agg(F.max("time_s").alias("top")).select("seq_range", F.max("top").over(
        Window.orderBy("seq_range").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = Window.partitionBy("seq_range").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("within", F.max("time_s").over(within)).join(carried, "seq_range")
            .withColumn(out_col, F.greatest("within", "carried")).drop("seq_range", "within", "carried"))


def delay_drop_counts(rows: DataFrame, window_s: int, delays: list[int]) -> DataFrame:
    """For each delay, reports an unfiltered watermarked stream drops, and windows hit.

    The cutoffs of every delay are computed on the per-second table and
    pivoted to one row per window, so each report is joined once and tested
    against all delays (no per-delay copy of the reports).
    Columns: delay_s, n_dropped, n_windows.
    """
    cutoffs = delay_cutoffs(per_second(rows), window_s, delays)
    per_delay = cutoffs.groupBy("window_idx").agg(
        *[F.max(F.when(F.col("delay_s") == d, F.col("cutoff"))).alias(f"cutoff_{d}") for d in delays])
    per_delay = broadcast_if_bounded(per_delay, window_count_bound(rows, window_s))
    marked = rows.withColumn("window_idx", window_index("time_s", window_s)).join(per_delay, "window_idx", "left")
    per_window = marked.groupBy("window_idx").agg(
        *[F.sum((F.col("seq") > F.col(f"cutoff_{d}")).cast("bigint")).alias(f"dropped_{d}") for d in delays])
    stacked = per_window.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("delay_s"), F.coalesce(F.col(f"dropped_{d}"), F.lit(0)).alias("n"))
        for d in delays])).alias("x")).select("x.*")
    counts = stacked.groupBy("delay_s").agg(F.sum("n").alias("n_dropped"),
                                            F.sum((F.col("n") > 0).cast("bigint")).alias("n_windows"))
    all_delays = rows.sparkSession.createDataFrame([(int(d),) for d in delays], "delay_s int")
    return (all_delays.join(counts, "delay_s", "left")
            .select(F.col("delay_s").cast("int"), F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
                    F.coalesce("n_windows", F.lit(0)).cast("bigint").alias("n_windows")))


def lateness_profile(rows: DataFrame, window_s: int) -> DataFrame:
    """Per window of a row's own time: rows, rows arriving out of order, largest lateness.

    A row's lateness is the largest earlier ``time_s`` minus its own, floored
    at 0. Columns: window_start, n_reports, n_late, max_lateness_s.
    """
    lateness = F.greatest(F.coalesce(F.col("watermark_s") - F.col("time_s"), F.lit(0)), F.lit(0))
    return (with_watermark_before(rows.select("time_s", "seq")).withColumn("lateness", lateness)
            .groupBy(window_start("time_s", window_s).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.sum((F.col("lateness") > 0).cast("bigint")).alias("n_late"),
                 F.max("lateness").cast("int").alias("max_lateness_s")))
