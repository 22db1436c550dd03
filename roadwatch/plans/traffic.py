"""The traffic queries over a report DataFrame.

Inputs are report DataFrames with ``time_s, vid, speed, xway, lane, dir, seg``
and an arrival sequence ``seq`` (see :mod:`roadwatch.sources`). Each query
first drops reports with a null in a column it reads, then filters, then
aggregates per tumbling window; repeated rows count each time.

Parameters default to the project's standard runs: hourly windows, the exit
lane 4, speeding above 60 mph eastbound in segments 2-7 over 600 s windows,
and segment 5 for per-vehicle speeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import HOUR_S, check_window_length, speed_rank_key, window_start
from roadwatch.operators.filters import EXIT_LANE, complete, exit_lane, in_segment, speeding
from roadwatch.operators.sizing import broadcast_if_bounded, window_count_bound
from roadwatch.operators.windowed import (
    fastest_rows,
    first_report_counts,
    ordered_vehicle_lists,
    vehicle_speed_rows,
    with_window,
)

SPEEDING_WINDOW_S = 600
SPEED_LIMIT = 60
START_SEG = 2
END_SEG = 7
WATCHED_SEGMENT = 5
TOP_K = 3


# --- exit-lane counts -------------------------------------------------------

def exit_lane_counts(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """Per window, exit-lane reports over all expressways, labelled by the first one.

    Expressways are not separated: ``xway`` (and ``lane``) only label the
    window's first report. Columns: window_start, first_time_s, xway, lane, n_reports.
    """
    check_window_length(window_s)
    kept = exit_lane(complete(reports, ["time_s", "seq", "xway", "lane"]), lane)
    return first_report_counts(with_window(kept, window_s), ["window_start"], ["xway", "lane"]).select(
        "window_start", "first_time_s", "xway", "lane", "n_reports")


def exit_lane_counts_by_xway(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """Exit-lane counts kept apart per expressway.

    Columns: window_start, xway, first_time_s, n_reports.
    """
    check_window_length(window_s)
    kept = with_window(exit_lane(complete(reports, ["time_s", "xway", "lane"]), lane), window_s)
    return (kept.groupBy("window_start", "xway")
            .agg(F.min("time_s").alias("first_time_s"), F.count(F.lit(1)).alias("n_reports")))


def lane_report_counts(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per window, expressway and lane: reports and distinct vehicles."""
    check_window_length(window_s)
    kept = with_window(complete(reports, ["time_s", "xway", "lane", "vid"]), window_s)
    return (kept.groupBy("window_start", "xway", "lane")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("vid").alias("n_vehicles")))


# --- speeding reports -------------------------------------------------------

_SPEEDING_READS = ["time_s", "seq", "vid", "speed", "xway", "dir", "seg"]


def speeding_reports(reports: DataFrame, window_s: int = SPEEDING_WINDOW_S, speed_limit: int = SPEED_LIMIT,
                     start_seg: int = START_SEG, end_seg: int = END_SEG) -> DataFrame:
    """Per window, eastbound reports above ``speed_limit`` in ``[start_seg, end_seg]``.

    Over all expressways; ``xway`` labels the first report. ``vids`` lists the
    reports' vehicle ids in arrival order, repeats kept, e.g. ``[3-3-8]``.
    Columns: window_start, first_time_s, xway, n_reports, vids.
    """
    check_window_length(window_s)
    kept = speeding(complete(reports, _SPEEDING_READS), speed_limit, start_seg, end_seg)
    return ordered_vehicle_lists(with_window(kept, window_s), ["window_start"])


def speeding_reports_by_xway(reports: DataFrame, window_s: int = SPEEDING_WINDOW_S,
                             speed_limit: int = SPEED_LIMIT, start_seg: int = START_SEG,
                             end_seg: int = END_SEG) -> DataFrame:
    """Speeding reports kept apart per expressway.

    Columns: window_start, xway, first_time_s, n_reports, vids.
    """
    check_window_length(window_s)
    kept = with_window(speeding(complete(reports, _SPEEDING_READS), speed_limit, start_seg, end_seg), window_s)
    kept = kept.withColumn("group_xway", F.col("xway"))
    return (ordered_vehicle_lists(kept, ["window_start", "group_xway"])
            .select("window_start", F.col("group_xway").alias("xway"), "first_time_s", "n_reports", "vids"))


def speeding_vehicle_counts(reports: DataFrame, window_s: int = SPEEDING_WINDOW_S,
                            speed_limit: int = SPEED_LIMIT, start_seg: int = START_SEG,
                            end_seg: int = END_SEG) -> DataFrame:
    """Per vehicle over the whole input: speeding reports, windows it was caught in, first time.

    Pre-aggregates per (vehicle, window) so a vehicle with a huge share of the
    rows is reduced map-side before the per-vehicle shuffle.
    """
    check_window_length(window_s)
    kept = with_window(speeding(complete(reports, _SPEEDING_READS), speed_limit, start_seg, end_seg), window_s)
    per_window = (kept.groupBy("vid", "window_start")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("time_s").alias("t0")))
    return (per_window.groupBy("vid")
            .agg(F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_windows"),
                 F.min("t0").alias("first_time_s")))


def speeding_vehicles_approx(reports: DataFrame, window_s: int = SPEEDING_WINDOW_S,
                             speed_limit: int = SPEED_LIMIT, start_seg: int = START_SEG,
                             end_seg: int = END_SEG, rsd: float = 0.02) -> DataFrame:
    """Per speeding window: exact report count and a HyperLogLog++ distinct-vehicle estimate."""
    check_window_length(window_s)
    kept = with_window(speeding(complete(reports, _SPEEDING_READS), speed_limit, start_seg, end_seg), window_s)
    return (kept.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.approx_count_distinct("vid", rsd).cast("double").alias("approx_vehicles")))


#: Reports whose ids one task holds when it looks for copies.
REPORTS_PER_TASK = 1_000_000

#: What tells one speeding check from another; checks with equal values share their work.
CHECK_PARAMS = ["window_s", "speed_limit", "start_seg", "end_seg"]


def usable_checks(checks: DataFrame) -> DataFrame:
    """Checks with a window of at least one second: check_id and its parameters."""
    return checks.where(F.col("window_s") >= 1).select("check_id", *CHECK_PARAMS)


def reports_per_check(reports: DataFrame, checks: DataFrame) -> DataFrame:
    """Every report once for each distinct parameter set of ``checks`` that keeps it.

    Each set is expanded over the segments of its range that the feed has (a
    reversed range has none), so every report meets only the sets that cover
    its segment; the speed test follows. Reports no faster than the lowest
    limit are left out of the scan. Columns: the parameters, time_s, seq, vid,
    xway, window_start.
    """
    params = checks.select(*CHECK_PARAMS).distinct()
    lowest = params.agg(F.min("speed_limit")).first()[0]
    eastbound = complete(reports, _SPEEDING_READS).where((F.col("dir") == 0) & (F.col("speed") > F.lit(lowest)))
    low, high = eastbound.agg(F.min("seg"), F.max("seg")).first()
    first, last = F.greatest("start_seg", F.lit(low)), F.least("end_seg", F.lit(high))
    by_seg = params.where(first <= last).select(*CHECK_PARAMS, F.explode(F.sequence(first, last)).alias("seg"))
    return (eastbound.join(by_seg, "seg").where(F.col("speed") > F.col("speed_limit"))
            .select(*CHECK_PARAMS, "time_s", "seq", "vid", "xway",
                    window_start("time_s", F.col("window_s").cast("bigint")).alias("window_start")))


def speeding_check_sweep(reports: DataFrame, checks: DataFrame) -> DataFrame:
    """The speeding report for every parameter set in ``checks`` in one pass.

    Identical parameter sets are computed once and fanned out to their ids.
    Checks with ``window_s < 1`` produce no rows. Columns: check_id,
    window_start, first_time_s, xway, n_reports, vids.
    """
    valid = usable_checks(checks)
    per_param = ordered_vehicle_lists(reports_per_check(reports, valid), [*CHECK_PARAMS, "window_start"])
    return (per_param.join(valid, CHECK_PARAMS)
            .select("check_id", "window_start", "first_time_s", "xway", "n_reports", "vids"))


# --- per-vehicle speeds -----------------------------------------------------

_SPEED_READS = ["time_s", "seq", "vid", "speed", "xway", "seg"]


def vehicle_avg_speed(reports: DataFrame, segment: int = WATCHED_SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """Per window and vehicle, the truncated mean speed in one segment.

    ``xway`` is the vehicle's first report there; a vehicle that changes
    expressway, lane or direction stays one row. Columns: window_start, vid,
    xway, avg_speed.
    """
    check_window_length(window_s)
    kept = with_window(in_segment(complete(reports, _SPEED_READS), segment), window_s)
    return vehicle_speed_rows(kept, ["window_start", "vid"]).select("window_start", "vid", "xway", "avg_speed")


def fastest_vehicle(reports: DataFrame, segment: int = WATCHED_SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """Per window, the :func:`vehicle_avg_speed` row with the highest average (lowest vid on ties)."""
    return fastest_rows(vehicle_avg_speed(reports, segment, window_s), ["window_start"]).select(
        "window_start", "vid", "xway", "avg_speed")


def vehicle_speed_with_fastest(reports: DataFrame, segment: int = WATCHED_SEGMENT,
                               window_s: int = HOUR_S) -> DataFrame:
    """:func:`vehicle_avg_speed` rows with ``fastest`` marking each window's winner.

    The per-vehicle aggregate is computed once; the winner per window is a
    small aggregate over it, broadcast back (one row per window).
    """
    rows = vehicle_avg_speed(reports, segment, window_s)
    # The winner keeps every column of ``rows``, and null-safe keys add no filter
    # to its side, so both branches have one plan and Spark runs it once.
    rank = speed_rank_key("avg_speed", "vid")
    winners = (rows.groupBy("window_start").agg(F.max_by(F.struct("vid", "xway", "avg_speed"), rank).alias("w"))
               .select(F.col("window_start").alias("w_start"), F.col("w.vid").alias("w_vid"), F.lit(True).alias("fastest")))
    # Joined on (window_start, vid): the per-vehicle rows keep the partitioning
    # of their own aggregate, and no window's rows meet in one task.
    same = F.col("window_start").eqNullSafe(F.col("w_start")) & F.col("vid").eqNullSafe(F.col("w_vid"))
    return (rows.join(winners, same, "left")
            .select("window_start", "vid", "xway", "avg_speed", F.coalesce("fastest", F.lit(False)).alias("fastest")))


def segment_vehicle_avg_speed(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """:func:`vehicle_avg_speed` for every segment at once. Columns: seg, window_start, vid, xway, avg_speed."""
    check_window_length(window_s)
    kept = with_window(complete(reports, _SPEED_READS), window_s)
    return vehicle_speed_rows(kept, ["seg", "window_start", "vid"]).select(
        "seg", "window_start", "vid", "xway", "avg_speed")


def segment_fastest_vehicle(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per segment and window, the fastest vehicle. Columns: seg, window_start, vid, xway, avg_speed."""
    return fastest_rows(segment_vehicle_avg_speed(reports, window_s), ["seg", "window_start"]).select(
        "seg", "window_start", "vid", "xway", "avg_speed")


def watched_segment_fastest(reports: DataFrame, watches: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """The hourly fastest vehicle for each watched segment.

    Only reports in watched segments are aggregated; watches of the same
    segment share the result. Columns: watch_id, seg, window_start, vid,
    xway, avg_speed.
    """
    watch = watches.where(F.col("seg").isNotNull() & F.col("watch_id").isNotNull()).select("watch_id", "seg")
    segs = watch.select("seg").distinct()
    watched = complete(reports, _SPEED_READS).join(segs, "seg", "left_semi")
    check_window_length(window_s)
    rows = vehicle_speed_rows(with_window(watched, window_s), ["seg", "window_start", "vid"])
    best = fastest_rows(rows, ["seg", "window_start"])
    return (best.join(watch, "seg")
            .select("watch_id", "seg", "window_start", "vid", "xway", "avg_speed"))


def fastest_vehicles_top_k(reports: DataFrame, k: int = TOP_K, segment: int = WATCHED_SEGMENT,
                           window_s: int = HOUR_S) -> DataFrame:
    """Per window, the ``k`` fastest vehicles, ranked 1..k (ties to the lower vid).

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k
    before the shuffle, so each window ships at most ``k`` rows per task.
    Columns: window_start, speed_rank, vid, xway, avg_speed.
    """
    rows = vehicle_avg_speed(reports, segment, window_s)
    order = Window.partitionBy("window_start").orderBy(F.col("avg_speed").desc(), F.col("vid").asc())
    return (rows.withColumn("speed_rank", F.row_number().over(order))
            .where(F.col("speed_rank") <= int(k))
            .select("window_start", F.col("speed_rank").cast("int").alias("speed_rank"), "vid", "xway", "avg_speed"))


def fastest_vehicle_ties(reports: DataFrame, segment: int = WATCHED_SEGMENT, window_s: int = HOUR_S) -> DataFrame:
    """Per window, the top truncated average and every vehicle that reaches it.

    Columns: window_start, top_speed, n_tied, tied_vids (ascending).
    """
    rows = vehicle_avg_speed(reports, segment, window_s)
    tops = rows.groupBy("window_start").agg(F.max("avg_speed").alias("top_speed"))
    bound = window_count_bound(in_segment(complete(reports, _SPEED_READS), segment), window_s)
    tied = (rows.join(broadcast_if_bounded(tops, bound), "window_start")
            .where(F.col("avg_speed") == F.col("top_speed")))
    return (tied.groupBy("window_start", "top_speed")
            .agg(F.count(F.lit(1)).alias("n_tied"), F.sort_array(F.collect_list("vid")).alias("tied_vids"))
            .select("window_start", "top_speed", "n_tied", "tied_vids"))


def vehicle_hourly_avg_speed(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per window and vehicle over all segments: reports, truncated mean speed, first expressway."""
    check_window_length(window_s)
    kept = with_window(complete(reports, _SPEED_READS), window_s)
    return vehicle_speed_rows(kept, ["window_start", "vid"]).select(
        "window_start", "vid", "xway", "n_reports", "avg_speed")


def segment_hourly_speed(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per window, expressway, direction and segment: reports, distinct vehicles, truncated mean speed."""
    check_window_length(window_s)
    kept = with_window(complete(reports, ["time_s", "vid", "speed", "xway", "dir", "seg"]), window_s)
    return (kept.groupBy("window_start", "xway", "dir", "seg")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("vid").alias("n_vehicles"),
                 F.sum("speed").alias("speed_total"))
            .select("window_start", "xway", "dir", "seg", "n_reports", "n_vehicles",
                    F.expr("CAST(speed_total DIV n_reports AS INT)").alias("avg_speed")))


def segment_speed_quantiles_approx(reports: DataFrame, window_s: int = HOUR_S, accuracy: int = 1_000) -> DataFrame:
    """Per window and segment: exact speed count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about ``1 / accuracy``), merged map-side.
    """
    check_window_length(window_s)
    kept = with_window(complete(reports, ["time_s", "speed", "seg"]), window_s)
    return (kept.groupBy("window_start", "seg")
            .agg(F.count(F.lit(1)).alias("n_speeds"),
                 F.percentile_approx("speed", [0.5, 0.9], accuracy).alias("q"))
            .select("window_start", "seg", "n_speeds", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def hourly_distinct_vehicles_approx(reports: DataFrame, window_s: int = HOUR_S, rsd: float = 0.02) -> DataFrame:
    """Per window and expressway: exact report count and a distinct-vehicle estimate."""
    check_window_length(window_s)
    kept = with_window(complete(reports, ["time_s", "xway", "vid"]), window_s)
    return (kept.groupBy("window_start", "xway")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.approx_count_distinct("vid", rsd).cast("double").alias("approx_vehicles")))


def feed_quality_profile(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per window of event time: rows, distinct reports, resent copies, missing values, vehicles.

    Reports are dealt out by ``report_id`` before copies are collapsed, in as
    many parts as keep each task's table of ids small at any size of the feed.
    Vehicles are counted from the feed itself, where each scan task names a
    vehicle once per window.
    """
    check_window_length(window_s)
    rows = with_window(reports.where(F.col("time_s").isNotNull()), window_s)
    n_parts = reports.count() // REPORTS_PER_TASK + 8
    per_report = (rows.select("window_start", "report_id", "vid", "speed", "pos").repartition(n_parts, "report_id")
                  .groupBy("window_start", "report_id", "vid")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.sum(F.col("speed").isNull().cast("bigint")).alias("null_speed"),
                       F.sum(F.col("pos").isNull().cast("bigint")).alias("null_pos")))
    # Copies of a report are equal rows, so each (report_id, vid) group is one report.
    totals = per_report.groupBy("window_start").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_reports"),
        F.sum("null_speed").alias("n_null_speed"), F.sum("null_pos").alias("n_null_pos"))
    vehicles = rows.select("window_start", "vid").distinct().groupBy("window_start").agg(F.count("vid").alias("n_vehicles"))
    return (totals.join(vehicles, "window_start")
            .select("window_start", "n_rows", "n_reports", (F.col("n_rows") - F.col("n_reports")).alias("n_repeats"),
                    "n_null_speed", "n_null_pos", "n_vehicles"))
