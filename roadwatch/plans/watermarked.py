"""What the watermarked streaming jobs emit, computed exactly over a whole feed.

Reports arrive in ``seq`` order. The ascending watermark before a report is
the largest ``time_s`` among earlier reports that pass the job's filter
(minus an optional delay); a passing report whose window has already closed
is dropped. When input ends every window with a counted report is emitted.
These functions give the final output of such a stream as a batch DataFrame,
using the exact late test of :mod:`roadwatch.operators.lateness`. The
streaming jobs themselves live in :mod:`roadwatch.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import HOUR_S, check_window_length, window_start
from roadwatch.operators.filters import EXIT_LANE, complete, exit_lane, in_segment, speeding
from roadwatch.operators.lateness import (
    counted_reports,
    delay_drop_counts,
    lateness_profile,
    mark_late_per_key,
    with_watermark_before,
)
from roadwatch.operators.windowed import ordered_vehicle_lists
from roadwatch.plans import traffic

TOLERANT_DELAY_S = 900
AUDIT_DELAYS_S = [0, 60, 300, 900, 3600, 7200]


def exit_lane_stream(reports: DataFrame, delay_s: int = 0, lane: int = EXIT_LANE,
                     window_s: int = HOUR_S) -> DataFrame:
    """Hourly exit-lane counts over the reports a watermarked stream keeps."""
    check_window_length(window_s)
    passing = exit_lane(complete(reports, ["time_s", "seq", "xway", "lane"]), lane)
    return traffic.exit_lane_counts(counted_reports(passing, window_s, delay_s), lane, window_s)


def speeding_stream(reports: DataFrame, delay_s: int = 0, window_s: int = traffic.SPEEDING_WINDOW_S,
                    speed_limit: int = traffic.SPEED_LIMIT, start_seg: int = traffic.START_SEG,
                    end_seg: int = traffic.END_SEG) -> DataFrame:
    """Windowed speeding reports over the reports a watermarked stream keeps."""
    check_window_length(window_s)
    passing = speeding(complete(reports, ["time_s", "seq", "vid", "speed", "xway", "dir", "seg"]),
                       speed_limit, start_seg, end_seg)
    return traffic.speeding_reports(counted_reports(passing, window_s, delay_s), window_s, speed_limit,
                                    start_seg, end_seg)


def speeding_check_sweep_stream(reports: DataFrame, checks: DataFrame) -> DataFrame:
    """The speeding report for every parameter set in ``checks``, each over the reports its own watermark keeps."""
    valid = traffic.usable_checks(checks)
    marked = mark_late_per_key(traffic.reports_per_check(reports, valid), traffic.CHECK_PARAMS)
    per_param = ordered_vehicle_lists(marked.where(~F.col("late")), [*traffic.CHECK_PARAMS, "window_start"])
    return (per_param.join(valid, traffic.CHECK_PARAMS)
            .select("check_id", "window_start", "first_time_s", "xway", "n_reports", "vids"))


def vehicle_speed_stream(reports: DataFrame, delay_s: int = 0, segment: int = traffic.WATCHED_SEGMENT,
                         window_s: int = HOUR_S) -> DataFrame:
    """Per-vehicle hourly speeds in one segment with each hour's fastest marked, late reports dropped."""
    check_window_length(window_s)
    passing = in_segment(complete(reports, ["time_s", "seq", "vid", "speed", "xway", "seg"]), segment)
    return traffic.vehicle_speed_with_fastest(counted_reports(passing, window_s, delay_s), segment, window_s)


def late_exit_lane_reports(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR_S) -> DataFrame:
    """Every exit-lane report the stream drops, with the watermark that dropped it.

    Columns: report_id, time_s, vid, xway, window_start, watermark_s.
    """
    check_window_length(window_s)
    passing = exit_lane(complete(reports, ["time_s", "seq", "lane"]), lane)
    start = window_start("time_s", window_s)
    return (with_watermark_before(passing.select("seq", "report_id", "time_s", "vid", "xway"))
            .where(start + window_s <= F.col("watermark_s"))
            .select("report_id", "time_s", "vid", "xway", start.alias("window_start"), "watermark_s"))


def late_drop_by_delay(reports: DataFrame, delays: list[int] | None = None, window_s: int = HOUR_S) -> DataFrame:
    """For each watermark delay, reports an unfiltered hourly stream would drop, and windows hit."""
    check_window_length(window_s)
    rows = complete(reports, ["time_s", "seq"])
    return delay_drop_counts(rows, window_s, list(delays or AUDIT_DELAYS_S))


def report_lateness_profile(reports: DataFrame, window_s: int = HOUR_S) -> DataFrame:
    """Per hour of event time: rows, out-of-order arrivals, and the largest lateness in seconds."""
    check_window_length(window_s)
    return lateness_profile(complete(reports, ["time_s", "seq"]), window_s)
