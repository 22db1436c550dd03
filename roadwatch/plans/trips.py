"""Trips, section speeds and congestion: what consecutive reports say together.

Reports are first reduced to one row per vehicle and second (or per segment and
window). Only these rows are put in time order, so a vehicle id that many
transponders share costs a row per second of the feed's time span, however many
reports it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import HOUR_S, check_window_length, window_start
from roadwatch.operators.filters import complete
from roadwatch.plans.traffic import END_SEG, SPEED_LIMIT, START_SEG

TRIP_GAP_S = 60
PASSAGE_GAP_S = 120
FEET_PER_MILE = 5_280
SLOW_WINDOW_S = 300
SLOW_SPEED = 40


def runs_of_reports(reports: DataFrame, keys: list[str], ends: list[str], gap_s: int) -> DataFrame:
    """Cut each key's reports into runs without a pause of more than ``gap_s`` seconds.

    Reports are ordered by ``(time_s, seq)``. Columns: keys, start_time_s,
    end_time_s, n_reports, and ``first_<c>`` and ``last_<c>`` for each of ``ends``.
    """
    seconds = reports.groupBy(*keys, "time_s").agg(
        F.count(F.lit(1)).alias("n"), *[F.min_by(c, "seq").alias(f"first_{c}") for c in ends],
        *[F.max_by(c, "seq").alias(f"last_{c}") for c in ends])
    in_time = Window.partitionBy(*keys).orderBy("time_s")
    begins = F.coalesce(F.col("time_s") - F.lag("time_s").over(in_time) > gap_s, F.lit(True))
    return (seconds.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_time))
            .groupBy(*keys, "run").agg(
                F.min("time_s").alias("start_time_s"), F.max("time_s").alias("end_time_s"), F.sum("n").alias("n_reports"),
                *[F.min_by(f"first_{c}", "time_s").alias(f"first_{c}") for c in ends],
                *[F.max_by(f"last_{c}", "time_s").alias(f"last_{c}") for c in ends]))


def vehicle_trips(reports: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """When and where each vehicle entered and left the road.

    A trip ends where a vehicle is silent for more than ``gap_s`` seconds;
    changing expressway, direction or lane does not end it. Columns: vid,
    start_time_s, end_time_s, entry_xway, entry_seg, exit_xway, exit_seg, n_reports.
    """
    return runs_of_reports(reports, ["vid"], ["xway", "seg"], gap_s).select(
        "vid", "start_time_s", "end_time_s", F.col("first_xway").alias("entry_xway"), F.col("first_seg").alias("entry_seg"),
        F.col("last_xway").alias("exit_xway"), F.col("last_seg").alias("exit_seg"), "n_reports")


def entry_conditions(reports: DataFrame, gap_s: int = TRIP_GAP_S, window_s: int = SLOW_WINDOW_S) -> DataFrame:
    """Each trip with the traffic its driver met: the latest known mean speed of the entry segment.

    Speeds are averaged per window of ``window_s`` seconds; only windows that
    had ended when the trip began count, however long ago. Columns: vid,
    start_time_s, xway, dir, seg, window_start, n_reports, avg_speed
    (truncated); the last three are null where nothing was known.
    """
    check_window_length(window_s)
    road = ["xway", "dir", "seg"]
    trips = runs_of_reports(reports, ["vid"], road, gap_s).select(
        "vid", "start_time_s", *[F.col(f"first_{c}").alias(c) for c in road], window_start("start_time_s", window_s).alias("entered"))
    windows = (complete(reports, ["speed"]).groupBy(*road, window_start("time_s", window_s).alias("window_start"))
               .agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n_reports")))
    # A window is the latest known one from its end until the next one with speeds ends. Listing these
    # windows of entry, as many as the road has segments and the feed has windows, makes the lookup an equi-join.
    last = reports.agg(F.max("time_s")).first()[0] or 0
    until = F.lead("window_start").over(Window.partitionBy(*road).orderBy("window_start"))
    ended = F.col("window_start") + window_s
    entered = F.sequence(ended, F.greatest(F.coalesce("until", F.lit(last)), ended), F.lit(window_s).cast("bigint"))
    known = windows.withColumn("until", until).select(
        *road, "window_start", "n_reports", F.expr("CAST(total DIV n_reports AS INT)").alias("avg_speed"), F.explode(entered).alias("entered"))
    return trips.join(known, [*road, "entered"], "left").select("vid", "start_time_s", *road, "window_start", "n_reports", "avg_speed")


def trip_matrix(reports: DataFrame, gap_s: int = TRIP_GAP_S, window_s: int = HOUR_S) -> DataFrame:
    """Trips by entry, exit and starting hour, with the subtotals over each and all of them.

    Columns: entry_xway, entry_seg, exit_xway, exit_seg, hour_start, n_trips,
    avg_duration_s (truncated). Subtotals have nulls for what they sum over.
    """
    check_window_length(window_s)
    trips = vehicle_trips(reports, gap_s).select(
        F.struct("entry_xway", "entry_seg").alias("entry"), F.struct("exit_xway", "exit_seg").alias("exit"),
        window_start("start_time_s", window_s).alias("hour_start"), (F.col("end_time_s") - F.col("start_time_s")).alias("duration"))
    # Each combination is added up once, so the eight groupings copy combinations rather than trips.
    counted = trips.groupBy("entry", "exit", "hour_start").agg(F.count(F.lit(1)).alias("n"), F.sum("duration").alias("total"))
    return (counted.cube("entry", "exit", "hour_start").agg(F.sum("n").alias("n_trips"), F.sum("total").alias("total"))
            .select("entry.*", "exit.*", "hour_start", "n_trips", F.expr("CAST(total DIV n_trips AS INT)").alias("avg_duration_s")))


def section_speed_control(reports: DataFrame, start_seg: int = START_SEG, end_seg: int = END_SEG,
                          speed_limit: int = SPEED_LIMIT, gap_s: int = PASSAGE_GAP_S) -> DataFrame:
    """Eastbound passages of a whole section that were faster than ``speed_limit`` on average.

    The average comes from distance and time between the first and last report,
    not from reported speeds. Only passages from ``start_seg`` to ``end_seg``
    count. Columns: vid, xway, start_time_s, end_time_s, avg_speed (truncated).
    """
    inside = reports.where((F.col("dir") == 0) & F.col("seg").between(start_seg, end_seg) & F.col("pos").isNotNull())
    passages = runs_of_reports(inside, ["vid", "xway"], ["seg", "pos"], gap_s)
    whole = passages.where((F.col("first_seg") == start_seg) & (F.col("last_seg") == end_seg))
    # Feet times seconds per hour against miles per hour times feet per mile and seconds: no rounding.
    travelled = (F.col("last_pos") - F.col("first_pos")).cast("bigint") * 3600
    per_mph = (F.col("end_time_s") - F.col("start_time_s")).cast("bigint") * FEET_PER_MILE
    return (whole.withColumn("travelled", travelled).withColumn("per_mph", per_mph)
            .where((F.col("per_mph") > 0) & (F.col("travelled") > speed_limit * F.col("per_mph")))
            .select("vid", "xway", "start_time_s", "end_time_s", F.expr("CAST(travelled DIV per_mph AS INT)").alias("avg_speed")))


def congestion_episodes(reports: DataFrame, window_s: int = SLOW_WINDOW_S, slow_speed: int = SLOW_SPEED) -> DataFrame:
    """Unbroken spells of windows whose mean speed is below ``slow_speed``, per expressway, direction and segment.

    A window without speeds ends a spell. Columns: xway, dir, seg, start_s,
    end_s, n_windows, n_reports, min_avg_speed (truncated).
    """
    check_window_length(window_s)
    road = ["xway", "dir", "seg"]
    windows = (complete(reports, ["speed"]).groupBy(*road, window_start("time_s", window_s).alias("start"))
               .agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n")).where(F.col("total") < slow_speed * F.col("n")))
    # In a run of windows, the start grows as fast as the rank, so their difference stays the same.
    rank = F.row_number().over(Window.partitionBy(*road).orderBy("start"))
    return (windows.withColumn("spell", F.col("start") - rank * window_s).groupBy(*road, "spell")
            .agg(F.min("start").alias("start_s"), (F.max("start") + window_s).alias("end_s"), F.count(F.lit(1)).alias("n_windows"),
                 F.sum("n").alias("n_reports"), F.min(F.expr("CAST(total DIV n AS INT)")).alias("min_avg_speed"))
            .drop("spell"))
