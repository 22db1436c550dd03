"""Traffic on whole roads: jams that spread, speeds that shift, and how long a drive takes.

Reports are first summed up per segment and window. The tables that follow are
as large as the road network and the feed's time span, not as the feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import HOUR_S, check_window_length, window_start
from roadwatch.operators.components import component_roots
from roadwatch.operators.filters import complete
from roadwatch.plans.trips import SLOW_SPEED, SLOW_WINDOW_S

ROAD = ["xway", "dir"]
CHANGE_COST = 2_000
FIRST_SEG, LAST_SEG = 0, 99
HOURS = 24


def segment_speeds(reports: DataFrame, window_s: int) -> DataFrame:
    """Per expressway, direction, segment and window: ``n`` reports with a speed and the ``total`` of their speeds and squares."""
    check_window_length(window_s)
    return (complete(reports, ["speed"]).withColumn("v", F.col("speed").cast("bigint"))
            .groupBy(*ROAD, "seg", window_start("time_s", window_s).alias("start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"), F.sum(F.col("v") * F.col("v")).alias("squares")))


def congestion_fronts(reports: DataFrame, window_s: int = SLOW_WINDOW_S, slow_speed: int = SLOW_SPEED) -> DataFrame:
    """Jams as they spread: connected areas of slow traffic over neighbouring segments and successive windows.

    Columns: xway, dir, start_s, start_seg (the lowest segment of the first
    window), end_s, min_seg, max_seg, n_cells (segments times windows), n_reports.
    """
    slow = segment_speeds(reports, window_s).where(F.col("total") < slow_speed * F.col("n"))
    # Neighbouring slow segments of a window form a stretch, named by its window and lowest segment.
    along = Window.partitionBy(*ROAD, "start").orderBy("seg")
    cells = (slow.withColumn("stretch", F.col("seg") - F.row_number().over(along))
             .withColumn("node", F.struct(*ROAD, "start", F.min("seg").over(Window.partitionBy(*ROAD, "start", "stretch")).alias("seg"))))
    in_time = Window.partitionBy(*ROAD, "seg").orderBy("start")
    cells = cells.withColumn("before", F.when(F.col("start") - F.lag("start").over(in_time) == window_s, F.lag("node").over(in_time)))
    links = cells.select(F.col("node").alias("a"), F.coalesce("before", "node").alias("b")).distinct()
    return (cells.join(component_roots(links), "node").groupBy("root")
            .agg((F.max("start") + window_s).alias("end_s"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"),
                 F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_reports"))
            .select("root.xway", "root.dir", F.col("root.start").alias("start_s"), F.col("root.seg").alias("start_seg"),
                    "end_s", "min_seg", "max_seg", "n_cells", "n_reports"))


def best_cuts(hours: list[tuple[int, int, int, int]], change_cost: int = CHANGE_COST) -> list[tuple[int, int, int]]:
    """Cut hourly (start, n, total, squares) into spells of steady speed: (start, speed before, speed after) per cut.

    The cheapest division wins: squared distances from each spell's mean, plus
    ``change_cost`` a spell. Of equal ones it is the one with fewer spells, then
    earlier cuts. Sums are exact.
    """
    sums = [(0, 0, 0)]
    for _, *own in hours:
        sums.append(tuple(a + b for a, b in zip(sums[-1], own, strict=True)))
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(Fraction(0), 0, ())]
    for end in range(1, len(sums)):
        options = []
        for start in range(end):
            n, total, squares = (b - a for a, b in zip(sums[start], sums[end], strict=True))
            cost, spells, begins = best[start]
            options.append((cost + Fraction(squares * n - total * total, n) + change_cost, spells + 1, (*begins, start)))
        best.append(min(options))
    begins = [*best[-1][2], len(hours)]
    speeds = [(sums[b][1] - sums[a][1]) // (sums[b][0] - sums[a][0]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return [(hours[at][0], speeds[i], speeds[i + 1]) for i, at in enumerate(begins[1:-1])]


def speed_change_points(reports: DataFrame, change_cost: int = CHANGE_COST) -> DataFrame:
    """When the usual speed of a segment shifted, from what to what.

    Columns: xway, dir, seg, change_s (the hour in which the new speed begins),
    speed_before, speed_after (truncated means of the spells on both sides).
    """
    # One row per segment, with an entry per hour.
    days = segment_speeds(reports, HOUR_S).groupBy(*ROAD, "seg").agg(
        F.sort_array(F.collect_list(F.struct("start", "n", "total", "squares"))).alias("hours"))
    schema = "xway int, dir int, seg int, change_s long, speed_before int, speed_after int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["xway"], r["dir"], r["seg"], *change) for r in batch.to_pylist()
                    for change in best_cuts([tuple(h.values()) for h in r["hours"]], change_cost)]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int32()] * 3 + [pa.int64()] + [pa.int32()] * 2
            yield pa.record_batch(list(map(pa.array, columns, types)), names=["xway", "dir", "seg", "change_s", "speed_before", "speed_after"])

    return days.mapInArrow(cut, schema)


def route_travel_times(reports: DataFrame) -> DataFrame:
    """How long a drive along a whole expressway takes for each hour of departure.

    The drive crosses each one-mile segment at the mean speed of the hour in
    which it enters it, or of the latest hour before that has one. Columns:
    xway, dir, depart_s, travel_s (null where a segment has no speed yet).
    """
    hourly = segment_speeds(reports, HOUR_S)

    def known(hours: Column) -> Column:
        """For each hour of the day, the latest speed above 0 up to it."""
        moving = F.filter(hours, lambda h: h["speed"] > 0)
        return F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda hour: F.get(
            F.reverse(F.filter(moving, lambda h: h["start"] <= hour * HOUR_S)), F.lit(0))["speed"])

    segments = hourly.groupBy(*ROAD, "seg").agg(known(F.sort_array(F.collect_list(
        F.struct("start", (F.col("total") / F.col("n")).alias("speed"))))).alias("speeds"))
    roads = segments.groupBy(*ROAD).agg(F.map_from_entries(F.collect_list(F.struct("seg", "speeds"))).alias("segments"))

    def cross(now: Column, seg: Column) -> Column:
        hour = F.least(F.floor(now / HOUR_S), F.lit(HOURS - 1)).cast("int")
        return now + HOUR_S / F.get(F.try_element_at("segments", seg), hour)

    upward = F.sequence(F.lit(FIRST_SEG), F.lit(LAST_SEG))
    order = F.when(F.col("dir") == 0, upward).otherwise(F.reverse(upward))
    departures = roads.withColumn("depart_s", F.explode(F.sequence(F.lit(0), F.lit((HOURS - 1) * HOUR_S), F.lit(HOUR_S)).cast("array<bigint>")))
    return departures.select(*ROAD, "depart_s", (F.aggregate(order, F.col("depart_s").cast("double"), cross) - F.col("depart_s")).alias("travel_s"))
