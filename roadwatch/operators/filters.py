"""Row filters of the traffic jobs.

All are plain predicates, so Catalyst pushes them (and the implied
``IS NOT NULL``) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXIT_LANE = 4
EASTBOUND = 0


def complete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop reports with a null in any of ``columns`` (the columns a query reads)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def exit_lane(df: DataFrame, lane: int = EXIT_LANE) -> DataFrame:
    """Reports in the exit lane, on any expressway, direction or segment."""
    return df.where(F.col("lane") == F.lit(lane))


def speeding_predicate(speed_limit, start_seg, end_seg, direction=EASTBOUND):
    """``dir == direction AND start_seg <= seg <= end_seg AND speed > speed_limit``.

    Bounds may be literals or columns (for a sweep over parameter sets); a
    reversed segment range matches nothing.
    """
    lim = speed_limit if isinstance(speed_limit, Column) else F.lit(int(speed_limit))
    lo = start_seg if isinstance(start_seg, Column) else F.lit(int(start_seg))
    hi = end_seg if isinstance(end_seg, Column) else F.lit(int(end_seg))
    return ((F.col("dir") == F.lit(direction)) & (F.col("seg") >= lo) & (F.col("seg") <= hi)
            & (F.col("speed") > lim))


def speeding(df: DataFrame, speed_limit: int, start_seg: int, end_seg: int,
             direction: int = EASTBOUND) -> DataFrame:
    """Reports strictly faster than ``speed_limit`` in a segment range, one direction."""
    return df.where(speeding_predicate(speed_limit, start_seg, end_seg, direction))


def in_segment(df: DataFrame, seg: int) -> DataFrame:
    """Reports in one segment, any lane, direction or expressway."""
    return df.where(F.col("seg") == F.lit(int(seg)))
