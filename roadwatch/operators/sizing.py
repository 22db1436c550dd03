"""Size checks before broadcasting a table derived from the data.

Per-window tables (late cutoffs, each window's top speed) have one row per
tumbling window, and joining a feed to them on the window key alone would
put each window's reports into a single task. Broadcasting them avoids that
shuffle, but only when their size is proven small: the number of windows is
bounded by the time span of the reports, found with a cheap min/max over one
column. Beyond the limit the join falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a derived table that may be broadcast (a few tens of MB at most).
MAX_BROADCAST_ROWS = 2_000_000


def window_count_bound(df: DataFrame, window_s: int, time_col: str = "time_s") -> int:
    """Upper bound on the number of ``window_s`` windows the rows of ``df`` fall in."""
    span = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if span is None or span["lo"] is None:
        return 0
    return int(span["hi"]) // int(window_s) - int(span["lo"]) // int(window_s) + 1


def broadcast_if_bounded(small: DataFrame, bound: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` hinted for broadcast when its proven row bound is within ``limit``."""
    return F.broadcast(small) if bound <= limit else small
