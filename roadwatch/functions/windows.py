"""Event-time window expressions.

Windows are tumbling and epoch aligned: a report at ``time_s`` belongs to the
window ``[floor(time_s / L) * L, floor(time_s / L) * L + L)``. The start is
computed with integer arithmetic (``pmod``) so it stays exact for any 32-bit
time and for negative times, and so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(time_s: str | Column, length_s: int | Column) -> Column:
    """Start (seconds, BIGINT) of the tumbling window holding ``time_s``."""
    t = _col(time_s).cast("bigint")
    length = length_s if isinstance(length_s, Column) else F.lit(int(length_s)).cast("bigint")
    return t - F.pmod(t, length)


def window_index(time_s: str | Column, length_s: int, shift_s: int = 0) -> Column:
    """``floor((time_s - shift_s) / length_s)`` as BIGINT."""
    t = _col(time_s).cast("bigint") - F.lit(int(shift_s)).cast("bigint")
    length = F.lit(int(length_s)).cast("bigint")
    # The numerator is an exact multiple of the length, so the quotient is exact.
    return ((t - F.pmod(t, length)) / length).cast("bigint")


def event_time(time_s: str | Column) -> Column:
    """Seconds since the start of the run as a TIMESTAMP (no 32-bit wrap)."""
    return F.timestamp_seconds(_col(time_s).cast("bigint"))


def check_window_length(length_s: int) -> int:
    """Reject a window length below one second before any data is read."""
    if int(length_s) < 1:
        raise ValueError(f"window length must be at least 1 second, got {length_s}")
    return int(length_s)
