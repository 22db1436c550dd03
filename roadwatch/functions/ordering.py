"""Order keys for "first report" and arg-max aggregates.

"First" means the earliest report by ``(time_s, seq)``, where ``seq`` is the
arrival sequence (``report_id`` or a line number). Where groups are few (per
window), the first report is found in two hash-aggregation steps with plain
integer keys (see :mod:`roadwatch.operators.windowed`). Where groups are many
and small (per vehicle), ``min_by`` over the struct ``(time_s, seq)`` is used:
measured on 8.5 million reports it beat an exact DECIMAL packing of the pair,
whose arithmetic costs more than the sort-based aggregate it avoids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(time_s: str | Column, seq: str | Column) -> Column:
    """The struct ``(time_s, seq)``, which orders lexicographically."""
    return F.struct(_col(time_s).alias("time_s"), _col(seq).alias("seq"))


def first_by(value: str | Column, key: Column) -> Column:
    """Value of ``value`` on the row with the smallest ``key``."""
    return F.min_by(_col(value), key)


def speed_rank_key(avg_speed: str | Column, vid: str | Column) -> Column:
    """BIGINT that orders by ``avg_speed`` descending-best, then lowest ``vid``.

    ``max`` of this key picks the highest average and, among equal averages,
    the lowest vehicle id. Both inputs are 32-bit, so the packing is exact.
    """
    avg = _col(avg_speed).cast("bigint")
    v = _col(vid).cast("bigint")
    return avg * F.lit(4294967296) + (F.lit(2147483647) - v)


def truncated_mean(total: str, count: str) -> Column:
    """Integer mean truncated toward zero (``80.5`` gives ``80``; ``-7 / 2`` gives ``-3``).

    Uses SQL ``div`` on the two named BIGINT columns, so the division is
    integral and exact at any sum size.
    """
    return F.expr(f"CAST(`{total}` DIV `{count}` AS INT)")
