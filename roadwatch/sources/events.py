"""Stand-in position reports derived from a generic ``events`` table.

Useful to exercise the traffic jobs on any event log. The mapping is fixed
and deterministic: one report per event, with

* ``k``      the integer after ``"k":`` in ``props`` (helper only)
* ``time_s`` whole seconds from 2024-01-01 00:00:00 to ``ts``, ``div`` 30
  (a month of events becomes one day of traffic)
* ``vid``    ``user_id``
* ``speed``  ``floor(value) % 101`` (remainder takes the dividend's sign)
* ``xway``   ``event_id % 3``
* ``lane``   0 signup, 1 view, 2 click, 3 error, anything else 4
* ``dir``    ``k % 2``; ``seg`` ``k div 10``
* ``seq``    ``event_id`` (the arrival sequence)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "2024-01-01 00:00:00"
TIME_COMPRESSION = 30


def reports_from_events(events: DataFrame) -> DataFrame:
    """Map ``events`` rows to position-report columns (plus ``seq``)."""
    k = F.regexp_extract(F.col("props"), r'"k":\s*(-?[0-9]+)', 1)
    lane = (F.when(F.col("event_type") == "signup", 0)
            .when(F.col("event_type") == "view", 1)
            .when(F.col("event_type") == "click", 2)
            .when(F.col("event_type") == "error", 3)
            .otherwise(4))
    staged = events.select(
        F.col("event_id"),
        F.col("user_id"),
        F.col("value"),
        lane.alias("lane"),
        F.when(k != "", k.try_cast("int")).alias("k"),
        F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '{EPOCH}', CAST(ts AS TIMESTAMP_NTZ))").alias("elapsed_s"),
    )
    return staged.select(
        F.col("event_id").alias("seq"),
        F.col("event_id").alias("report_id"),
        F.expr(f"CAST(elapsed_s DIV {TIME_COMPRESSION} AS INT)").alias("time_s"),
        F.col("user_id").cast("int").alias("vid"),
        (F.floor(F.col("value")) % 101).cast("int").alias("speed"),
        (F.col("event_id") % 3).cast("int").alias("xway"),
        F.col("lane").cast("int").alias("lane"),
        (F.col("k") % 2).cast("int").alias("dir"),
        F.expr("CAST(k DIV 10 AS INT)").alias("seg"),
        F.lit(None).cast("int").alias("pos"),
    )
