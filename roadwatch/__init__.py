"""Event-time traffic analytics on Spark.

The package turns vehicle position reports (typed tables or raw landing text)
into tumbling-window traffic results: exit-lane counts, speeding reports with
ordered vehicle lists, per-vehicle average speeds and each hour's fastest
vehicle, plus feed-quality, lateness and validation reports around them.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst prunes columns, pushes filters into the scan and plans
partial (map-side) aggregation before each shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
