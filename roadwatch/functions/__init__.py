"""Column expressions shared by the operators (all Spark built-ins)."""
from roadwatch.functions.ordering import first_by, order_key, speed_rank_key, truncated_mean
from roadwatch.functions.windows import (
    HOUR_S,
    check_window_length,
    event_time,
    window_index,
    window_start,
)

__all__ = [
    "HOUR_S",
    "check_window_length",
    "event_time",
    "first_by",
    "order_key",
    "speed_rank_key",
    "truncated_mean",
    "window_index",
    "window_start",
]
