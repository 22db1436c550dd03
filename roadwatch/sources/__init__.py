"""Readers for report tables and landing text, and the CSV sink."""

from roadwatch.sources.events import reports_from_events
from roadwatch.sources.tables import (
    REPORT_COLUMNS,
    position_reports,
    read_table,
    report_lines,
    segment_watches,
    speed_checks,
    table_path,
)
from roadwatch.sources.text import landing_paths_stream, read_landing_lines

__all__ = [
    "REPORT_COLUMNS",
    "landing_paths_stream",
    "position_reports",
    "read_landing_lines",
    "read_table",
    "report_lines",
    "reports_from_events",
    "segment_watches",
    "speed_checks",
    "table_path",
]
