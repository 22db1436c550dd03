"""The parameter sweep: equal to one report per parameter set, odd parameter sets behave."""

from __future__ import annotations

import os

from roadwatch.plans import traffic
from roadwatch.sources import position_reports

# Made-up parameter sets: a duplicate under another id, a reversed range,
# a window of 0, and ranges reaching outside the road's segments.
CHECKS = [
    (1, 600, 60, 2, 7), (2, 600, 60, 2, 7), (3, 300, 80, 9, 4), (4, 0, 70, 5, 9),
    (5, 1800, 72, -3, 2), (6, 3600, 55, 95, 120), (7, 7, 95, 0, 99),
]


def test_sweep_equals_single_reports(spark, data_dir):
    reports = position_reports(spark, os.path.join(data_dir, "odd"))
    checks = spark.createDataFrame(CHECKS, "check_id bigint, window_s int, speed_limit int, start_seg int, end_seg int")
    got = {tuple(r) for r in traffic.speeding_check_sweep(reports, checks).collect()}
    assert {r[0] for r in got} <= {1, 2, 5, 6, 7}
    for check_id, *params in CHECKS:
        if params[0]:
            assert {r[1:] for r in got if r[0] == check_id} == {tuple(r) for r in traffic.speeding_reports(reports, *params).collect()}
