-- The speeding report for every parameter set with a window of at least one second.
SELECT c.check_id,
       CAST(floor(r.time_s / c.window_s) * c.window_s AS BIGINT) AS window_start,
       CAST(min(r.time_s) AS INT) AS first_time_s,
       first(r.xway ORDER BY r.time_s, r.report_id) AS xway,
       CAST(count(*) AS BIGINT) AS n_reports,
       '[' || string_agg(CAST(r.vid AS VARCHAR), '-' ORDER BY r.time_s, r.report_id) || ']' AS vids
FROM speed_checks c
JOIN position_reports r
  ON r.dir = 0 AND r.seg BETWEEN c.start_seg AND c.end_seg AND r.speed > c.speed_limit
WHERE c.window_s >= 1 AND r.time_s IS NOT NULL AND r.report_id IS NOT NULL AND r.vid IS NOT NULL
  AND r.xway IS NOT NULL
GROUP BY 1, 2
