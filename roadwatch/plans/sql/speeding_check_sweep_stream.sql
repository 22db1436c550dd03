-- The speeding report for every valid parameter set, over the reports each set's own watermark keeps.
WITH p AS (
  SELECT c.check_id, c.window_s, r.time_s, r.report_id, r.vid, r.xway,
         floor(r.time_s / c.window_s) * c.window_s AS start_s
  FROM speed_checks c
  JOIN position_reports r
    ON r.dir = 0 AND r.seg BETWEEN c.start_seg AND c.end_seg AND r.speed > c.speed_limit
  WHERE c.window_s >= 1 AND r.time_s IS NOT NULL AND r.report_id IS NOT NULL AND r.vid IS NOT NULL
    AND r.xway IS NOT NULL),
w AS (
  SELECT *, max(time_s) OVER (PARTITION BY check_id ORDER BY report_id
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM p)
SELECT check_id,
       CAST(start_s AS BIGINT) AS window_start,
       CAST(min(time_s) AS INT) AS first_time_s,
       first(xway ORDER BY time_s, report_id) AS xway,
       CAST(count(*) AS BIGINT) AS n_reports,
       '[' || string_agg(CAST(vid AS VARCHAR), '-' ORDER BY time_s, report_id) || ']' AS vids
FROM w WHERE wm IS NULL OR start_s + window_s > wm
GROUP BY 1, 2
