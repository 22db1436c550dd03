-- Hourly exit-lane counts over the reports an ascending watermark keeps (arrival = report_id order).
WITH p AS (
  SELECT * FROM position_reports
  WHERE lane = 4 AND time_s IS NOT NULL AND report_id IS NOT NULL AND xway IS NOT NULL),
w AS (
  SELECT *, max(time_s) OVER (ORDER BY report_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM p),
c AS (SELECT * FROM w WHERE wm IS NULL OR floor(time_s / 3600) * 3600 + 3600 > wm)
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(min(time_s) AS INT) AS first_time_s,
       first(xway ORDER BY time_s, report_id) AS xway,
       first(lane ORDER BY time_s, report_id) AS lane,
       CAST(count(*) AS BIGINT) AS n_reports
FROM c GROUP BY 1
