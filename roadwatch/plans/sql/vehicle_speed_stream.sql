-- Per-vehicle hourly segment-5 speeds over kept reports, with each hour's fastest marked.
WITH p AS (
  SELECT * FROM position_reports
  WHERE seg = 5 AND speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL
    AND vid IS NOT NULL AND xway IS NOT NULL),
w AS (
  SELECT *, max(time_s) OVER (ORDER BY report_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM p),
c AS (SELECT * FROM w WHERE wm IS NULL OR floor(time_s / 3600) * 3600 + 3600 > wm),
v AS (
  SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
         first(xway ORDER BY time_s, report_id) AS xway,
         CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
  FROM c GROUP BY 1, 2)
SELECT window_start, vid, xway, avg_speed,
       row_number() OVER (PARTITION BY window_start ORDER BY avg_speed DESC, vid) = 1 AS fastest
FROM v
