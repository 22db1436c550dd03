-- The hourly fastest vehicle of every watched segment, one result per watch.
WITH v AS (
  SELECT seg, CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
         first(xway ORDER BY time_s, report_id) AS xway,
         CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
  FROM position_reports
  WHERE seg IS NOT NULL AND speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL
    AND vid IS NOT NULL AND xway IS NOT NULL
  GROUP BY 1, 2, 3),
best AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY seg, window_start ORDER BY avg_speed DESC, vid) = 1)
SELECT w.watch_id, b.seg, b.window_start, b.vid, b.xway, b.avg_speed
FROM segment_watches w JOIN best b ON b.seg = w.seg
