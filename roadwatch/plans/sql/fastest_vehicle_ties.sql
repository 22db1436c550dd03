-- Per hour, the top segment-5 truncated mean speed and every vehicle reaching it.
WITH v AS (
  SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
         CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
  FROM position_reports
  WHERE seg = 5 AND speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL
    AND vid IS NOT NULL AND xway IS NOT NULL
  GROUP BY 1, 2),
t AS (SELECT window_start, max(avg_speed) AS top_speed FROM v GROUP BY 1)
SELECT t.window_start, t.top_speed, CAST(count(*) AS BIGINT) AS n_tied, list(v.vid ORDER BY v.vid) AS tied_vids
FROM t JOIN v ON v.window_start = t.window_start AND v.avg_speed = t.top_speed
GROUP BY 1, 2
