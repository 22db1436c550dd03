-- Per hour, the segment-5 vehicle with the highest truncated mean speed (lowest vid on ties).
WITH v AS (
  SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
         first(xway ORDER BY time_s, report_id) AS xway,
         CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
  FROM position_reports
  WHERE seg = 5 AND speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL
    AND vid IS NOT NULL AND xway IS NOT NULL
  GROUP BY 1, 2)
SELECT window_start, vid, xway, avg_speed FROM v
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY avg_speed DESC, vid) = 1
