-- Per segment, hour and vehicle: first expressway and truncated mean speed.
SELECT seg, CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
       first(xway ORDER BY time_s, report_id) AS xway,
       CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
FROM position_reports
WHERE seg IS NOT NULL AND speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL
  AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, 2, 3
