-- Eastbound reports above 60 in segments 2-7 per 600 s window, with ordered vehicle ids.
SELECT CAST(floor(time_s / 600) * 600 AS BIGINT) AS window_start,
       CAST(min(time_s) AS INT) AS first_time_s,
       first(xway ORDER BY time_s, report_id) AS xway,
       CAST(count(*) AS BIGINT) AS n_reports,
       '[' || string_agg(CAST(vid AS VARCHAR), '-' ORDER BY time_s, report_id) || ']' AS vids
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND speed > 60
  AND time_s IS NOT NULL AND report_id IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY 1
