-- Per hour and vehicle over all segments: reports, first expressway, truncated mean speed.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, vid,
       first(xway ORDER BY time_s, report_id) AS xway,
       CAST(count(*) AS BIGINT) AS n_reports,
       CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
FROM position_reports
WHERE speed IS NOT NULL AND time_s IS NOT NULL AND report_id IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, 2
