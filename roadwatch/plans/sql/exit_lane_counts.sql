-- Hourly exit-lane reports over all expressways, labelled by the first report.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(min(time_s) AS INT) AS first_time_s,
       first(xway ORDER BY time_s, report_id) AS xway,
       first(lane ORDER BY time_s, report_id) AS lane,
       CAST(count(*) AS BIGINT) AS n_reports
FROM position_reports
WHERE lane = 4 AND time_s IS NOT NULL AND report_id IS NOT NULL AND xway IS NOT NULL
GROUP BY 1
