-- Hourly exit-lane reports per expressway.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, xway,
       CAST(min(time_s) AS INT) AS first_time_s, CAST(count(*) AS BIGINT) AS n_reports
FROM position_reports
WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, 2
