-- Hourly profile per expressway, direction and segment over reports with a speed.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, xway, dir, seg,
       CAST(count(*) AS BIGINT) AS n_reports, CAST(count(DISTINCT vid) AS BIGINT) AS n_vehicles,
       CAST(trunc(sum(speed) / count(*)) AS INT) AS avg_speed
FROM position_reports
WHERE speed IS NOT NULL AND time_s IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
  AND dir IS NOT NULL AND seg IS NOT NULL
GROUP BY 1, 2, 3, 4
