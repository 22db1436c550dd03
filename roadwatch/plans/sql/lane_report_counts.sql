-- Hourly reports and distinct vehicles per expressway and lane.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start, xway, lane,
       CAST(count(*) AS BIGINT) AS n_reports, CAST(count(DISTINCT vid) AS BIGINT) AS n_vehicles
FROM position_reports
WHERE time_s IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND vid IS NOT NULL
GROUP BY 1, 2, 3
