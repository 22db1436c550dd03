-- Hourly feed health: rows, distinct reports, resent copies, missing values, vehicles.
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT report_id) AS BIGINT) AS n_reports,
       CAST(count(*) - count(DISTINCT report_id) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE speed IS NULL) AS BIGINT) AS n_null_speed,
       CAST(count(*) FILTER (WHERE pos IS NULL) AS BIGINT) AS n_null_pos,
       CAST(count(DISTINCT vid) AS BIGINT) AS n_vehicles
FROM position_reports
WHERE time_s IS NOT NULL
GROUP BY 1
