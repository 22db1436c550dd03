-- Per vehicle: speeding reports, distinct 600 s windows and first time.
SELECT vid, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(DISTINCT floor(time_s / 600)) AS BIGINT) AS n_windows,
       CAST(min(time_s) AS INT) AS first_time_s
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND speed > 60 AND time_s IS NOT NULL AND vid IS NOT NULL
GROUP BY vid
