WITH marked AS (
    SELECT *, row_number() OVER w AS n,
           CASE WHEN time_s - lag(time_s) OVER w <= 60 THEN 0 ELSE 1 END AS begins
    FROM position_reports
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, report_id)
), trips AS (
    SELECT *, sum(begins) OVER (PARTITION BY vid ORDER BY n) AS trip FROM marked
)
SELECT vid, min(time_s) AS start_time_s, max(time_s) AS end_time_s,
       arg_min(xway, n) AS entry_xway, arg_min(seg, n) AS entry_seg,
       arg_max(xway, n) AS exit_xway, arg_max(seg, n) AS exit_seg, count(*) AS n_reports
FROM trips
GROUP BY vid, trip
