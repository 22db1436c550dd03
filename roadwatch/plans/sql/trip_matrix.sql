WITH marked AS (
    SELECT *, row_number() OVER w AS n,
           CASE WHEN time_s - lag(time_s) OVER w <= 60 THEN 0 ELSE 1 END AS begins
    FROM position_reports
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, report_id)
), runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY vid ORDER BY n) AS trip FROM marked
), trips AS (
    SELECT arg_min(xway, n) AS entry_xway, arg_min(seg, n) AS entry_seg, arg_max(xway, n) AS exit_xway, arg_max(seg, n) AS exit_seg,
           CAST(min(time_s) // 3600 * 3600 AS BIGINT) AS hour_start, max(time_s) - min(time_s) AS duration
    FROM runs
    GROUP BY vid, trip
)
SELECT entry_xway, entry_seg, exit_xway, exit_seg, hour_start, count(*) AS n_trips, CAST(sum(duration) // count(*) AS INT) AS avg_duration_s
FROM trips
GROUP BY GROUPING SETS (
    (entry_xway, entry_seg, exit_xway, exit_seg, hour_start), (entry_xway, entry_seg, exit_xway, exit_seg),
    (entry_xway, entry_seg, hour_start), (exit_xway, exit_seg, hour_start),
    (entry_xway, entry_seg), (exit_xway, exit_seg), (hour_start), ())
