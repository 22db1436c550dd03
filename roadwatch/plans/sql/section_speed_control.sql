WITH marked AS (
    SELECT *, row_number() OVER w AS n,
           CASE WHEN time_s - lag(time_s) OVER w <= 120 THEN 0 ELSE 1 END AS begins
    FROM position_reports
    WHERE dir = 0 AND seg BETWEEN 2 AND 7 AND pos IS NOT NULL
    WINDOW w AS (PARTITION BY vid, xway ORDER BY time_s, report_id)
), passages AS (
    SELECT *, sum(begins) OVER (PARTITION BY vid, xway ORDER BY n) AS passage FROM marked
), ends AS (
    SELECT vid, xway, min(time_s) AS start_time_s, max(time_s) AS end_time_s,
           arg_min(seg, n) AS first_seg, arg_max(seg, n) AS last_seg,
           CAST(arg_max(pos, n) - arg_min(pos, n) AS BIGINT) AS feet
    FROM passages
    GROUP BY vid, xway, passage
)
SELECT vid, xway, start_time_s, end_time_s,
       CAST(feet * 3600 // (5280 * (end_time_s - start_time_s)) AS INT) AS avg_speed
FROM ends
WHERE first_seg = 2 AND last_seg = 7 AND end_time_s > start_time_s
  AND feet * 3600 > 60 * 5280 * CAST(end_time_s - start_time_s AS BIGINT)
