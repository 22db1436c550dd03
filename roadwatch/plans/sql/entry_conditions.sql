WITH marked AS (
    SELECT *, CASE WHEN time_s - lag(time_s) OVER w <= 60 THEN 0 ELSE 1 END AS begins
    FROM position_reports
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, report_id)
), trips AS (
    SELECT DISTINCT vid, time_s AS start_time_s, xway, dir, seg FROM marked WHERE begins = 1
), traffic AS (
    SELECT xway, dir, seg, CAST(time_s // 300 * 300 AS BIGINT) AS window_start,
           count(*) AS n_reports, CAST(sum(speed) // count(*) AS INT) AS avg_speed
    FROM position_reports
    WHERE speed IS NOT NULL
    GROUP BY ALL
), met AS (
    SELECT t.vid, t.start_time_s, max(window_start) AS window_start
    FROM trips t JOIN traffic w ON t.xway = w.xway AND t.dir = w.dir AND t.seg = w.seg AND w.window_start + 300 <= t.start_time_s
    GROUP BY ALL
)
SELECT t.vid, t.start_time_s, t.xway, t.dir, t.seg, m.window_start, w.n_reports, w.avg_speed
FROM trips t
LEFT JOIN met m ON t.vid = m.vid AND t.start_time_s = m.start_time_s
LEFT JOIN traffic w ON t.xway = w.xway AND t.dir = w.dir AND t.seg = w.seg AND m.window_start = w.window_start
