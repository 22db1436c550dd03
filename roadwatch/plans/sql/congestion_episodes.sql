WITH slow AS (
    SELECT xway, dir, seg, CAST(floor(time_s / 300) * 300 AS BIGINT) AS start, count(*) AS n, avg(speed) AS mean
    FROM position_reports
    WHERE speed IS NOT NULL
    GROUP BY ALL
    HAVING sum(speed) < 40 * count(*)
), marked AS (
    SELECT *, CASE WHEN start - lag(start) OVER w = 300 THEN 0 ELSE 1 END AS begins
    FROM slow
    WINDOW w AS (PARTITION BY xway, dir, seg ORDER BY start)
), episodes AS (
    SELECT *, sum(begins) OVER (PARTITION BY xway, dir, seg ORDER BY start) AS episode FROM marked
)
SELECT xway, dir, seg, min(start) AS start_s, max(start) + 300 AS end_s, count(*) AS n_windows,
       CAST(sum(n) AS BIGINT) AS n_reports, CAST(floor(min(mean)) AS INT) AS min_avg_speed
FROM episodes
GROUP BY xway, dir, seg, episode
