-- Per hour: rows, rows arriving after a later-timed row, and the largest lateness.
WITH w AS (
  SELECT *, max(time_s) OVER (ORDER BY report_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM position_reports WHERE time_s IS NOT NULL AND report_id IS NOT NULL),
l AS (SELECT time_s, greatest(coalesce(wm - time_s, 0), 0) AS lateness FROM w)
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(*) FILTER (WHERE lateness > 0) AS BIGINT) AS n_late,
       CAST(max(lateness) AS INT) AS max_lateness_s
FROM l GROUP BY 1
