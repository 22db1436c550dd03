-- Reports an unfiltered hourly stream drops for several watermark delays.
WITH w AS (
  SELECT *, max(time_s) OVER (ORDER BY report_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM position_reports WHERE time_s IS NOT NULL AND report_id IS NOT NULL),
d AS (SELECT * FROM (VALUES (0), (60), (300), (900), (3600), (7200)) t(delay_s))
SELECT CAST(d.delay_s AS INT) AS delay_s,
       CAST(count(w.time_s) AS BIGINT) AS n_dropped,
       CAST(count(DISTINCT floor(w.time_s / 3600)) AS BIGINT) AS n_windows
FROM d LEFT JOIN w ON floor(w.time_s / 3600) * 3600 + 3600 <= w.wm - d.delay_s
GROUP BY 1
