-- Stand-in reports from events (one per event), then the exit lane counts query.
WITH r AS (
  SELECT event_id AS report_id,
         CAST(date_diff('second', TIMESTAMP '2024-01-01 00:00:00', CAST(ts AS TIMESTAMP)) // 30 AS INT) AS time_s,
         CAST(user_id AS INT) AS vid,
         CAST(floor(value)::BIGINT % 101 AS INT) AS speed,
         CAST(event_id % 3 AS INT) AS xway,
         CASE event_type WHEN 'signup' THEN 0 WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'error' THEN 3 ELSE 4 END AS lane,
         CAST(CAST(NULLIF(regexp_extract(props, '"k":\s*(-?[0-9]+)', 1), '') AS INT) % 2 AS INT) AS dir,
         CAST(CAST(NULLIF(regexp_extract(props, '"k":\s*(-?[0-9]+)', 1), '') AS INT) // 10 AS INT) AS seg
  FROM events)
SELECT CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(min(time_s) AS INT) AS first_time_s,
       first(xway ORDER BY time_s, report_id) AS xway,
       first(lane ORDER BY time_s, report_id) AS lane,
       CAST(count(*) AS BIGINT) AS n_reports
FROM r
WHERE lane = 4 AND time_s IS NOT NULL AND report_id IS NOT NULL AND xway IS NOT NULL
GROUP BY 1
