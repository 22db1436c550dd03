-- Exit-lane reports an ascending watermark drops, with the watermark before each.
WITH p AS (
  SELECT * FROM position_reports WHERE lane = 4 AND time_s IS NOT NULL AND report_id IS NOT NULL),
w AS (
  SELECT *, max(time_s) OVER (ORDER BY report_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM p)
SELECT report_id, time_s, vid, xway, CAST(floor(time_s / 3600) * 3600 AS BIGINT) AS window_start,
       CAST(wm AS INT) AS watermark_s
FROM w WHERE floor(time_s / 3600) * 3600 + 3600 <= wm
