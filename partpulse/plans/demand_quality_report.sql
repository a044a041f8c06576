-- Defect counts per chart.
WITH m AS (
  SELECT *, MAX(day) OVER (PARTITION BY crawl_id, part_id ORDER BY point_pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM demand)
SELECT crawl_id, part_id, COUNT(*) AS points,
  COUNT(*) FILTER (WHERE day IS NULL) AS null_days,
  COUNT(*) FILTER (WHERE searches IS NULL) AS null_searches,
  COUNT(day) - COUNT(DISTINCT day) AS repeated_days,
  COUNT(*) FILTER (WHERE day < prev_max) AS out_of_order,
  MIN(day) AS first_day, MAX(day) AS last_day,
  CASE WHEN MIN(day) IS NOT NULL THEN (MAX(day) - MIN(day)) + 1 - COUNT(DISTINCT day) END AS missing_days
FROM m GROUP BY 1, 2
